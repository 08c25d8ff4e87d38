"""Relational operators of the order jobs: filters, aggregates, changelog reduction, merges."""
