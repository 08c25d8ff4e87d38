"""Readers: landed tables, topics (as batch or stream) and the synthetic order source."""
