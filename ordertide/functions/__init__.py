"""Column expressions: JSON decoding and encoding of order messages, time helpers."""
