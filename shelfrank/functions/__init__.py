"""Column-level helpers for text, numbers and vectors."""
