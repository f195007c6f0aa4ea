"""Incrementally maintained tables, with each load applied exactly once."""
