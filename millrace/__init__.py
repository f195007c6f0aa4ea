"""Cleaning, enrichment, reporting and table maintenance for event data on PySpark."""

__version__ = "0.1.0"
