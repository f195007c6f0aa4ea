"""Parquet storage on any Hadoop file system, with writes that neither lose nor duplicate rows when interrupted."""
