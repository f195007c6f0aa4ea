"""Data sources: Parquet tables, landed text files, generated sequences and incremental loads."""
