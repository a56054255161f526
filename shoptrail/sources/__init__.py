"""Readers and writers: Parquet tables, relational databases and CSV files."""
