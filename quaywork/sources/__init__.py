"""Readers: Parquet tables, text lines, CSV files with headers, external tables and streams."""
