"""Readers and parsers for the inputs: Parquet tables, text lines and zip archives."""
