"""Readers and writers: Parquet tables, post CSV files, text files and dictionaries."""
