"""Readers and writers for Parquet tables, CSV files and raw CSV records."""
