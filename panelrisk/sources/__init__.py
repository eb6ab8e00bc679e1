"""Readers and writers for Parquet tables, CSV files, raw text lines and tables that support upserts."""
