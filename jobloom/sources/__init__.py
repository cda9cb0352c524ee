"""Readers and writers: raw tables, zip archives, CSV files, Parquet folders and the catalog."""
