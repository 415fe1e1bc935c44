"""Readers and writers: stored tables, CSV files, Parquet, and the record topic."""
