"""Readers and writers: declared schemas, Parquet, CSV, raw lines and stored tables."""
