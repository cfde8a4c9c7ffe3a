"""Readers and writers: Parquet tables, raw feed documents, CSV and job outputs."""
