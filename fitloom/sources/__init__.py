"""Readers and writers for Parquet tables, delimited files, text corpora, keyed tables and job outputs."""
