"""Readers and writers for landing tables, CSV and Parquet directories, and keyed tables."""
