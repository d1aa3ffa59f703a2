"""Readers and writers for Parquet tables, fetched JSON documents, CSV files and the warehouse."""
