"""Readers and writers for Parquet tables, edge list text files and job state tables."""
