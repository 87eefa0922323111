"""Queries over a folder of Parquet tables, and whole jobs that read, compute and write."""
