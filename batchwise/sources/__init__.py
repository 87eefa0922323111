"""Readers: Parquet tables by name, text lines and documents, tagged tables, stored key counts
and SequenceFiles; plus small file-system helpers."""
