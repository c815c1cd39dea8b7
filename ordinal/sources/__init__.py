"""Readers and writers for Parquet datasets and for ordered text files."""
