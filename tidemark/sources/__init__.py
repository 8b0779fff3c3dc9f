"""Readers and writers: Parquet tables, log lines and files, broker records."""
