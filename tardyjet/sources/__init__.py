"""Readers and writers: Parquet tables, delivered text lines and stores."""
