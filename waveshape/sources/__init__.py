"""Readers and writers: parquet tables, frame files, topics and observation documents."""
