"""Readers and writers: Parquet tables, JSON Lines capture, topic logs, the catalog."""
