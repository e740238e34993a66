"""Readers and writers: delivered extracts, stored histories (Parquet, CSV, JDBC)."""
