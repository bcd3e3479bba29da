"""Readers of order tables: Parquet folders and JDBC databases, by creation-time window."""
