"""Readers and writers for text, Parquet, stored forests, upserted tables and scratch storage."""
