"""Readers and writers for Parquet, CSV, JSON, URL lists and tables that support upserts."""
