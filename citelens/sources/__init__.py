"""Readers and writers: curated Parquet tables, landed raw files, JSON, CSV."""
