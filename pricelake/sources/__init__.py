"""Readers for landing CSV feeds and stored Parquet tables."""
