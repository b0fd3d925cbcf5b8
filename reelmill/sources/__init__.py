"""Readers for delimited text exports and Parquet landing tables."""
