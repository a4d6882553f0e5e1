"""Readers and writers for Parquet, CSV, plain text and relational databases."""
