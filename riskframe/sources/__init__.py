"""Readers for Parquet tables, CSV files, JSON responses, HTTP services and databases."""
