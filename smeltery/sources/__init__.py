"""Readers for source system data: CSV files, Parquet extracts and change feeds."""
