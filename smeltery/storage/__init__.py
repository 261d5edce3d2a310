"""Storage layer: Parquet tables, their catalog entries and the shared scratch directory."""
