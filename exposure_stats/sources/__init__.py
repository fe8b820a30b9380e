"""Readers and writers of the radon tables (parquet and the CSV exports)."""
