"""Readers and writers for input tables, collector folders, CSV batches and versioned Parquet tables."""
