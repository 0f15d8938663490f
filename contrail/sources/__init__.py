"""Declared schemas, table readers and file formats (CSV, text lines, Parquet)."""
