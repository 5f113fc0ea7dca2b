"""I/O utilities for Parquet and CSV tables, scratch storage and resumable steps."""
