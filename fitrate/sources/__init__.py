"""Data I/O: explicit schemas, the table catalog, per-unit files and materialized results."""
