"""Scans and sinks: raw Parquet tables, the warehouse, CSV exports and landing drops."""
