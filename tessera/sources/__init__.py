"""Readers: raw Parquet extracts, delivered CSV files and delivered CSV lines."""

from tessera.sources.tables import RawTables, read_feed_lines, read_raw

__all__ = ["RawTables", "read_feed_lines", "read_raw"]
