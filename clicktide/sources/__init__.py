"""Typed scans of the stored tables and partition-aware writes."""

from clicktide.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
