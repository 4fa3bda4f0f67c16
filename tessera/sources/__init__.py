"""Readers for the raw tables, with declared schemas."""

from tessera.sources.tables import SCHEMAS, SOURCE_FORMAT_KEY, read_table, table_path

__all__ = ["SCHEMAS", "SOURCE_FORMAT_KEY", "read_table", "table_path"]
