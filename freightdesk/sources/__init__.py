"""Readers with declared schemas, payload normalisation and versioned writers."""

from freightdesk.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
