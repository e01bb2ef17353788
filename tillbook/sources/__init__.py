"""Typed readers and writers for the ledger tables and intakes."""

from tillbook.sources.tables import Ledger, load_ledger, read_table, table_path
from tillbook.sources.sinks import write_csv, write_json, write_table

__all__ = ["Ledger", "load_ledger", "read_table", "table_path", "write_csv", "write_json", "write_table"]
