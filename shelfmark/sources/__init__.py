"""Declared table schemas, readers and sinks."""

from shelfmark.sources.schemas import FOREIGN_KEYS, TABLES, ForeignKey, TableSpec, widths
from shelfmark.sources.tables import Library, read_table
from shelfmark.sources.sinks import materialize, write_table

__all__ = ["FOREIGN_KEYS", "TABLES", "ForeignKey", "TableSpec", "widths", "Library",
           "read_table", "materialize", "write_table"]
