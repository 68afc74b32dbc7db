"""Table sources: declared schemas, typed reads and flattening of nested tables."""

from vaultframe.sources.schemas import BANK_TABLES, ENUMS, schema_of
from vaultframe.sources.tables import read_table, read_tables, stream_table

__all__ = ["BANK_TABLES", "ENUMS", "schema_of", "read_table", "read_tables", "stream_table"]
