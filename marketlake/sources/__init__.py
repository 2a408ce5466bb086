"""Reading raw inputs and storing results."""

from marketlake.sources.raw import MARKETPLACE_TABLES, RAW_TABLES, read_raw, read_raw_tables
from marketlake.sources.store import TableStore

__all__ = ["MARKETPLACE_TABLES", "RAW_TABLES", "TableStore", "read_raw", "read_raw_tables"]
