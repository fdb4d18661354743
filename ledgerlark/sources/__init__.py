"""Reading inputs and storing layer tables."""

from ledgerlark.sources.tables import Warehouse, read_table

__all__ = ["Warehouse", "read_table"]
