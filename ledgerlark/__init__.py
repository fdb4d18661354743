"""ledgerlark: load and analyse financial feeds with PySpark.

Balance-sheet workbooks, gold-price and bond-yield pages, report listings and
exchange-rate JSON documents become typed, keyed tables that are loaded through
landing, staging and atomic layers with insert-only, upsert, mirror,
soft-delete and versioned (SCD type 2) merges.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
