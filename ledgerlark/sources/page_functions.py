"""Page walkers as table functions, for reading fetched pages in SQL.

    register_page_functions(spark)
    spark.sql("SELECT p.doc_idx, r.* FROM gold_pages p, LATERAL gold_page_rows(p.body) r")

Each takes a page's body and gives a row per table row or report entry, as raw texts.
Bodies and rows move in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.session import ship_package
from ledgerlark.sources.html import BOND_ROW_FIELDS, GOLD_ROW_FIELDS, LISTING_BLOCK_FIELDS, bond_table_rows, gold_table_rows, listing_block_rows

PAGE_FUNCTIONS = {
    "gold_page_rows": (gold_table_rows, GOLD_ROW_FIELDS),
    "bond_page_rows": (bond_table_rows, BOND_ROW_FIELDS),
    "listing_page_entries": (listing_block_rows, LISTING_BLOCK_FIELDS),
}


def _table_function(walker: Callable[[str | None], list[tuple]], fields: list[T.StructField]):
    class PageRows:
        def eval(self, body: str) -> Iterator[tuple]:
            yield from walker(body)

    return F.udtf(PageRows, returnType=T.StructType(fields), useArrow=True)


def register_page_functions(spark: SparkSession) -> None:
    """Make ``gold_page_rows``, ``bond_page_rows`` and ``listing_page_entries`` known to
    the session's SQL."""
    ship_package(spark)
    for name, (walker, fields) in PAGE_FUNCTIONS.items():
        spark.udtf.register(name, _table_function(walker, fields))
