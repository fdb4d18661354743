"""All five nightly loads in one run, with an account of what it did to each table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import changed, pair_rows
from ledgerlark.plans import balance, bond, gold, listing, rates
from ledgerlark.plans.common import fresh_warehouse
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.tables import Warehouse, read_table

KEYS = {"balance_fact": ["row_id"], "gold_atomic": ["id"], "bond_atomic": ["id"], "rate_atomic": ["id"], "listing_history": ["news_id", "version"]}


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many keys were inserted, updated, deleted or left as they were, and
    the rows there are now. A row whose ``is_delete`` is newly set counts as deleted."""
    pairs = pair_rows(after, before, key)
    gone = F.col("s").isNull()
    if "is_delete" in after.columns:
        gone = gone | ((F.col("s.is_delete") == 1) & (F.col("t.is_delete") == 0))
    action = F.when(F.col("t").isNull(), "inserted").when(gone, "deleted").when(changed(after.columns), "updated").otherwise("unchanged")
    counts = [F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated", "deleted", "unchanged")]
    return pairs.select(action.alias("action"), F.col("s").isNotNull().alias("stays")).agg(*counts, F.count_if("stays").alias("rows_after"))


def nightly_run(wh: Warehouse, source: Callable[[str], DataFrame], run_ts: datetime) -> DataFrame:
    """Load all feeds into ``wh`` and count what changed in each of its five tables.

    ``source`` gives an input table by name. Tables of earlier runs are read from it until
    the warehouse has its own, and are never written to. The loads share no table, so they
    run side by side; each can be run again after a stop, by itself or with all."""
    spark = wh.spark
    fact = balance.BalanceLoad(spark, wh, ledger_seed=source("file_ledger"), fact_seed=source("balance_fact"))
    rate = rates.RateLoad(spark, wh, source("rate_atomic"))
    seeds = {"gold": source("gold_atomic"), "bond": source("bond_atomic")}

    def tables() -> dict[str, DataFrame]:
        return {
            "balance_fact": fact.fact(),
            "gold_atomic": wh.read_current("atomic", "gold", gold.GOLD_SCHEMA, seeds["gold"]),
            "bond_atomic": wh.read_current("atomic", "bond", bond.BOND_SCHEMA, seeds["bond"]),
            "rate_atomic": rate.atomic(),
            "listing_history": wh.read_current("atomic", "listing_history", listing.HISTORY_SCHEMA),
        }

    loads = [
        lambda: fact.run(source("drive_files"), source("sheet_rows"), run_ts),
        lambda: gold.GoldLoad(spark, wh, seeds["gold"]).run(source("gold_pages"), run_ts),
        lambda: bond.BondLoad(spark, wh, seeds["bond"]).run(source("bond_pages"), run_ts),
        lambda: rate.run(source("rate_docs"), run_ts),
        lambda: listing.ListingLoad(spark, wh).run(source("listing_pages"), run_ts),
    ]
    before = tables()
    with ThreadPoolExecutor(len(loads)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(load)) for load in loads]:
            done.result()
    after = tables()
    changes = [table_changes(before[t], after[t], key).select(F.lit(t).alias("table_name"), "*") for t, key in KEYS.items()]
    out = changes[0]
    for c in changes[1:]:
        out = out.union(c)
    return out


def warehouse_nightly_run_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """One night's loads over the stored tables."""
    return nightly_run(fresh_warehouse(spark, "nightly", warehouse_root), lambda name: read_table(spark, data_dir, name), run_ts)
