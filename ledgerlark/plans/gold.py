"""Daily gold prices: fetched pages -> quotes -> staging -> mirrored atomic table.

Staging gains only unseen ids (product + request date); the atomic table
mirrors all of staging, updating changed quotes and removing vanished ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import decimal_text, md5_concat
from ledgerlark.functions.text import UNICODE_SPACES
from ledgerlark.operators import change_counts, dedup_first, mirror, pair_rows
from ledgerlark.operators.merge import _action
from ledgerlark.plans.common import Landing, append_new, approx_rank_quantiles, fresh_warehouse, parsed_once, quarantine, ts_lit
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.html import GOLD_ROW_FIELDS, extract_rows, gold_table_rows
from ledgerlark.sources.tables import Warehouse, read_table

PRICE = T.DecimalType(20, 4)
PRICE_COLUMNS = ["gia_mua", "gia_ban", "gia_mua_homqua", "gia_ban_homqua"]
GOLD_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("loai_vang", T.StringType())]
    + [T.StructField(c, PRICE) for c in PRICE_COLUMNS]
    + [T.StructField("ngay", T.DateType()), T.StructField("ngay_update", T.TimestampType())]
)
TRACKED = ["loai_vang", "gia_mua", "gia_ban"]
ASSIGNED = ["loai_vang", "gia_mua", "gia_ban", "gia_mua_homqua", "gia_ban_homqua"]
TEXTS = {"gia_mua": "buy_text", "gia_ban": "sell_text", "gia_mua_homqua": "yesterday_buy_text", "gia_ban_homqua": "yesterday_sell_text"}


def candidate_rows(pages: DataFrame) -> DataFrame:
    """Every table row with five or more cells of each page, once per page
    even when the page is stored twice. Prices are text with commas removed
    and ends trimmed; ``*_state`` says whether each is empty, a number or bad."""
    rows = extract_rows(pages, "body", gold_table_rows, GOLD_ROW_FIELDS, ["doc_idx", "request_date", "fetched_at"])
    rows = rows.dropDuplicates(["doc_idx", "pos"])
    for out, src in TEXTS.items():
        t = F.trim(F.translate(F.col(src), ",", ""), F.lit(UNICODE_SPACES))
        state = F.when(F.col(src).isNull() | (t == ""), F.lit("empty")).when(decimal_text(t), F.lit("number")).otherwise(F.lit("bad"))
        rows = rows.withColumn(f"{out}_state", state).withColumn(out, F.when(state == "number", t.try_cast(PRICE)))
    return rows


def _reason(rows: DataFrame):
    return (
        F.when(F.col("buy_text").isNull() | F.col("sell_text").isNull(), F.lit("missing_span"))
        .when(_any_state("bad"), F.lit("bad_number"))
        .when(_any_state("empty"), F.lit("missing_value"))
    )


def _any_state(value: str):
    cond = F.lit(False)
    for c in PRICE_COLUMNS:
        cond = cond | (F.col(f"{c}_state") == value)
    return cond


def quotes(pages: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Gold quotes; rows with a missing price span or a price that is not a
    number are left out (see ``rejects``). An empty price is null. Pass
    ``candidates`` to reuse rows already extracted from ``pages``."""
    rows = candidate_rows(pages) if candidates is None else candidates
    rows = rows.withColumn("_reason", _reason(rows))
    rows = rows.where(F.col("_reason").isNull() | (F.col("_reason") == "missing_value"))
    return rows.select(
        "doc_idx",
        "pos",
        md5_concat(F.col("name"), F.date_format("request_date", "yyyy-MM-dd")).alias("id"),
        F.col("name").alias("loai_vang"),
        *PRICE_COLUMNS,
        F.col("request_date").alias("ngay"),
        "fetched_at",
    )


def rejects(pages: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Table rows that cannot become complete quotes, with the reason."""
    rows = candidate_rows(pages) if candidates is None else candidates
    return rows.select("doc_idx", "pos", _reason(rows).alias("reason")).where(F.col("reason").isNotNull())


def staging_rows(q: DataFrame, run_ts: datetime) -> DataFrame:
    """Complete quotes, the first per id by fetch time, page and row."""
    complete = q.dropna(subset=["id", "loai_vang", "ngay", *PRICE_COLUMNS])
    first = dedup_first(complete, ["id"], ["fetched_at", "doc_idx", "pos"])
    return first.select(*GOLD_SCHEMA.names[:-1], ts_lit(run_ts).alias("ngay_update"))


def mirror_atomic(staging: DataFrame, atomic: DataFrame, run_ts: datetime) -> DataFrame:
    """Next atomic table: mirror of staging. Changed product or prices take
    the staged name and prices and a new stamp; the stored date stays."""
    return mirror(staging, atomic, ["id"], TRACKED, ASSIGNED, "ngay_update", run_ts)


def mirror_actions(staging: DataFrame, atomic: DataFrame) -> DataFrame:
    return pair_rows(staging, atomic, ["id"]).select("id", _action(TRACKED).alias("action"))


class GoldLoad:
    """Gold load against a warehouse: staging append, then atomic mirror.
    ``atomic_seed`` is the atomic table as it stood before this warehouse was used."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, atomic_seed: DataFrame | None = None):
        self.spark, self.wh, self.seed = spark, warehouse, atomic_seed

    def stage(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        """Store unseen pages, quarantine their unusable rows and append unseen
        quotes to staging; each page is parsed once, whatever is run again."""
        landing = Landing(self.wh, "gold_pages")
        landing.land(pages, "doc_idx")
        todo = landing.unstaged()
        pages = landing.read(pages.schema, todo)
        cands = self.wh.materialize(candidate_rows(pages), "gold-candidates")
        quarantine(self.wh, rejects(pages, cands), "gold_rows")
        added = append_new(self.wh, staging_rows(quotes(pages, cands), run_ts), "staging", "gold", ["id"], GOLD_SCHEMA)
        landing.mark_staged(todo)
        return added

    def sync(self, run_ts: datetime) -> DataFrame:
        staging = self.wh.read("staging", "gold", GOLD_SCHEMA)
        atomic = self.wh.read_current("atomic", "gold", GOLD_SCHEMA, self.seed)
        v = self.wh.write_next(mirror_atomic(staging, atomic, run_ts), "atomic", "gold")
        return self.spark.read.schema(GOLD_SCHEMA).parquet(f"{self.wh.path('atomic', 'gold')}/v={v}")

    def run(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        self.stage(pages, run_ts)
        return self.sync(run_ts)


# ------------------------------------------------------- jobs over a data folder
def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_pages")


def gold_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes(_pages(spark, data_dir)).drop("fetched_at")


def gold_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_pages(spark, data_dir))


def gold_staging_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Staging rows added by one load of the stored pages."""
    load = GoldLoad(spark, fresh_warehouse(spark, "gold-load", warehouse_root))
    return load.stage(_pages(spark, data_dir), run_ts)


def gold_atomic_mirror_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    return gold_price_load_job(spark, data_dir, run_ts)


def gold_price_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Whole gold load; returns the atomic table."""
    load = GoldLoad(spark, fresh_warehouse(spark, "gold-load", warehouse_root))
    return load.run(_pages(spark, data_dir), run_ts)


def gold_warehouse_resync_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Bring the gold table of earlier runs in line with all stored pages."""
    load = GoldLoad(spark, fresh_warehouse(spark, "gold-load", warehouse_root), read_table(spark, data_dir, "gold_atomic"))
    return load.run(_pages(spark, data_dir), run_ts)


def gold_mirror_counts_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    """Actions of one mirror run starting from an empty atomic table."""
    staging = staging_rows(quotes(_pages(spark, data_dir)), run_ts)
    empty = spark.createDataFrame([], GOLD_SCHEMA)
    return change_counts(mirror_actions(staging, empty))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_rows(quotes(_pages(spark, data_dir)), REPLAY_RUN_TS)


def daily_spread(staging: DataFrame) -> DataFrame:
    spread = (F.col("gia_ban") - F.col("gia_mua")).cast(T.DecimalType(21, 4))
    pct = F.when(F.col("gia_mua") != 0, F.try_divide(spread.cast("double"), F.col("gia_mua").cast("double")) * 100)
    return staging.select("ngay", "loai_vang", "gia_mua", "gia_ban", spread.alias("spread"), pct.alias("spread_pct"))


def gold_daily_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_spread(_staged(spark, data_dir))


def yesterday_check(staging: DataFrame) -> DataFrame:
    """Quotes whose stated yesterday prices differ from the stored quote of
    the same product one day earlier."""
    r = staging.alias("r")
    p = staging.select("loai_vang", F.date_add("ngay", 1).alias("ngay"), "gia_mua", "gia_ban").alias("p")
    j = r.join(p, on=["loai_vang", "ngay"])
    diff = ~F.col("r.gia_mua_homqua").eqNullSafe(F.col("p.gia_mua")) | ~F.col("r.gia_ban_homqua").eqNullSafe(F.col("p.gia_ban"))
    return j.where(diff).select(
        "ngay",
        "loai_vang",
        F.col("r.gia_mua_homqua").alias("stated_buy"),
        F.col("p.gia_mua").alias("previous_buy"),
        F.col("r.gia_ban_homqua").alias("stated_sell"),
        F.col("p.gia_ban").alias("previous_sell"),
    )


def gold_yesterday_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yesterday_check(parsed_once(_staged(spark, data_dir), "gold-quotes"))


def price_series(staging: DataFrame) -> DataFrame:
    """Daily buy and sell series per product, one row for every calendar day
    from the product's first quoted day to its last. Days without a quote
    are flagged and carry the last quoted prices, so a chart or a return
    calculation sees the gaps of the crawl instead of skipping them.

    The calendar is built per product from its own first and last day, and
    the carry-forward window runs per product over those days: its size is
    bounded by the calendar, not by how many pages were crawled."""
    q = staging.select("loai_vang", "ngay", "gia_mua", "gia_ban")
    span = q.groupBy("loai_vang").agg(F.min("ngay").alias("lo"), F.max("ngay").alias("hi"))
    days = span.select("loai_vang", F.explode(F.sequence("lo", "hi")).alias("ngay"))
    x = days.join(q, on=["loai_vang", "ngay"], how="left")
    upto = Window.partitionBy("loai_vang").orderBy("ngay").rowsBetween(Window.unboundedPreceding, 0)
    return x.select(
        "loai_vang",
        "ngay",
        "gia_mua",
        "gia_ban",
        F.col("gia_mua").isNull().cast("int").alias("is_missing"),
        F.last("gia_mua", ignorenulls=True).over(upto).alias("last_buy"),
        F.last("gia_ban", ignorenulls=True).over(upto).alias("last_sell"),
    )


def gold_price_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_series(parsed_once(_staged(spark, data_dir), "gold-quotes"))


def price_quantiles(staging: DataFrame) -> DataFrame:
    q = approx_rank_quantiles(F.col("gia_ban").cast("double"), [0.5, 0.9])
    return staging.groupBy("loai_vang").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "loai_vang", "n", F.col("q")[0].alias("p50_sell"), F.col("q")[1].alias("p90_sell")
    )


def gold_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quantiles(_staged(spark, data_dir))
