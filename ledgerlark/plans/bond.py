"""Government bond yields: fetched pages -> quotes -> staging -> upserted atomic table.

Only pages fetched with HTTP 200 are parsed; other pages and unparseable rows
go to a quarantine table instead of failing the load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import hash_key, last_token, strict_double
from ledgerlark.operators import dedup_first, dedup_latest, upsert
from ledgerlark.plans.common import Landing, append_new, fresh_warehouse, parsed_once, quarantine, ts_lit
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.html import BOND_ROW_FIELDS, bond_table_rows, extract_rows
from ledgerlark.sources.tables import Warehouse, read_table

NUMBERS = {"yield_value": "yield_text", "previous": "previous_text", "high": "high_text", "low": "low_text", "change": "change_text"}
BOND_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tenor", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in NUMBERS]
    + [
        T.StructField("change_pct", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("etl_timestamp", T.LongType()),
    ]
)
TRACKED = ["yield_value", "change"]
ASSIGNED = ["yield_value", "previous", "high", "low", "change", "change_pct", "etl_timestamp"]
# Tenors that form a yield curve, shortest first.
CURVE_TENORS = ["3M", "6M", "1Y", "2Y", "3Y", "5Y", "7Y", "10Y", "15Y", "20Y", "30Y"]
DEFAULT_BENCHMARK = "United States"


def candidate_rows(pages: DataFrame) -> DataFrame:
    """Body rows with nine or more cells from the bond tables of 200 pages,
    with numbers parsed (null when the text is not a number)."""
    ok = pages.where(F.col("status") == 200)
    rows = extract_rows(ok, "body", bond_table_rows, BOND_ROW_FIELDS, ["doc_idx", "fetched_at"])
    for out, src in NUMBERS.items():
        rows = rows.withColumn(out, strict_double(src, delete="+," if out == "change" else ","))
    return rows


def _reason():
    bad = F.lit(False)
    for c in NUMBERS:
        bad = bad | F.col(c).isNull()
    return F.when(F.col("name") == "", F.lit("empty_name")).when(bad, F.lit("bad_number"))


def quotes(pages: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Bond quotes; rows with an empty name or an unparseable number are left
    out (see ``rejects``). The id joins country (``None`` when missing), name,
    tenor and time with pipes."""
    rows = (candidate_rows(pages) if candidates is None else candidates).where(_reason().isNull())
    tenor = last_token("name")
    return rows.select(
        "doc_idx",
        "table_pos",
        "row_pos",
        hash_key("country", "name", tenor, "time").alias("id"),
        "country",
        "name",
        tenor.alias("tenor"),
        *NUMBERS.keys(),
        "change_pct",
        "time",
        "fetched_at",
    )


def rejects(pages: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Pages not fetched with 200, and rows that cannot be parsed."""
    bad_pages = pages.where(F.col("status") != 200).select(
        "doc_idx", F.lit(None).cast("int").alias("table_pos"), F.lit(None).cast("int").alias("row_pos"), F.lit("http_status").alias("reason")
    )
    cands = candidate_rows(pages) if candidates is None else candidates
    bad_rows = cands.select("doc_idx", "table_pos", "row_pos", _reason().alias("reason")).where(F.col("reason").isNotNull())
    return bad_pages.unionByName(bad_rows)


def staging_rows(q: DataFrame, run_ts: datetime) -> DataFrame:
    complete = q.dropna()
    first = dedup_first(complete, ["id"], ["fetched_at", "doc_idx", "table_pos", "row_pos"])
    return first.select(*BOND_SCHEMA.names[:-1], F.unix_seconds(ts_lit(run_ts)).alias("etl_timestamp"))


def upsert_atomic(staging: DataFrame, atomic: DataFrame) -> DataFrame:
    return upsert(staging, atomic, ["id"], TRACKED, ASSIGNED)


class BondLoad:
    """``atomic_seed`` is the atomic table as it stood before this warehouse was used."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, atomic_seed: DataFrame | None = None):
        self.spark, self.wh, self.seed = spark, warehouse, atomic_seed

    def stage(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        """Store unseen pages, quarantine bad pages and rows and append unseen
        quotes to staging; each page is parsed once, whatever is run again."""
        landing = Landing(self.wh, "bond_pages")
        landing.land(pages, "doc_idx")
        todo = landing.unstaged()
        pages = landing.read(pages.schema, todo)
        cands = self.wh.materialize(candidate_rows(pages), "bond-candidates")
        quarantine(self.wh, rejects(pages, cands), "bond_rows")
        added = append_new(self.wh, staging_rows(quotes(pages, cands), run_ts), "staging", "bond", ["id"], BOND_SCHEMA)
        landing.mark_staged(todo)
        return added

    def sync(self) -> DataFrame:
        staging = self.wh.read("staging", "bond", BOND_SCHEMA)
        atomic = self.wh.read_current("atomic", "bond", BOND_SCHEMA, self.seed)
        v = self.wh.write_next(upsert_atomic(staging, atomic), "atomic", "bond")
        return self.spark.read.schema(BOND_SCHEMA).parquet(f"{self.wh.path('atomic', 'bond')}/v={v}")

    def run(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        self.stage(pages, run_ts)
        return self.sync()


def yield_curve(q: DataFrame) -> DataFrame:
    """Per country and fetch day, the day's last page holding the country,
    one column per tenor (first row of that tenor on the page)."""
    x = q.where(F.col("country").isNotNull()).withColumn("fetch_day", F.to_date("fetched_at"))
    # The last page per country and day is a partial aggregate (a hot
    # country-day shrinks on every map task); rows are then kept by a join on
    # the page itself, which spreads a hot group over its pages.
    last = x.groupBy("country", "fetch_day").agg(F.max(F.struct("fetched_at", "doc_idx")).alias("_last"))
    last = last.select("country", "fetch_day", F.col("_last.fetched_at").alias("fetched_at"), F.col("_last.doc_idx").alias("doc_idx"))
    x = x.join(last, on=["country", "fetch_day", "fetched_at", "doc_idx"], how="left_semi")
    pivot = x.groupBy("country", "fetch_day").pivot("tenor", CURVE_TENORS).agg(
        F.min(F.struct("table_pos", "row_pos", "yield_value")).getField("yield_value")
    )
    return pivot.select("country", "fetch_day", *[F.col(t).alias(f"y_{t.lower()}") for t in CURVE_TENORS])


def change_check(q: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    gap = F.col("yield_value") - F.col("previous") - F.col("change")
    return q.where(F.abs(gap) > tolerance).select("doc_idx", "table_pos", "row_pos", "name", "yield_value", "previous", "change", gap.alias("gap"))


def long_curve(curve: DataFrame) -> DataFrame:
    """The curve with one row per country, day and quoted tenor."""
    stack = ", ".join(f"'{t}', y_{t.lower()}" for t in CURVE_TENORS)
    rows = curve.select("country", "fetch_day", F.expr(f"stack({len(CURVE_TENORS)}, {stack}) as (tenor, yield_value)"))
    return rows.where(F.col("yield_value").isNotNull())


def spread_to_benchmark(curve: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    long = long_curve(curve)
    bench = long.where(F.col("country") == benchmark).select("fetch_day", "tenor", F.col("yield_value").alias("benchmark_yield"))
    return (
        long.where(F.col("country") != benchmark)
        .join(bench, on=["fetch_day", "tenor"])
        .select("country", "fetch_day", "tenor", "yield_value", "benchmark_yield", ((F.col("yield_value") - F.col("benchmark_yield")) * 100).alias("spread_bp"))
    )


def latest_yields(q: DataFrame) -> DataFrame:
    """Latest quote per (country, name): the newest page, then its first row."""
    x = q.where(F.col("country").isNotNull()).withColumn("_tp", -F.col("table_pos")).withColumn("_rp", -F.col("row_pos"))
    last = dedup_latest(x.select("country", "name", "tenor", "yield_value", "change", "time", "fetched_at", "doc_idx", "_tp", "_rp"), ["country", "name"], ["fetched_at", "doc_idx", "_tp", "_rp"])
    return last.select("country", "name", "tenor", "yield_value", "change", "time", "fetched_at")


# ------------------------------------------------------- jobs over a data folder
def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bond_pages")


def bond_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes(_pages(spark, data_dir)).drop("fetched_at")


def bond_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_pages(spark, data_dir))


def bond_staging_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    load = BondLoad(spark, fresh_warehouse(spark, "bond-load", warehouse_root))
    return load.stage(_pages(spark, data_dir), run_ts)


def bond_yield_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    load = BondLoad(spark, fresh_warehouse(spark, "bond-load", warehouse_root))
    return load.run(_pages(spark, data_dir), run_ts)


def bond_atomic_upsert_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    return bond_yield_load_job(spark, data_dir, run_ts)


def bond_warehouse_resync_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Upsert the quotes of all stored pages into the bond table of earlier runs."""
    load = BondLoad(spark, fresh_warehouse(spark, "bond-load", warehouse_root), read_table(spark, data_dir, "bond_atomic"))
    return load.run(_pages(spark, data_dir), run_ts)


def bond_yield_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_curve(parsed_once(quotes(_pages(spark, data_dir)), "bond-quotes"))


def bond_change_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_check(quotes(_pages(spark, data_dir)))


def bond_spread_to_benchmark_job(spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    return spread_to_benchmark(bond_yield_curve_job(spark, data_dir), benchmark)


def bond_latest_yields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_yields(quotes(_pages(spark, data_dir)))
