"""Exchange rates: JSON documents -> one row per currency -> staging -> atomic.

Both layers are insert-only by id (base, currency, day), so the first
document fetched for a day wins, however late later ones arrive. JSON is
parsed with Spark's own reader; no Python runs per document.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import feed_date, hash_key
from ledgerlark.operators import dedup_first, insert_if_absent
from ledgerlark.plans.common import Landing, append_new, approx_rank_quantiles, fresh_warehouse, quarantine, ts_lit
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.tables import Warehouse, read_table

TEXTS = ["base_code", "time_last_update_utc", "time_next_update_utc"]
DOC_SCHEMA = f"result: string, `error-type`: string, {': variant, '.join(TEXTS)}: variant, conversion_rates: map<string,variant>"
RATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("etl_date", T.DateType()),
        T.StructField("time_last_update_utc", T.StringType()),
        T.StructField("time_next_update_utc", T.StringType()),
        T.StructField("base_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)
USD, VND = "USD", "VND"
DEFAULT_THRESHOLD = 0.01


_NUMBER = r"\A(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _only(body: str, kind: str, read: Callable[[Column], Column] = lambda value: value):
    """``read`` of the one JSON value that the text holds, or null. Spark's reader stops
    after the first value; as an array's only element, text that follows is an error.
    The lambda binds the parsed value, so that it is parsed once however often it is used."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>")
    return F.transform(F.array(values), lambda v: F.when((F.size(v) == 1) & v[0].isNotNull(), read(v[0])))[0]


def _typed(doc: Column) -> Column:
    text = (F.when(F.schema_of_variant(doc[c]) == "STRING", F.variant_get(doc[c], "$", "string")).alias(c) for c in TEXTS)
    rates = F.transform_values(doc["conversion_rates"], lambda _, v: F.when(F.schema_of_variant(v).rlike(_NUMBER), F.try_variant_get(v, "$", "double")))
    return F.struct(doc["result"].alias("result"), doc["error-type"].alias("error_type"), *text, rates.alias("conversion_rates"))


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Distinct documents as ``doc``, the typed fields of their JSON object, or null if
    the body is none. Bodies are parsed before copies are dropped: what follows reads the
    result, where the optimiser would otherwise repeat the parser for every field."""
    return docs.select("doc_idx", "fetched_at", "status", "body", _only("body", f"struct<{DOC_SCHEMA}>", _typed).alias("doc")).dropDuplicates(["doc_idx"])


def usable_document():
    """A JSON object with text base code and update times and a rate object."""
    doc = F.col("doc")
    return (
        doc.isNotNull()
        & doc.base_code.isNotNull()
        & doc.time_last_update_utc.isNotNull()
        & doc.time_next_update_utc.isNotNull()
        & doc.conversion_rates.isNotNull()
    )


def _rate_entries():
    """Currency keys in first-seen order with their last value: a key written
    twice in one object keeps its first position and its last value, as JSON
    readers that build a dictionary do. Documents without repeated keys take
    the direct path."""
    m = F.col("doc.conversion_rates")
    keys = F.map_keys(m)
    distinct = F.array_distinct(keys)
    last_values = F.transform(
        distinct,
        lambda k: F.aggregate(F.map_entries(m), F.lit(None).cast("double"), lambda acc, e: F.when(e["key"] == k, e["value"]).otherwise(acc)),
    )
    values = F.when(F.size(distinct) == F.size(keys), F.map_values(m)).otherwise(last_values)
    return F.arrays_zip(distinct.alias("currency"), values.alias("rate"))


def rate_rows(docs: DataFrame) -> DataFrame:
    """One row per currency of every usable document, header fields repeated."""
    p = parsed_documents(docs).where(usable_document())
    x = p.select("doc_idx", "fetched_at", "doc", F.posexplode(_rate_entries()).alias("pos", "e"))
    date_key = feed_date(F.col("doc.time_last_update_utc"))
    return x.select(
        "doc_idx",
        F.col("pos").cast("int").alias("pos"),
        hash_key(F.col("doc.base_code"), F.col("e.currency"), F.date_format(date_key, "yyyy-MM-dd"), sep="_").alias("id"),
        date_key.alias("date_key"),
        F.col("doc.time_last_update_utc").alias("time_last_update_utc"),
        F.col("doc.time_next_update_utc").alias("time_next_update_utc"),
        F.col("doc.base_code").alias("base_code"),
        F.col("e.currency").alias("currency"),
        F.col("e.rate").alias("rate"),
        "fetched_at",
    )


def doc_errors(docs: DataFrame) -> DataFrame:
    """Documents that give no rates, with the reason."""
    p = parsed_documents(docs).where(~usable_document())
    is_json = F.col("doc").isNotNull() | _only("body", "variant").isNotNull()
    reason = (
        F.when(~is_json, F.lit("malformed_json"))
        .when(F.col("doc.result") == "error", F.lit("error_result"))
        .otherwise(F.lit("missing_field"))
    )
    return p.select("doc_idx", "status", reason.alias("reason"), F.col("doc.error_type").alias("error_type"))


def value_rejects(docs: DataFrame) -> DataFrame:
    """Entries of ``conversion_rates`` whose value is neither a number nor
    null: text, booleans, arrays or objects. Such an entry
    has no rate. Every entry of the object is listed in order,
    repeated keys included, with its JSON type and its raw JSON text.

    The object is read as a variant, so types come from the JSON itself and
    no Python runs per document."""
    d = docs.dropDuplicates(["doc_idx"]).select(
        "doc_idx", "status", F.from_json("body", "struct<conversion_rates: map<string, variant>>").alias("v")
    )
    x = d.select("doc_idx", "status", F.posexplode(F.map_entries("v.conversion_rates")).alias("pos", "e"))
    kind = F.lower(F.regexp_extract(F.schema_of_variant("e.value"), r"\A([A-Za-z]+)", 1))
    numeric = kind.isin("decimal", "bigint", "int", "smallint", "tinyint", "double", "float")
    return x.where(~numeric & (kind != "void")).select(
        "doc_idx",
        "status",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.key").alias("currency"),
        kind.alias("value_type"),
        F.to_json("e.value").alias("raw_value"),
    )


def staging_rows(rows: DataFrame, run_ts: datetime) -> DataFrame:
    """Complete rows, the first per id by fetch time, document and position."""
    complete = rows.dropna()
    first = dedup_first(complete, ["id"], ["fetched_at", "doc_idx", "pos"])
    return first.select(
        "id", "date_key", F.to_date(ts_lit(run_ts)).alias("etl_date"), "time_last_update_utc", "time_next_update_utc", "base_code", "currency", "rate"
    )


class RateLoad:
    """Exchange-rate load: insert-only into staging, then insert-only into atomic.
    ``atomic_seed`` is the atomic table as it stood before this warehouse was used."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, atomic_seed: DataFrame | None = None):
        self.spark, self.wh = spark, warehouse
        self.seed = spark.createDataFrame([], RATE_SCHEMA) if atomic_seed is None else atomic_seed.select(*RATE_SCHEMA.names)

    def atomic(self) -> DataFrame:
        return self.seed.union(self.wh.read("atomic", "rate", RATE_SCHEMA))

    def stage(self, docs: DataFrame, run_ts: datetime) -> DataFrame:
        """Store unseen documents, quarantine those without rates and append unseen
        rates to staging; returns the staging rows added."""
        landing = Landing(self.wh, "rate_docs")
        landing.land(docs, "doc_idx")
        todo = landing.unstaged()
        docs = landing.read(docs.schema, todo)
        quarantine(self.wh, doc_errors(docs), "rate_docs")
        added = append_new(self.wh, staging_rows(rate_rows(docs), run_ts), "staging", "rate", ["id"], RATE_SCHEMA)
        landing.mark_staged(todo)
        return added

    def sync(self) -> DataFrame:
        """Copy the ids that the atomic table lacks from all of staging; returns them."""
        staging = self.wh.read("staging", "rate", RATE_SCHEMA)
        return self.wh.append(insert_if_absent(staging, self.atomic(), ["id"]), "atomic", "rate")

    def run(self, docs: DataFrame, run_ts: datetime) -> tuple[DataFrame, dict[str, int]]:
        """The atomic table, and how many rows each layer gained."""
        self.stage(docs, run_ts)
        self.sync()
        return self.atomic(), {layer: self.wh.rows_appended(layer, "rate") for layer in ("staging", "atomic")}


def vnd_cross(staging: DataFrame) -> DataFrame:
    """Dong per unit of each currency per day, from the USD-based rates."""
    usd = staging.where(F.col("base_code") == USD)
    vnd = usd.where(F.col("currency") == VND).select("date_key", F.col("rate").alias("vnd_rate"))
    return (
        usd.where(F.col("rate") != 0)
        .join(vnd, on="date_key")
        .select("date_key", "currency", F.try_divide(F.col("vnd_rate"), F.col("rate")).alias("vnd_per_unit"))
    )


def daily_change(staging: DataFrame) -> DataFrame:
    w = Window.partitionBy("base_code", "currency").orderBy("date_key")
    prev_rate = F.lag("rate").over(w)
    x = staging.select("base_code", "currency", "date_key", "rate", F.lag("date_key").over(w).alias("prev_date"), prev_rate.alias("prev_rate"))
    pct = F.when(F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0), (F.try_divide(F.col("rate"), F.col("prev_rate")) - 1) * 100)
    return x.withColumn("pct_change", pct)


def coverage_gaps(staging: DataFrame) -> DataFrame:
    """Calendar days between each base's first and last day with no row."""
    span = staging.groupBy("base_code").agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = span.select("base_code", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    have = staging.select("base_code", F.col("date_key").alias("missing_date")).distinct()
    return days.join(have, on=["base_code", "missing_date"], how="left_anti")


def change_quantiles(changes: DataFrame) -> DataFrame:
    x = changes.where((F.col("base_code") == USD) & F.col("pct_change").isNotNull())
    return x.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), approx_rank_quantiles(F.col("pct_change"), [0.01, 0.99]).alias("q")).select(
        "currency", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p99")
    )


def consistency_check(staging: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Non-USD-based rates that disagree with the USD cross rate of the day by
    more than ``threshold`` (relative)."""
    usd = staging.where(F.col("base_code") == USD).select("date_key", "currency", "rate")
    usd_x = usd.select("date_key", "currency", F.col("rate").alias("usd_x"))
    usd_b = usd.where(F.col("rate") != 0).select("date_key", F.col("currency").alias("base_code"), F.col("rate").alias("usd_b"))
    r = staging.where(F.col("base_code") != USD).join(usd_x, on=["date_key", "currency"]).join(usd_b, on=["date_key", "base_code"])
    implied = F.try_divide(F.col("usd_x"), F.col("usd_b"))
    x = r.select("base_code", "currency", "date_key", "rate", implied.alias("implied"))
    dev = F.try_divide(F.col("rate"), F.col("implied")) - 1
    return x.withColumn("deviation", dev).where(F.abs(F.col("deviation")) > threshold)


# ------------------------------------------------------- jobs over a data folder
def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_docs")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_rows(rate_rows(_docs(spark, data_dir)), REPLAY_RUN_TS)


def rate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_rows(_docs(spark, data_dir)).drop("fetched_at")


def rate_doc_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_errors(_docs(spark, data_dir))


def rate_rejects_by_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_rejects(read_table(spark, data_dir, "rate_docs", ["doc_idx", "status", "body"]))


def rate_staging_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    return RateLoad(spark, fresh_warehouse(spark, "rate-load", warehouse_root)).stage(_docs(spark, data_dir), run_ts)


def exchange_rate_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    atomic, _ = RateLoad(spark, fresh_warehouse(spark, "rate-load", warehouse_root)).run(_docs(spark, data_dir), run_ts)
    return atomic


def rate_atomic_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    return exchange_rate_load_job(spark, data_dir, run_ts)


def rate_load_counts_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    _, counts = RateLoad(spark, fresh_warehouse(spark, "rate-load")).run(_docs(spark, data_dir), run_ts)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "layer string, inserted bigint")


def rate_vnd_cross_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vnd_cross(_staged(spark, data_dir))


def rate_daily_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_change(_staged(spark, data_dir))


def rate_coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(_staged(spark, data_dir))


def rate_change_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_quantiles(daily_change(_staged(spark, data_dir)))


def rate_consistency_check_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return consistency_check(_staged(spark, data_dir), threshold)


def rate_warehouse_resync_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Add the rates of all stored documents that the rate table of earlier runs lacks."""
    load = RateLoad(spark, fresh_warehouse(spark, "rate-load", warehouse_root), read_table(spark, data_dir, "rate_atomic"))
    return load.run(read_table(spark, data_dir, "rate_docs"), run_ts)[0]
