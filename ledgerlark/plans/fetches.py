"""Reports over stored fetches of all four page and document sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.plans.rates import parsed_documents, usable_document
from ledgerlark.functions import feed_date
from ledgerlark.sources.tables import read_table


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, id, fetched_at, status) of every stored fetch; only these
    columns are read from the page tables, never the bodies."""
    parts = [
        ("gold", "gold_pages", "doc_idx"),
        ("bond", "bond_pages", "doc_idx"),
        ("listing", "listing_pages", "fetch_id"),
        ("rate", "rate_docs", "doc_idx"),
    ]
    out = None
    for source, table, id_col in parts:
        df = read_table(spark, data_dir, table).select(
            F.lit(source).alias("source"), F.col(id_col).cast("long").alias("id"), "fetched_at", "status"
        )
        out = df if out is None else out.unionByName(df)
    return out


def status_report(log: DataFrame) -> DataFrame:
    """Distinct fetches per source, fetch day and HTTP status."""
    return log.groupBy("source", F.to_date("fetched_at").alias("fetch_day"), "status").agg(F.count_distinct("id").alias("n"))


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches made after the day whose data they hold."""
    gold = read_table(spark, data_dir, "gold_pages").select(
        F.lit("gold").alias("source"), F.col("doc_idx").alias("id"), F.col("request_date").alias("data_date"), "fetched_at"
    )
    listing = read_table(spark, data_dir, "listing_pages").select(
        F.lit("listing").alias("source"), F.col("fetch_id").alias("id"), F.col("crawl_date").alias("data_date"), "fetched_at"
    )
    docs = parsed_documents(read_table(spark, data_dir, "rate_docs"))
    rate = docs.where(usable_document()).select(
        F.lit("rate").alias("source"), F.col("doc_idx").alias("id"), feed_date(F.col("doc.time_last_update_utc")).alias("data_date"), "fetched_at"
    ).where(F.col("data_date").isNotNull())
    allf = gold.unionByName(listing).unionByName(rate).dropDuplicates(["source", "id"])
    days = F.datediff(F.to_date("fetched_at"), F.col("data_date"))
    return allf.where(days > 0).select("source", "id", "data_date", "fetched_at", days.alias("days_late"))


def fetch_status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_report(fetch_log(spark, data_dir))


def late_fetch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_fetches(spark, data_dir)
