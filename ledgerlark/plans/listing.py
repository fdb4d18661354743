"""Report listings: paginated pages -> report entries -> staging -> versioned history.

A crawl fetches pages 1..last of each report type; the last page number is
read from page 1. Entries are keyed by md5 of title and publication date.
History is SCD type 2: a changed entry closes its version and opens the next,
a vanished one is closed as deleted, and a returning one opens a new version.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import build_url, md5_concat
from ledgerlark.functions.dates import day_month_year
from ledgerlark.operators import dedup_first, distinct_keys, scd2_merge
from ledgerlark.plans.common import Landing, append_new, fresh_warehouse, parsed_once, ts_lit
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.html import LISTING_BLOCK_FIELDS, PAGE_LINK_FIELDS, extract_rows, listing_block_rows, page_link_texts
from ledgerlark.sources.tables import Warehouse, read_table

REPORT_TYPES = [10, 11, 12]
PAGE_KEY = ["site", "report_type", "crawl_date"]
ENTRY_COLUMNS = ["report_type", "title", "date_publish", "link"]
TRACKED = ["title", "link", "date_publish"]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("report_type", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_publish", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("date_update", T.TimestampType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("report_type", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_publish", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("is_current", T.IntegerType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def last_pages(pages: DataFrame) -> DataFrame:
    """Per first page of a listing, the largest all-ASCII-digit pagination
    text (no surrounding spaces), or 1 when there is none."""
    first = pages.where(F.col("page") == 1)
    links = extract_rows(first, "body", _link_array, [T.StructField("texts", T.ArrayType(T.StringType()))], PAGE_KEY)
    nums = F.transform(F.filter("texts", lambda t: t.rlike(r"\A[0-9]+\z")), lambda t: t.try_cast("int"))
    return links.select(*PAGE_KEY, F.coalesce(F.array_max(nums), F.lit(1)).alias("last_page"))


def _link_array(body: str | None) -> list[tuple]:
    return [([t for (t,) in page_link_texts(body)],)]


def page_requests(pages: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Pages 1..last of every listing, with whether a 200 fetch of it is stored."""
    last = last_pages(pages) if last is None else last
    wanted = last.where(F.col("last_page") >= 1).select(*PAGE_KEY, F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page"))
    fetched = pages.where(F.col("status") == 200).select(*PAGE_KEY, "page", F.lit(True).alias("available")).dropDuplicates([*PAGE_KEY, "page"])
    return wanted.join(fetched, on=[*PAGE_KEY, "page"], how="left").select(
        *PAGE_KEY, "page", F.coalesce(F.col("available"), F.lit(False)).alias("available")
    )


def blocks(pages: DataFrame, prefix: str | None = None, last: DataFrame | None = None) -> DataFrame:
    """Report entries of every requested page (page within the listing's page
    count). ``news_id`` is md5 of title followed by the publication date. Links begin
    with ``prefix``, or with the document folder of the page's site."""
    last = last_pages(pages) if last is None else last
    inside = pages.join(last, on=PAGE_KEY).where(F.col("page") <= F.col("last_page"))
    rows = extract_rows(inside, "body", listing_block_rows, LISTING_BLOCK_FIELDS, ["fetch_id", *PAGE_KEY, "page"])
    folder = F.concat(F.lit("https://"), "site", F.lit("/document/")) if prefix is None else F.lit(prefix)
    link = F.when(F.col("href").isNotNull(), build_url("%s%s/vi/%s", folder, "report_type", "href"))
    return rows.select(
        "fetch_id",
        "block_pos",
        *PAGE_KEY,
        md5_concat("title", "date_publish").alias("news_id"),
        "title",
        "date_publish",
        link.alias("link"),
        "page",
    )


def first_entries(b: DataFrame) -> DataFrame:
    """Entries with a title and a link, the first per news id by crawl date,
    site, report type, page and block."""
    ok = b.where(F.col("title").isNotNull() & F.col("link").isNotNull())
    return dedup_first(ok, ["news_id"], ["crawl_date", "site", "report_type", "page", "block_pos"])


def staging_rows(b: DataFrame, run_ts: datetime) -> DataFrame:
    return first_entries(b).select("news_id", "report_type", "title", "date_publish", "link", ts_lit(run_ts).alias("date_update"))


def history_from_snapshots(b: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Versioned history over every crawl date at once, equal to applying the crawls one
    by one.

    Each crawl date is a snapshot; its time is the date at 00:00. A version opens when an
    entry first appears, comes back, or has another title, link or date. It closes when
    that happens, or as deleted when the site that last listed the entry is crawled
    without it. A crawl of other sites says nothing about it. One shuffle by news id; no
    snapshot loop.

    ``by`` names columns (such as ``site``) that split the history: each value has its
    own versions, also of an entry that several list."""
    key = [*(by or []), "news_id"]
    place = [c for c in ["site", "report_type", "page", "block_pos"] if c not in key]
    first = dedup_first(b, [*key, "crawl_date"], place)
    # per site, the crawl after each; as many rows as sites were crawled on days
    crawls = distinct_keys(b, ["site", "crawl_date"])
    crawls = crawls.withColumn("next_crawl", F.lead("crawl_date").over(Window.partitionBy("site").orderBy("crawl_date")))
    w = Window.partitionBy(*key).orderBy("crawl_date")
    missed = F.lag("next_crawl").over(w) < F.col("crawl_date")
    same = F.lag("crawl_date").over(w).isNotNull() & ~F.coalesce(missed, F.lit(False))
    for c in TRACKED:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    x = first.join(crawls, ["site", "crawl_date"]).withColumn("_start", (~same).cast("int"))
    x = x.withColumn("version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = x.groupBy(*key, "version").agg(
        F.min(F.struct("crawl_date", *ENTRY_COLUMNS)).alias("first"),
        F.max(F.struct("crawl_date", "next_crawl")).getField("next_crawl").alias("missed"),
    )
    # the version ends with the next one, unless its site was crawled without the entry before
    v = v.withColumn("next", F.lead("first.crawl_date").over(Window.partitionBy(*key).orderBy("version")))
    deleted = F.col("missed").isNotNull() & (F.col("next").isNull() | (F.col("missed") < F.col("next")))
    valid_to = F.least("missed", "next")
    return v.select(
        *key,
        F.col("version").cast("int").alias("version"),
        *[F.col(f"first.{c}").alias(c) for c in ENTRY_COLUMNS],
        valid_to.isNull().cast("int").alias("is_current"),
        deleted.cast("int").alias("is_deleted"),
        F.col("first.crawl_date").cast("timestamp").alias("valid_from"),
        valid_to.cast("timestamp").alias("valid_to"),
    )


def as_of(history: DataFrame, t: datetime) -> DataFrame:
    ts = ts_lit(t)
    live = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    return history.where(live).select("news_id", "report_type", "title", "date_publish", "link", "valid_from")


def version_log(history: DataFrame) -> DataFrame:
    return history.groupBy("news_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum((F.col("is_deleted") == 1).cast("long")).alias("n_deletions"),
        F.min("valid_from").alias("first_seen"),
        F.greatest(F.max("valid_from"), F.max("valid_to")).alias("last_change"),
        F.max(F.col("is_current") == 1).alias("is_live"),
    )


def publication_counts(staging: DataFrame) -> DataFrame:
    month = F.trunc(day_month_year("date_publish"), "month")
    return staging.groupBy("report_type", month.alias("pub_month")).agg(F.count_distinct("news_id").alias("n"))


class ListingLoad:
    """Listing load: stage new entries, then sync history from all of staging."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, prefix: str | None = None):
        self.spark, self.wh, self.prefix = spark, warehouse, prefix

    def stage(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        """Store unseen pages and append unseen entries to staging. A listing that
        gained pages is read whole: its first page, which tells the page count, may
        have come in another run."""
        landing = Landing(self.wh, "listing_pages")
        landing.land(pages, "fetch_id")
        todo = landing.unstaged()
        grown = landing.read(pages.schema, todo).select(*PAGE_KEY)
        entries = blocks(landing.read(pages.schema).join(grown, PAGE_KEY, "left_semi"), self.prefix)
        added = append_new(self.wh, parsed_once(staging_rows(entries, run_ts), "listing-entries"), "staging", "listing", ["news_id"], STAGING_SCHEMA)
        landing.mark_staged(todo)
        return added

    def sync(self, run_ts: datetime) -> DataFrame:
        staging = self.wh.read("staging", "listing", STAGING_SCHEMA).select("news_id", *ENTRY_COLUMNS)
        history = self.wh.read_current("atomic", "listing_history", HISTORY_SCHEMA)
        if staging.limit(1).count() == 0:
            return history
        nxt = scd2_merge(staging, history, ["news_id"], TRACKED, run_ts).select(*HISTORY_SCHEMA.names)
        v = self.wh.write_next(nxt, "atomic", "listing_history")
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.wh.path('atomic', 'listing_history')}/v={v}")

    def run(self, pages: DataFrame, run_ts: datetime) -> DataFrame:
        self.stage(pages, run_ts)
        return self.sync(run_ts)


# ------------------------------------------------------- jobs over a data folder
def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def listing_last_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_pages(_pages(spark, data_dir))


def listing_page_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_requests(_pages(spark, data_dir))


def listing_blocks_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return blocks(_pages(spark, data_dir), prefix).drop("page")


def listing_staging_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, prefix: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    load = ListingLoad(spark, fresh_warehouse(spark, "listing-load", warehouse_root), prefix)
    return load.stage(_pages(spark, data_dir), run_ts)


def report_listing_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, prefix: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    load = ListingLoad(spark, fresh_warehouse(spark, "listing-load", warehouse_root), prefix)
    return load.run(_pages(spark, data_dir), run_ts)


def listing_history_scd2_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return history_from_snapshots(parsed_once(blocks(_pages(spark, data_dir), prefix), "listing-blocks"))


def listing_history_by_site_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """History kept per site: each site's crawls open and close only that
    site's entries."""
    return history_from_snapshots(parsed_once(blocks(_pages(spark, data_dir), prefix), "listing-blocks"), by=["site"])


# Moment at which ``listing_as_of`` reads the history when no time is given.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def listing_as_of_job(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_AS_OF, prefix: str | None = None) -> DataFrame:
    return as_of(listing_history_scd2_job(spark, data_dir, prefix), t)


def listing_version_log_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return version_log(listing_history_scd2_job(spark, data_dir, prefix))


def listing_publication_counts_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return publication_counts(staging_rows(blocks(_pages(spark, data_dir), prefix), REPLAY_RUN_TS))
