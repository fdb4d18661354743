"""Streaming versions of the five loads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.plans import balance, bond, gold, listing, rates
from ledgerlark.plans.common import ts_lit
from ledgerlark.sources.tables import Warehouse, is_folder
from ledgerlark.sources.workbook import decode_workbooks, workbook_files

STAMP_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("stamp", T.TimestampType())])


class BatchStamps:
    """One load stamp per micro-batch, recorded the first time the batch runs
    so that a replayed batch reuses it."""

    def __init__(self, wh: Warehouse, stream: str, clock: Callable[[], datetime] | None = None):
        self.wh, self.table = wh, f"{stream}_stamps"
        self.clock = clock or (lambda: datetime.now(timezone.utc).replace(microsecond=0))

    def stamp(self, batch_id: int) -> datetime:
        seen = self.wh.read("meta", self.table, STAMP_SCHEMA).where(F.col("batch_id") == batch_id).select("stamp").limit(1).collect()
        if seen:
            return seen[0]["stamp"]
        ts = self.clock()
        self.wh.append(self.wh.spark.createDataFrame([(batch_id, ts)], STAMP_SCHEMA), "meta", self.table)
        return ts


class Source:
    """Files arriving in ``folder`` whose names match ``pattern``."""

    def __init__(self, folder: str, pattern: str = "*.parquet", file_format: str = "parquet"):
        self.folder, self.pattern, self.format = folder.rstrip("/"), pattern, file_format

    def schema(self, spark: SparkSession) -> T.StructType:
        return spark.read.format(self.format).option("pathGlobFilter", self.pattern).load(self.folder).schema


def run_stream(
    spark: SparkSession,
    source: Source,
    schema: T.StructType,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Run a file-source stream until everything available is
    processed (``availableNow``), calling ``process(batch, batch_id)`` per
    micro-batch. Each file is read once; the checkpoint remembers which."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", source.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        reader.format(source.format).load(source.folder)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def gold_quote_stream(spark, source, wh: Warehouse, checkpoint: str, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Gold pages as they arrive: unseen quotes to staging, then the atomic
    table mirrored from all of staging. Returns the atomic table."""
    stamps = BatchStamps(wh, "gold", clock)
    load = gold.GoldLoad(spark, wh)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        load.stage(batch, ts)
        load.sync(ts)

    run_stream(spark, source, source.schema(spark), checkpoint, process, max_files_per_trigger)
    return wh.read_current("atomic", "gold", gold.GOLD_SCHEMA)


def bond_quote_stream(spark, source, wh: Warehouse, checkpoint: str, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Bond pages as they arrive: unseen quotes to staging, then an upsert of
    all of staging into the atomic table."""
    stamps = BatchStamps(wh, "bond", clock)
    load = bond.BondLoad(spark, wh)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        load.stage(batch, ts)
        load.sync()

    run_stream(spark, source, source.schema(spark), checkpoint, process, max_files_per_trigger)
    return wh.read_current("atomic", "bond", bond.BOND_SCHEMA)


def rate_doc_stream(spark, source, wh: Warehouse, checkpoint: str, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Rate documents as they arrive: ids staging lacks are appended, then
    ids the atomic table lacks are copied from all of staging. Seen ids are
    remembered in the tables themselves, so they are never forgotten."""
    stamps = BatchStamps(wh, "rate", clock)
    load = rates.RateLoad(spark, wh)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        load.stage(batch, ts)
        load.sync()

    run_stream(spark, source, source.schema(spark), checkpoint, process, max_files_per_trigger)
    return wh.read("atomic", "rate", rates.RATE_SCHEMA)


LAST_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("report_type", T.IntegerType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("last_page", T.IntegerType()),
    ]
)


LISTING_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("crawl_date", T.DateType()),
        T.StructField("site", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("block_pos", T.IntegerType()),
        *listing.STAGING_SCHEMA.fields,
    ]
)


def listing_page_stream(spark, source, wh: Warehouse, checkpoint: str, prefix: str | None = None, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Listing pages as they arrive: the report entries of each batch are stored
    with their place in the crawl, and the earliest of each news id counts, so
    the result doesn't depend on how pages were dealt over batches. A page can only be read once the first page of its
    listing has given the page count, so pages that arrive before it wait in
    a pending table. History is never synced from a batch alone."""
    stamps = BatchStamps(wh, "listing", clock)
    schema = source.schema(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        wh.append(listing.last_pages(batch), "meta", "listing_last_pages")
        known = wh.read("meta", "listing_last_pages", LAST_PAGE_SCHEMA).dropDuplicates(listing.PAGE_KEY)
        pending = wh.read_current("meta", "listing_pending", schema)
        pages = batch.unionByName(pending)
        ready = pages.join(known.select(*listing.PAGE_KEY), on=listing.PAGE_KEY, how="left_semi")
        waiting = pages.join(known.select(*listing.PAGE_KEY), on=listing.PAGE_KEY, how="left_anti")
        rows = listing.first_entries(listing.blocks(ready, prefix, last=known))
        wh.append(rows.select(*LISTING_ENTRY_SCHEMA.names[:-1], ts_lit(ts).alias("date_update")), "staging", "listing_entries")
        wh.write_next(waiting, "meta", "listing_pending")

    run_stream(spark, source, schema, checkpoint, process, max_files_per_trigger)
    return listing.first_entries(wh.read("staging", "listing_entries", LISTING_ENTRY_SCHEMA)).select(*listing.STAGING_SCHEMA.names)


def balance_file_stream(spark, source, sheet_rows: DataFrame, wh: Warehouse, checkpoint: str, ledger_seed: DataFrame | None = None, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Folder-listing rows as they arrive: files the ledger lacks are landed
    (first row per key wins in file order) and then recorded in the ledger.
    A file id seen before is never processed again."""
    stamps = BatchStamps(wh, "balance_files", clock)
    load = balance.BalanceLoad(spark, wh, ledger_seed=ledger_seed)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        load.land(batch, sheet_rows, ts)

    run_stream(spark, source, source.schema(spark), checkpoint, process, max_files_per_trigger)
    return wh.read("landing", "balance_lines", balance.LANDING_SCHEMA)


WORKBOOK_FILES = "*.[xX][lL][sS]*"


def workbook_file_stream(spark, folder: str, wh: Warehouse, checkpoint: str, ledger_seed: DataFrame | None = None, clock=None, max_files_per_trigger=None) -> DataFrame:
    """Workbook files as they arrive in ``folder``: each is decoded to sheet rows, landed
    and recorded in the ledger. A batch that stopped half-way finds its decoded rows in
    the warehouse when it is run again. Returns all landed balance lines."""
    stamps = BatchStamps(wh, "workbooks", clock)
    load = balance.BalanceLoad(spark, wh, ledger_seed=ledger_seed)

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = stamps.stamp(batch_id)
        files = workbook_files(batch)
        grids = wh.append_once(decode_workbooks(files.withColumn("source_name", F.col("file_name"))), "landing", "workbook_rows", f"batch-{batch_id}")
        listed = wh.append_once(files.drop("content"), "landing", "workbook_files", f"batch-{batch_id}")
        load.land(listed, grids, ts)

    source = Source(folder, WORKBOOK_FILES, "binaryFile")
    run_stream(spark, source, source.schema(spark), checkpoint, process, max_files_per_trigger)
    return wh.read("landing", "balance_lines", balance.LANDING_SCHEMA)


# ------------------------------------------------------- jobs over a data folder
def _setup(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    from ledgerlark.plans.common import fresh_warehouse

    wh = fresh_warehouse(spark, label)
    return wh, f"{wh.root}/_checkpoint"


def _table_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Input table ``name`` as a stream source, be it stored as one file or as a
    folder of part files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return Source(path, "*") if is_folder(spark, path) else Source(data_dir, f"{name}.parquet")


def gold_quote_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, cp = _setup(spark, "gold-stream")
    return gold_quote_stream(spark, _table_source(spark, data_dir, "gold_pages"), wh, cp)


def bond_quote_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, cp = _setup(spark, "bond-stream")
    return bond_quote_stream(spark, _table_source(spark, data_dir, "bond_pages"), wh, cp)


def rate_doc_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, cp = _setup(spark, "rate-stream")
    return rate_doc_stream(spark, _table_source(spark, data_dir, "rate_docs"), wh, cp)


def listing_page_stream_job(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    wh, cp = _setup(spark, "listing-stream")
    return listing_page_stream(spark, _table_source(spark, data_dir, "listing_pages"), wh, cp, prefix)


def balance_file_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlark.sources.tables import read_table

    wh, cp = _setup(spark, "balance-stream")
    grid = read_table(spark, data_dir, "sheet_rows", balance.GRID_COLUMNS)
    ledger = read_table(spark, data_dir, "file_ledger")
    return balance_file_stream(spark, _table_source(spark, data_dir, "drive_files"), grid, wh, cp, ledger_seed=ledger)
