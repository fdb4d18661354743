"""Balance-sheet workbooks: from decoded sheet rows to the balance fact.

Flow: folder listing -> files not yet in the ledger -> header detection ->
sheet body -> typed, keyed balance lines -> landing (insert unseen keys) and
ledger -> staging (latest row per account and period) -> fact (soft-delete
merge with revivals).

Sheet rows are ``(file_id, source_name, sheet_idx, row_idx, cells)`` with
``cells`` an array of cell texts. Every step is built from Spark built-ins;
the only shuffles are the header aggregate, the deduplications and the joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import (
    all_ascii_digits,
    bounded_amount,
    clean_text,
    contains_markers,
    finite_or_null,
    grouped_integer_text,
    hash_key,
    is_null_or_zero_text,
    lenient_number,
    period_from_name,
    period_text_from_name,
)
from ledgerlark.operators import dedup_first, dedup_latest, insert_if_absent, matched_rows, soft_delete_merge, vanished_rows
from ledgerlark.operators.merge import UNCHANGED
from ledgerlark.plans.common import Landing
from ledgerlark.session import REPLAY_RUN_TS, fresh_folder
from ledgerlark.sources.tables import Warehouse, read_table

# Header markers of a balance sheet ("indicator", "code", "closing amount"),
# matched in lowercase.
HEADER_MARKERS = ["chỉ tiêu", "mã số", "số cuối kỳ"]
# Only the first rows of a sheet are searched for the header.
HEADER_SEARCH_ROWS = 80
# The upload flow finds its header by this exact, case-sensitive marker.
UPLOAD_HEADER_MARKER = "Mã số"
# Report type written on every balance-sheet line.
REPORT_TYPE = "Cân đối kế toán"
WORKBOOK_EXTENSIONS = (".xls", ".xlsx")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
        T.StructField("md5_checksum", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
DEC = T.DecimalType(38, 0)
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("end_of_period", DEC),
        T.StructField("begin_of_period", DEC),
        T.StructField("report_type", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
    ]
)
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("account_nk", T.StringType()),
        T.StructField("period_date", T.IntegerType()),
        T.StructField("end_value", DEC),
        T.StructField("begin_value", DEC),
        T.StructField("report_type", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("account_nk", T.IntegerType()),
        T.StructField("date_sk", T.IntegerType()),
        T.StructField("end_value", DEC),
        T.StructField("begin_value", DEC),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("is_delete", T.IntegerType()),
    ]
)


GRID_COLUMNS = ["file_id", "source_name", "sheet_idx", "row_idx", "cells"]


# ---------------------------------------------------------------- extraction
def header_rows(sheet_rows: DataFrame, markers=HEADER_MARKERS, search_rows: int = HEADER_SEARCH_ROWS) -> DataFrame:
    """Per sheet, the first of its top ``search_rows`` rows whose lowercased
    text holds every marker. Sheets without one give no row."""
    return (
        sheet_rows.where(F.col("row_idx") < search_rows)
        .where(contains_markers("cells", markers))
        .groupBy("file_id", "sheet_idx")
        .agg(F.min("row_idx").alias("header_row"))
    )


def upload_header_rows(sheet_rows: DataFrame, marker: str = UPLOAD_HEADER_MARKER) -> DataFrame:
    """Per file, the first row of sheet 0 with a cell containing ``marker``
    exactly (case-sensitive, no row limit); null when none does."""
    hit = (F.col("sheet_idx") == 0) & F.exists("cells", lambda c: c.contains(marker))
    return sheet_rows.groupBy("file_id").agg(F.min(F.when(hit, F.col("row_idx"))).alias("header_row"))


def sheet_body(sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows below each sheet's header, first four cells named by position. Further
    columns of ``sheet_rows`` and ``headers`` stay."""
    if headers is None:
        headers = header_rows(sheet_rows)
    extra = [c for c in sheet_rows.columns if c not in GRID_COLUMNS]
    rows = sheet_rows.select(
        "file_id",
        "source_name",
        "sheet_idx",
        "row_idx",
        F.get(F.col("cells"), 0).alias("label"),
        F.get(F.col("cells"), 1).alias("code"),
        F.get(F.col("cells"), 2).alias("closing"),
        F.get(F.col("cells"), 3).alias("opening"),
        *extra,
    )
    # one header row per sheet is little to look up, so the sheet rows needn't be sorted
    rows = rows.join(headers.hint("shuffle_hash"), on=["file_id", "sheet_idx"], how="inner").where(F.col("row_idx") > F.col("header_row"))
    return rows.select("file_id", "source_name", *[c for c in rows.columns if c not in ("file_id", "source_name", "header_row")])


def _parsed(body: DataFrame) -> DataFrame:
    return (
        body.withColumn("_period", period_from_name("source_name"))
        .withColumn("_code", clean_text("code"))
        .withColumn("_end", grouped_integer_text("closing"))
        .withColumn("_begin", grouped_integer_text("opening"))
    )


def balance_lines(body: DataFrame) -> DataFrame:
    """Typed, keyed lines from a sheet body.

    Needs an eight-digit period (not 0) in the file name and an all-digit code.
    Amounts are grouped integers; a line whose two amounts are both empty or 0
    is dropped, and only then is an amount above 1e15 set to null (the line
    stays). ``unique_id`` is md5 of ``source_name|code|period``."""
    p = _parsed(body)
    p = p.where(F.col("_period").isNotNull() & (F.col("_period") != 0))
    p = p.where(all_ascii_digits("_code"))
    p = p.where(~(is_null_or_zero_text(F.col("_end")) & is_null_or_zero_text(F.col("_begin"))))
    extra = [c for c in body.columns if c not in ("file_id", "source_name", "sheet_idx", "row_idx", "label", "code", "closing", "opening")]
    return p.select(
        hash_key("source_name", "_code", "_period").alias("unique_id"),
        "file_id",
        "source_name",
        "sheet_idx",
        "row_idx",
        clean_text("label", blank_to_null=True).alias("account_name"),
        F.col("_code").alias("code"),
        bounded_amount(F.col("_end")).alias("end_of_period"),
        bounded_amount(F.col("_begin")).alias("begin_of_period"),
        F.lit(REPORT_TYPE).alias("report_type"),
        F.col("_period").alias("period"),
        *extra,
    )


def line_rejects(body: DataFrame) -> DataFrame:
    """Sheet-body rows that ``balance_lines`` drops, each with the first
    reason that applies: no_period, bad_code or no_amount."""
    p = _parsed(body)
    reason = (
        F.when(F.col("_period").isNull() | (F.col("_period") == 0), F.lit("no_period"))
        .when(F.col("_code").isNull() | ~all_ascii_digits("_code"), F.lit("bad_code"))
        .when(is_null_or_zero_text(F.col("_end")) & is_null_or_zero_text(F.col("_begin")), F.lit("no_amount"))
    )
    return p.select("file_id", "sheet_idx", "row_idx", "code", reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------- file checks
def file_listing(drive_files: DataFrame) -> DataFrame:
    """Untrashed xls/xlsx files, one row per file id (repeated entries are
    identical copies). Selection is by extension, not MIME type."""
    name = F.lower(F.col("file_name"))
    ext = F.lit(False)
    for e in WORKBOOK_EXTENSIONS:
        ext = ext | name.endswith(e)
    return (
        drive_files.where(ext & ~F.col("trashed"))
        .select("file_id", "file_name", "modified_time", "md5_checksum", "size_bytes")
        .dropDuplicates(["file_id"])
    )


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose id the ledger lacks; checksum, time and name are not
    compared."""
    return listing.join(ledger.select("file_id"), on="file_id", how="left_anti")


def edited_files(drive_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files in both the listing and the ledger whose checksum or modified
    time changed since they were processed (null equals only null)."""
    listed = drive_files.select("file_id", "md5_checksum", "modified_time").dropDuplicates(["file_id"])
    j = matched_rows(listed, ledger.drop("file_name"), ["file_id"])
    same = F.col("md5_checksum_old").eqNullSafe(F.col("md5_checksum_new")) & F.col("modified_time_old").eqNullSafe(F.col("modified_time_new"))
    return j.where(~same).select(
        "file_id",
        F.col("md5_checksum_old").alias("ledger_md5"),
        F.col("md5_checksum_new").alias("listed_md5"),
        F.col("modified_time_old").alias("ledger_modified_time"),
        F.col("modified_time_new").alias("listed_modified_time"),
        F.col("processed_at_old").alias("processed_at"),
    )


def duplicate_workbooks(drive_files: DataFrame) -> DataFrame:
    """Checksums held by two or more distinct file ids. The id list is built
    by an aggregate whose size is the number of copies of one content."""
    files = drive_files.where(F.col("md5_checksum").isNotNull()).select("file_id", "md5_checksum", "modified_time")
    files = files.dropDuplicates(["file_id"])
    return (
        files.groupBy("md5_checksum")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.min(F.struct("modified_time", "file_id")).getField("file_id").alias("first_file_id"),
        )
        .where(F.col("n_files") >= 2)
    )


def ledger_orphans(drive_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger entries whose file is no longer listed (trashed files count as listed)."""
    return vanished_rows(drive_files, ledger, ["file_id"]).select("file_id", "file_name", "processed_at")


# ------------------------------------------------------------ upload flow
# Field names of an upload's JSON records, in output order.
UPLOAD_JSON_FIELDS = ["Period", "ma_cod", "Cuối kỳ", "Đầu kỳ", "Chi tiêu", "SourceName", "ReportType"]


def upload_records(sheet_rows: DataFrame) -> DataFrame:
    """Normalised rows of uploaded workbooks, read from each file's first
    sheet below the row holding the exact marker. Unlike the batch load it
    keeps non-digit codes, zero amounts, repeated codes and files without a
    period; only rows without a code are dropped. Amounts lose commas and
    spaces and are read as numbers (the dot is a decimal point); text that is
    not a number gives null. A file without the marker gives no rows."""
    first = sheet_rows.where(F.col("sheet_idx") == 0)
    headers = upload_header_rows(first).where(F.col("header_row").isNotNull())
    body = first.join(headers, on="file_id").where(F.col("row_idx") > F.col("header_row"))
    code = F.get(F.col("cells"), 1)
    return body.where(code.isNotNull()).select(
        "file_id",
        "row_idx",
        period_text_from_name("source_name").alias("period"),
        code.alias("ma_cod"),
        lenient_number(F.get(F.col("cells"), 2)).alias("cuoi_ky"),
        lenient_number(F.get(F.col("cells"), 3)).alias("dau_ky"),
        F.get(F.col("cells"), 0).alias("chi_tieu"),
        F.col("source_name"),
        F.lit(REPORT_TYPE).alias("report_type"),
    )


def upload_json(records: DataFrame) -> DataFrame:
    """One JSON object per upload row under the API's field names; nulls are
    written as ``null``, never dropped. JSON has no infinity, so a number too large for
    a double is null too."""
    records = records.withColumns({c: finite_or_null(c) for c in ("cuoi_ky", "dau_ky")})
    cols = ["period", "ma_cod", "cuoi_ky", "dau_ky", "chi_tieu", "source_name", "report_type"]
    fields = [F.col(c).alias(n) for c, n in zip(cols, UPLOAD_JSON_FIELDS)]
    return records.select("file_id", "row_idx", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))


# ---------------------------------------------------------------- loading
def landing_rows(lines: DataFrame, files: DataFrame, run_ts: datetime) -> DataFrame:
    """One landing row per ``unique_id``: the first in file order (modified
    time, file id) then sheet and row. ``lines`` must carry ``modified_time``."""
    first = dedup_first(lines, ["unique_id"], ["modified_time", "file_id", "sheet_idx", "row_idx"])
    return first.select(
        "unique_id",
        "source_name",
        "account_name",
        "code",
        "end_of_period",
        "begin_of_period",
        "report_type",
        "period",
        F.lit(run_ts).cast("timestamp").alias("created_date"),
        "file_id",
        "modified_time",
    )


def lines_of_files(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Balance lines of the given files only, each carrying the file's
    modified time. The files are selected before any parsing, so already
    processed workbooks cost nothing."""
    grid = sheet_rows.select(*GRID_COLUMNS).join(files.select("file_id", "modified_time"), on="file_id")
    return balance_lines(sheet_body(grid))


def ledger_entries(files: DataFrame, run_ts: datetime) -> DataFrame:
    return files.select(
        "file_id",
        "file_name",
        "modified_time",
        "md5_checksum",
        F.lit(run_ts).cast("timestamp").alias("processed_at"),
    )


def _null_or_zero(c: str):
    return F.col(c).isNull() | (F.col(c) == 0)


def staging_rows(landing: DataFrame) -> DataFrame:
    """Landing rows re-keyed by account and period: md5 of
    ``code|period|report_type``, latest created_date, then latest file time,
    then greatest file id per key. Lines whose amounts are both empty or 0
    (including those whose amounts exceeded 1e15) are dropped."""
    x = landing.where(F.col("report_type") == REPORT_TYPE)
    x = x.where(~(_null_or_zero("end_of_period") & _null_or_zero("begin_of_period")))
    x = x.withColumn("row_id", hash_key("code", "period", "report_type"))
    x = dedup_latest(x, ["row_id"], ["created_date", "modified_time", "file_id"])
    return x.select(
        "row_id",
        F.col("code").alias("account_nk"),
        F.col("period").alias("period_date"),
        F.col("end_of_period").alias("end_value"),
        F.col("begin_of_period").alias("begin_value"),
        "report_type",
        "created_date",
    )


def fact_merge(staging: DataFrame, fact: DataFrame, run_ts: datetime, with_action: bool = False) -> DataFrame:
    """Soft-delete merge of staged lines into the fact: inserts, updates,
    revivals of deleted rows, and soft deletes of rows absent from staging.
    An empty staging changes nothing."""
    if staging.isEmpty():
        same = fact.select(*FACT_SCHEMA.names)
        return same.withColumn("action", F.lit(UNCHANGED)) if with_action else same
    source = staging.select(
        "row_id",
        F.col("account_nk").try_cast("int").alias("account_nk"),
        F.col("period_date").alias("date_sk"),
        "end_value",
        "begin_value",
        "created_date",
    )
    out = soft_delete_merge(
        source,
        fact.select(*FACT_SCHEMA.names),
        key=["row_id"],
        tracked=["end_value", "begin_value"],
        run_ts=run_ts,
    )
    return out if with_action else out.drop("action")


# ---------------------------------------------------------------- the job
class BalanceLoad:
    """One run of the balance-sheet load against a warehouse.

    ``ledger_seed`` and ``fact_seed`` are the ledger and fact as they stood
    before this warehouse was first used; later runs read what earlier runs
    wrote. Writes: landing rows, then ledger entries, then staging rows, then
    the next fact version.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, ledger_seed: DataFrame | None = None, fact_seed: DataFrame | None = None):
        self.spark = spark
        self.wh = warehouse
        self.ledger_seed = ledger_seed
        self.fact_seed = fact_seed

    def ledger(self) -> DataFrame:
        stored = self.wh.read("meta", "file_ledger", LEDGER_SCHEMA)
        if self.ledger_seed is None:
            return stored
        return self.ledger_seed.select(*LEDGER_SCHEMA.names).unionByName(stored)

    def fact(self) -> DataFrame:
        seed = self.fact_seed
        if self.wh.current_version("atomic", "fact_balance_sheet") is None and seed is not None:
            return seed.select(*FACT_SCHEMA.names)
        return self.wh.read_current("atomic", "fact_balance_sheet", FACT_SCHEMA)

    def land(self, drive_files: DataFrame, sheet_rows: DataFrame, run_ts: datetime) -> DataFrame:
        """Land new workbooks; returns the landing rows added, as stored."""
        todo = new_files(file_listing(drive_files), self.ledger())
        lines = lines_of_files(sheet_rows, todo)
        stored = self.wh.read("landing", "balance_lines", LANDING_SCHEMA)
        added = self.wh.append(insert_if_absent(landing_rows(lines, todo, run_ts), stored, ["unique_id"]), "landing", "balance_lines")
        self.wh.append(ledger_entries(todo, run_ts), "meta", "file_ledger")
        return added

    def stage(self, run_ts: datetime) -> DataFrame:
        """Stage the latest row per key of the landing loads not yet staged;
        returns the staging rows added. Keys already staged keep their stored
        row. The loads are marked last, by name: a run that stopped before that,
        or one stamped earlier than others, is completed by the next."""
        landed = Landing(self.wh, "balance_lines")
        todo = landed.unstaged()
        landing = landed.read(LANDING_SCHEMA, todo)
        stored = self.wh.read("staging", "balance_lines", STAGING_SCHEMA)
        added = self.wh.append(insert_if_absent(staging_rows(landing), stored, ["row_id"]), "staging", "balance_lines")
        landed.mark_staged(todo)
        return added

    def merge(self, run_ts: datetime) -> DataFrame:
        """Merge all of staging into the fact and write the next version.
        An empty staging leaves the fact as it is."""
        staging = self.wh.read("staging", "balance_lines", STAGING_SCHEMA)
        fact = self.fact()
        nxt = fact_merge(staging, fact, run_ts)
        v = self.wh.write_next(nxt, "atomic", "fact_balance_sheet")
        return self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.wh.path('atomic', 'fact_balance_sheet')}/v={v}")

    def run(self, drive_files: DataFrame, sheet_rows: DataFrame, run_ts: datetime) -> DataFrame:
        self.land(drive_files, sheet_rows, run_ts)
        self.stage(run_ts)
        return self.merge(run_ts)


# ------------------------------------------------------- jobs over a data folder
def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows", GRID_COLUMNS)


def balance_header_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_rows(_grid(spark, data_dir))


def sheet_body_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_body(_grid(spark, data_dir))


def balance_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_lines(sheet_body(_grid(spark, data_dir)))


def balance_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_rejects(sheet_body(_grid(spark, data_dir)))


def balance_upload_header_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_header_rows(read_table(spark, data_dir, "sheet_rows", ["file_id", "sheet_idx", "row_idx", "cells"]))


def balance_upload_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook normalised as the upload flow does."""
    return upload_records(_grid(spark, data_dir))


def balance_upload_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook's upload rows as the JSON records the upload API returns."""
    return upload_json(upload_records(_grid(spark, data_dir)))


def balance_file_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_listing(read_table(spark, data_dir, "drive_files"))


def balance_new_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files, ledger = _inputs(spark, data_dir, "drive_files", "file_ledger")
    return new_files(file_listing(files), ledger)


def edited_file_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files, ledger = _inputs(spark, data_dir, "drive_files", "file_ledger")
    return edited_files(files, ledger)


def duplicate_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_workbooks(read_table(spark, data_dir, "drive_files"))


def ledger_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files, ledger = _inputs(spark, data_dir, "drive_files", "file_ledger")
    return ledger_orphans(files, ledger)


def _load(spark: SparkSession, data_dir: str, warehouse_root: str | None) -> BalanceLoad:
    root = warehouse_root or fresh_folder(spark, "balance-load")
    ledger, fact = _inputs(spark, data_dir, "file_ledger", "balance_fact")
    return BalanceLoad(spark, Warehouse(spark, root), ledger_seed=ledger, fact_seed=fact)


def balance_landing_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Landing rows added by one load of the folder's new workbooks."""
    job = _load(spark, data_dir, warehouse_root)
    files, grid = read_table(spark, data_dir, "drive_files"), _grid(spark, data_dir)
    return job.land(files, grid, run_ts)


def balance_ledger_record_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """The file ledger after one load: prior entries plus the new files."""
    job = _load(spark, data_dir, warehouse_root)
    files, grid = read_table(spark, data_dir, "drive_files"), _grid(spark, data_dir)
    job.land(files, grid, run_ts)
    return job.ledger()


def balance_staging_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """Staging rows added by one load."""
    job = _load(spark, data_dir, warehouse_root)
    files, grid = read_table(spark, data_dir, "drive_files"), _grid(spark, data_dir)
    job.land(files, grid, run_ts)
    return job.stage(run_ts)


def balance_sheet_load_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS, warehouse_root: str | None = None) -> DataFrame:
    """The whole load; returns the next fact."""
    job = _load(spark, data_dir, warehouse_root)
    files, grid = read_table(spark, data_dir, "drive_files"), _grid(spark, data_dir)
    return job.run(files, grid, run_ts)


def balance_fact_merge_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    """The next fact after merging one load's staged lines."""
    return balance_sheet_load_job(spark, data_dir, run_ts)


def fact_change_counts_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    """What one fact merge did, counted per action."""
    job = _load(spark, data_dir, None)
    files, grid = read_table(spark, data_dir, "drive_files"), _grid(spark, data_dir)
    job.land(files, grid, run_ts)
    staged = job.stage(run_ts)
    merged = fact_merge(staged, job.fact(), run_ts, with_action=True)
    return merged.groupBy("action").agg(F.count(F.lit(1)).alias("n"))


def balance_live_balances_job(spark: SparkSession, data_dir: str, run_ts: datetime = REPLAY_RUN_TS) -> DataFrame:
    """Live opening and closing balances after a load."""
    fact = balance_sheet_load_job(spark, data_dir, run_ts)
    return fact.where(F.col("is_delete") == 0).select("row_id", "account_nk", "date_sk", "end_value", "begin_value")
