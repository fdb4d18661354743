"""Plan shape: cleaning and merging stay in the JVM, filters and column
pruning reach the scans, and no plan builds a cartesian product."""

import contextlib
import io

from ledgerlark.plans import balance, fetches, listing, reports
from ledgerlark.sources.tables import read_table

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_balance_cleaning_has_no_python(spark, sf001):
    p = plan(balance.balance_lines_job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)
    assert "LessThan(row_idx,80)" in p


def test_fact_merge_plan(spark, sf001):
    files, grid, fact = (read_table(spark, sf001, n) for n in ("drive_files", "sheet_rows", "balance_fact"))
    lines = balance.lines_of_files(grid, balance.new_files(balance.file_listing(files), read_table(spark, sf001, "file_ledger")))
    staged = balance.staging_rows(balance.landing_rows(lines, None, balance.REPLAY_RUN_TS))
    p = plan(balance.fact_merge(staged, fact, balance.REPLAY_RUN_TS))
    assert not any(n in p for n in PYTHON_NODES + PAIR_NODES)
    assert "FullOuter" in p


def test_page_bodies_are_not_read_for_reports(spark, sf001):
    p = plan(fetches.fetch_status_report_job(spark, sf001))
    assert "body" not in p
    assert not any(n in p for n in PAIR_NODES)


def test_history_and_reports_have_no_pairs(spark, sf001):
    for df in (listing.listing_history_scd2_job(spark, sf001), reports.balance_continuity_check_job(spark, sf001), reports.account_rollup_check_job(spark, sf001)):
        p = plan(df)
        assert not any(n in p for n in PAIR_NODES)


def test_insert_only_load_looks_up_batch_keys_first(spark, sf001):
    from ledgerlark.operators import insert_if_absent

    stored = read_table(spark, sf001, "balance_fact").select("row_id", "account_nk")
    batch = spark.createDataFrame([("x", 1), ("y", 2)], "row_id string, account_nk int")
    p = plan(insert_if_absent(batch, stored, ["row_id"]))
    assert "LeftSemi" in p and "LeftAnti" in p
