"""The nightly run: what it reports, and that a second run finds nothing to do."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlark.plans import balance, nightly
from ledgerlark.plans.common import quarantine
from ledgerlark.session import fresh_folder
from ledgerlark.sources.tables import Warehouse, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def counts(df):
    return {r["table_name"]: r.asDict() for r in df.collect()}


def test_second_run_changes_nothing(spark, folder):
    root = fresh_folder(spark, "nightly-test")
    first = counts(nightly.warehouse_nightly_run_job(spark, folder, warehouse_root=root))
    assert list(first) == list(nightly.KEYS)
    for name in ("balance_fact", "gold_atomic", "bond_atomic", "rate_atomic"):
        before = read_table(spark, folder, name).count()
        c = first[name]
        removed = 0 if name == "balance_fact" else c["deleted"]
        assert c["inserted"] > 0 and before + c["inserted"] - removed == c["rows_after"]
    assert first["gold_atomic"]["deleted"] > 0 and first["listing_history"]["updated"] == 0
    merged = balance.fact_change_counts_job(spark, folder)
    assert {r["action"]: r["n"] for r in merged.collect()} == {a: first["balance_fact"][b] for a, b in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"), ("unchanged", "unchanged")) if first["balance_fact"][b]}

    second = counts(nightly.warehouse_nightly_run_job(spark, folder, warehouse_root=root))
    for name, c in second.items():
        assert (c["inserted"], c["updated"], c["deleted"]) == (0, 0, 0), name
        assert c["unchanged"] == c["rows_after"] == first[name]["rows_after"]


def test_changes_of_a_table(spark):
    schema = "id int, v string, is_delete int"
    before = spark.createDataFrame([(1, None, 0), (2, "a", 0), (3, "a", 0), (4, "a", 1), (5, "a", 0), (6, "a", 1)], schema)
    after = spark.createDataFrame([(1, None, 0), (2, None, 0), (3, "a", 1), (4, "a", 0), (6, "a", 1), (7, "a", 0)], schema)
    assert tuple(nightly.table_changes(before, after, ["id"]).first()) == (1, 2, 2, 2, 6)
    assert tuple(nightly.table_changes(before.limit(0), after.limit(0), ["id"]).first()) == (0, 0, 0, 0, 0)


def test_rejects_are_stored_once(spark):
    wh = Warehouse(spark, fresh_folder(spark, "rejects"))
    for _ in range(2):
        quarantine(wh, spark.createDataFrame([(1, None), (1, 4), (2, 5)], "doc_idx int, pos int"), "rows")
    quarantine(wh, spark.createDataFrame([(2, 5), (3, 6)], "doc_idx int, pos int"), "rows")
    stored = wh.read("quarantine", "rows", spark.createDataFrame([], "doc_idx int, pos int").schema)
    assert sorted(map(tuple, stored.collect()), key=str) == [(1, 4), (1, None), (2, 5), (3, 6)]


def test_rows_are_counted_while_written(spark):
    wh = Warehouse(spark, fresh_folder(spark, "counts"))
    df = spark.range(1000)
    wh.append(df, "staging", "x")
    assert wh.rows_appended("staging", "x") == 1000
    wh.append(df.join(spark.range(2000), "id", "left_anti"), "staging", "x")
    assert wh.rows_appended("staging", "x") == 0
    wh.append(df.where(F.lit(False)), "staging", "x")
    assert wh.rows_appended("staging", "x") == 0
