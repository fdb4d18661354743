"""Deduplication and every branch of the load strategies on small frames."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from ledgerlark.operators import change_counts, dedup_first, dedup_latest, insert_if_absent, mirror, scd2_merge, soft_delete_merge, upsert
from ledgerlark.operators.merge import pair_rows, _action

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def test_dedup_first_with_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"k{i % 50}", rnd.randint(0, 20), rnd.randint(0, 5), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, a int, b int, v string")
    got = {r["k"]: (r["a"], r["b"], r["v"]) for r in dedup_first(df, ["k"], ["a", "b"]).collect()}
    want = {}
    for k, a, b, v in rows:
        if k not in want or (a, b, v) < want[k]:
            want[k] = (a, b, v)
    assert got == want
    latest = {r["k"]: (r["a"], r["b"], r["v"]) for r in dedup_latest(df, ["k"], ["a", "b"]).collect()}
    want_l = {}
    for k, a, b, v in rows:
        if k not in want_l or (a, b, v) > want_l[k]:
            want_l[k] = (a, b, v)
    assert latest == want_l


FACT = "row_id string, account_nk int, date_sk int, end_value decimal(38,0), begin_value decimal(38,0), created_date timestamp, updated_at timestamp, is_delete int"


def test_soft_delete_merge_branches(spark):
    old = T0
    D = decimal.Decimal
    target = spark.createDataFrame(
        [
            ("same", 1, 1, D(10), D(5), old, None, 0),
            ("changed", 2, 1, D(10), D(5), old, None, 0),
            ("revived", 3, 1, D(10), D(5), old, old, 1),
            ("vanished", 4, 1, D(10), None, old, None, 0),
            ("gone", 5, 1, D(10), D(5), old, old, 1),
            ("nulls", 6, 1, None, None, old, None, 0),
        ],
        FACT,
    )
    source = spark.createDataFrame(
        [
            ("same", 1, 1, D(10), D(5), T1),
            ("changed", 2, 1, D(11), D(5), T1),
            ("revived", 3, 1, D(10), D(5), T1),
            ("new", 7, 1, D(1), D(2), T1),
            ("nulls", 6, 1, None, None, T1),
        ],
        "row_id string, account_nk int, date_sk int, end_value decimal(38,0), begin_value decimal(38,0), created_date timestamp",
    )
    out = {r["row_id"]: r for r in soft_delete_merge(source, target, ["row_id"], ["end_value", "begin_value"], T1).collect()}
    assert out["same"]["action"] == "unchanged" and out["same"]["updated_at"] is None
    assert out["nulls"]["action"] == "unchanged"
    assert out["changed"]["end_value"] == 11 and out["changed"]["is_delete"] == 0 and out["changed"]["created_date"] == old
    assert out["revived"]["is_delete"] == 0 and out["revived"]["action"] == "update"
    assert out["vanished"]["is_delete"] == 1 and out["vanished"]["begin_value"] is None and out["vanished"]["updated_at"] == T1
    assert out["gone"]["action"] == "unchanged" and out["gone"]["updated_at"] == old
    assert out["new"]["is_delete"] == 0 and out["new"]["created_date"] == T1 and out["new"]["updated_at"] == T1
    assert len(out) == 7


GOLD = "id string, name string, buy int, yesterday int, day date, stamp timestamp"


def test_mirror_branches(spark):
    d = dt.date(2025, 1, 1)
    target = spark.createDataFrame([("a", "A", 1, 0, d, T0), ("b", "B", 2, 0, d, T0), ("c", "C", 3, 0, d, T0), ("y", "Y", 4, 0, d, T0)], GOLD)
    source = spark.createDataFrame(
        [("a", "A", 1, 0, d, T1), ("b", "B", 9, 7, dt.date(2030, 1, 1), T1), ("n", "N", 5, 0, d, T1), ("y", "Y", 4, 99, d, T1)], GOLD
    )
    out = {r["id"]: r for r in mirror(source, target, ["id"], ["name", "buy"], ["name", "buy", "yesterday"], "stamp", T1).collect()}
    assert set(out) == {"a", "b", "n", "y"}
    assert out["a"]["stamp"] == T0
    assert out["b"]["buy"] == 9 and out["b"]["yesterday"] == 7 and out["b"]["day"] == d and out["b"]["stamp"] == T1
    assert out["n"]["stamp"] == T1
    assert out["y"]["yesterday"] == 0 and out["y"]["stamp"] == T0
    empty = spark.createDataFrame([], GOLD)
    assert mirror(empty, target, ["id"], ["name"], ["name"], "stamp", T1).count() == 0
    counts = {r["action"]: r["n"] for r in change_counts(pair_rows(source, target, ["id"]).select(_action(["name", "buy"]).alias("action"))).collect()}
    assert counts == {"unchanged": 2, "update": 1, "insert": 1, "delete": 1}


def test_upsert_keeps_vanished(spark):
    schema = "id string, name string, y double, prev double, ts long"
    target = spark.createDataFrame([("a", "A", 1.0, 0.5, 1), ("b", "B", 2.0, 0.5, 1)], schema)
    source = spark.createDataFrame([("a", "A2", 1.5, 0.7, 2), ("c", "C", 3.0, 0.1, 2)], schema)
    out = {r["id"]: r for r in upsert(source, target, ["id"], ["y"], ["y", "prev", "ts"]).collect()}
    assert out["a"]["name"] == "A" and out["a"]["y"] == 1.5 and out["a"]["prev"] == 0.7 and out["a"]["ts"] == 2
    assert out["b"]["ts"] == 1 and out["c"]["name"] == "C"


def test_insert_if_absent(spark):
    target = spark.createDataFrame([("a", 1)], "id string, v int")
    source = spark.createDataFrame([("a", 2), ("b", 3)], "id string, v int")
    assert [tuple(r) for r in insert_if_absent(source, target, ["id"]).collect()] == [("b", 3)]


HIST = "news_id string, version int, title string, link string, is_current int, is_deleted int, valid_from timestamp, valid_to timestamp"


def test_scd2_merge_lifecycle(spark):
    snap = "news_id string, title string, link string"
    h = spark.createDataFrame([], HIST)
    times = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    snaps = [
        [("a", "A", "l1"), ("b", "B", "l1")],
        [("a", "A", "l2"), ("b", "B", "l1")],
        [("a", "A", "l2")],
        [],
        [("a", "A", "l2"), ("b", "B", "l1")],
    ]
    for t, rows in zip(times, snaps):
        h = scd2_merge(spark.createDataFrame(rows, snap), h, ["news_id"], ["title", "link"], t).checkpoint()
    got = sorted((r["news_id"], r["version"], r["link"], r["is_current"], r["is_deleted"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None) for r in h.collect())
    assert got == [
        ("a", 1, "l1", 0, 0, 1, 2),
        ("a", 2, "l2", 1, 0, 2, None),
        ("b", 1, "l1", 0, 1, 1, 3),
        ("b", 2, "l1", 1, 0, 5, None),
    ]
    assert h.where(F.col("is_current") == 1).groupBy("news_id").count().where(F.col("count") > 1).count() == 0
