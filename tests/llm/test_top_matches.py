"""Exact top-k search against a comparison of every query with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlark.llm.top_matches import inner_products, needed_cells, top_matches

SCHEMA = "vec_id long, embedding array<double>, score string"


def by_brute_force(rows, k, every):
    live = [(i, [math.floor(1024 * x) for x in v], n) for n, (i, v, _) in enumerate(rows) if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, n in live:
        if i % every == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w, m in live if m != n)[:k]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    return sorted(out)


def clustered(seed, n, size):
    rnd = random.Random(seed)
    middles = [[rnd.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    return [[x + rnd.gauss(0, 0.02) for x in rnd.choice(middles)] for _ in range(n)]


def test_equals_brute_force(spark):
    vectors = clustered(1, 900, 8)
    vectors += [vectors[0]] * 400  # one vector makes up a quarter of all rows
    rows = [(i, v, "clashing name") for i, v in enumerate(vectors)]
    rows += [(2000, None, ""), (2010, [], ""), (2020, [1.0, None], ""), (2030, [math.nan] * 8, ""), (2040, [math.inf] * 8, ""), (None, vectors[1], ""), (2050, [1.0, -1.0], ""), (2060, [0.5] * 8, ""), (2060, [0.5] * 8, ""), (2070, [1e9] * 8, "")]
    got = top_matches(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, 7, 10)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows(spark, n):
    rows = [(i * 10, [float(i), 1.0], "") for i in range(n)]
    got = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, 10, 10)


def test_far_cells_are_left_out():
    centres = np.eye(40) * 1000
    radius, inner = np.full(40, 20.0), np.full((40, 6), 10.0)
    found = dict(needed_cells(centres, radius, inner, np.where(np.arange(40) < 3, 5.0, -1.0), 5))
    assert {g: c.tolist() for g, c in found.items()} == {0: [0], 1: [1], 2: [2]}


def test_large_products_stay_exact():
    a = np.array([[2.0**40 + 1, 3.0], [2.0**62, 2.0**62]])
    assert inner_products(a, a).tolist() == [[2**63 - 1, 2**63 - 1]] * 2
    a = np.array([[2.0**30 + 1, 3.0]])
    assert inner_products(a, a).tolist() == [[(2**30 + 1) ** 2 + 9]]
