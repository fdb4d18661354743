"""Exact top-k search: a k-nearest-neighbour join over Voronoi cells.

1. Some vectors serve as pivots, and every vector belongs to the cell of its nearest
   one. A summary of each cell holds its size, its radius and how close its innermost
   members are.
2. The queries of one cell form a group. From the summaries follow, for each group, the
   highest score that a cell can hold and a score that the k best reach for certain.
   Queries are copied only to cells that can hold one of their k best.
3. Cells are split into blocks of bounded size, so one with a third of all vectors is
   searched by many tasks. Each block is solved on its own; the best of them are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ledgerlark.llm.tables import over_batches, stored

BLOCK_BYTES = 32 << 20  # of one block's vectors in a task
SCORES = 1 << 22  # scores held at a time


def _matrix(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """The vectors' scaled and floored components; short ones end in zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, SCORES // (size + 1))
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of integers, held within the range of 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 1 << 53:
        return (a @ b.T).astype(np.int64)  # every partial sum is exact
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _in_cells(vectors: DataFrame, centres: np.ndarray, scale: int) -> DataFrame:
    """``vectors`` with the ``cell`` of each and its ``distance`` from the pivot."""
    pivots = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches):
        p = pivots.value
        half = (p * p).sum(1) / 2
        for batch in batches:
            for part in _parts(batch, max(p.shape)):
                x = _matrix(part.column(1), p.shape[1], scale)
                cell = np.argmax(x @ p.T - half, axis=1)
                distance = np.sqrt(((x - p[cell]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=[*part.schema.names, "cell", "distance"])

    return over_batches(vectors, assign, StructType([*vectors.schema, StructField("cell", IntegerType()), StructField("distance", DoubleType())]))


def needed_cells(centres: np.ndarray, radius: np.ndarray, inner: np.ndarray, group_radius: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each group of queries, the cells that can hold one of a query's k best.

    ``inner`` has the distances of each cell's k + 1 innermost members (infinite where
    there are fewer), ``group_radius`` the farthest query of each cell, below 0 without
    any. With p and c the pivots, a query p + u and a member c + v have the score
    p.c + p.v + u.c + u.v, whose last three parts are bounded by the lengths."""
    norms = np.sqrt((centres * centres).sum(1))
    for g in np.flatnonzero(~(group_radius < 0)):
        u, dots = group_radius[g], centres @ centres[g]
        highest = dots + norms[g] * radius + u * (norms + radius)
        certain = (dots - u * norms)[:, None] - (norms[g] + u) * inner
        # one more than k: a query's own row may be among them
        least = np.partition(certain, -(k + 1), axis=None)[-(k + 1)]
        slack = 1 + 1e-9 * np.abs(highest).max()
        yield int(g), np.flatnonzero(~(highest + slack < least))


def _solve(rows: DataFrame, size: int, scale: int, k: int) -> DataFrame:
    """The k + 1 best members of each block for every query that was copied to it.
    ``rows`` come block by block, members before queries."""

    def search(batches):
        block, members, x = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column(0)) * 2 + np.asarray(batch.column(1).cast(pa.int8()))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(a, b - a)
                if a == b:
                    continue
                if keys[a] // 2 != block:
                    block, members, x = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    members.append(part)
                    continue
                if x is None and members:
                    table = pa.Table.from_batches(members).combine_chunks().sort_by([("id", "ascending"), ("row", "ascending")]).combine_chunks().to_batches()[0]
                    x, members = _matrix(table.column(4), size, scale), []
                if x is not None:
                    yield from best(part, table, x)

    def best(asked, table, x):
        for part in _parts(asked, max(len(x), size)):
            scores = inner_products(_matrix(part.column(4), size, scale), x)
            picks = []
            for s in scores:
                # members are in order of their ids, so the first of equal scores stay
                able = np.flatnonzero(s >= np.partition(s, -(k + 1))[-(k + 1)]) if len(s) > k + 1 else np.arange(len(s))
                picks.append(able[np.argsort(-s[able], kind="stable")[:k + 1]])
            query = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
            found = np.concatenate(picks)
            yield pa.RecordBatch.from_arrays([part.column(2).take(pa.array(query)), part.column(3).take(pa.array(query)), table.column(2).take(pa.array(found)), table.column(3).take(pa.array(found)), pa.array(scores[query, found])],
                                             names=["query_row", "query_id", "row", "vec_id", "score"])

    return over_batches(rows, search, "query_row long, query_id long, row long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024, most_pivots: int = 512) -> DataFrame:
    """The ``k`` rows of highest score for every row where ``is_query`` holds, exactly.

    Components become floor(``scale`` * x); the score of two vectors is their integer
    inner product, held within the range of long. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``. Equal scores are ranked by id. All other rows are
    candidates, so a table of k rows or fewer gives shorter lists. Rows with a null id, a
    null vector, or a null, infinite or undefined component take no part. Short vectors
    count as if they ended in zeros. Repeated ids are rows of their own, as queries and
    as candidates. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    total, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    n_pivots = min(most_pivots, max(64, isqrt(total) // 4))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").toArrow()["vector"].combine_chunks()
    centres = np.unique(_matrix(sample, size, scale), axis=0)
    placed = stored(_in_cells(rows, centres, scale).withColumn("row", F.monotonically_increasing_id()), "vectors-in-cells")

    # a row per cell: at most ``most_pivots``, with k + 1 distances each
    nearest = Window.partitionBy("cell").orderBy("distance")
    inner = placed.select("cell", "distance").withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1).groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("inner"))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.max(F.when(F.col("asks"), F.col("distance"))).alias("asked")).join(inner, "cell").collect()
    members, radius, asked = np.zeros(len(centres), np.int64), np.zeros(len(centres)), np.full(len(centres), -1.0)
    closest = np.full((len(centres), k + 1), np.inf)
    for c in cells:
        members[c["cell"]], radius[c["cell"]] = c["n"], c["radius"]
        asked[c["cell"]] = -1.0 if c["asked"] is None else c["asked"]
        closest[c["cell"], :len(c["inner"])] = c["inner"]

    most = max(1, min(-(-total // n_pivots), BLOCK_BYTES // (8 * size + 8)))
    blocks = -(-members // most)
    first = np.cumsum(blocks) - blocks
    homes = spark.createDataFrame([(c, int(first[c]), int(blocks[c])) for c in range(len(centres))], "cell int, first int, blocks int")
    targets = [(g, int(first[c]), int(blocks[c])) for g, needed in needed_cells(centres, radius, closest, asked, k) for c in needed if blocks[c]]
    targets = spark.createDataFrame(targets, "cell int, first int, blocks int")  # most_pivots ** 2 rows at most

    block = (F.col("first") + F.pmod("row", "blocks")).cast("int")
    candidates = placed.join(F.broadcast(homes), "cell").select(block.alias("block"), F.lit(False).alias("asks"), "row", "id", "vector")
    copies = placed.where("asks").join(F.broadcast(targets), "cell").select(F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("block"), "asks", "row", "id", "vector")
    dealt = candidates.union(copies).repartition("block").sortWithinPartitions("block", "asks")
    found = _solve(dealt, size, scale, k).where("row <> query_row")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
