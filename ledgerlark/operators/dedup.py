"""Ordered deduplication.

"Keep the first row per key in arrival order" is an aggregate, not a window:
``min(struct(order..., payload...))`` per key runs as a partial (map-side)
aggregate, so a key that holds a large share of the rows is reduced on every
map task before anything is shuffled, and no task ever holds a whole group.
``dropDuplicates`` would keep an arbitrary row, which is why it is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    key = list(key)
    payload = [c for c in df.columns if c not in key]
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    fields += [F.col(c) for c in payload]
    agg = F.max if latest else F.min
    picked = df.groupBy(*key).agg(agg(F.struct(*fields)).alias("__m"))
    return picked.select(*[F.col(k) for k in key], *[F.col(f"__m.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def dedup_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ascending ``order`` (nulls first).
    Remaining ties are broken by the other columns, so the result is
    deterministic."""
    return _pick(df, key, order, latest=False)


def dedup_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last in ascending ``order`` (the latest)."""
    return _pick(df, key, order, latest=True)


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The set of keys, as a DataFrame (never collected)."""
    return df.select(*key).distinct()
