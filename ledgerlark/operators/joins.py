"""Key joins between a source batch and a stored target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target (only the target's key
    columns are read)."""
    return source.join(target.select(*key), on=list(key), how="left_anti")


def vanished_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the source."""
    return target.join(source.select(*key), on=list(key), how="left_anti")


def matched_rows(source: DataFrame, target: DataFrame, key: Sequence[str], suffixes=("_new", "_old")) -> DataFrame:
    """Pairs of new and old values for keys in both, under suffixed names."""
    s = source.select(*key, *[F.col(c).alias(c + suffixes[0]) for c in source.columns if c not in key])
    t = target.select(*key, *[F.col(c).alias(c + suffixes[1]) for c in target.columns if c not in key])
    return s.join(t, on=list(key), how="inner")


def latest_before(moments: DataFrame, series: DataFrame, at: str, by: Sequence[str] = ()) -> DataFrame:
    """As-of join: every row of ``moments`` with the latest row of ``series`` of the same
    ``by`` columns whose ``at`` is not later; nulls where there is none.

    Both sides are sorted together and passed once, so no pairs are compared. All rows
    of one ``by`` value, or all rows without any, are passed in one task."""
    shared = [*by, at]
    own, found = ([c for c in df.columns if c not in shared] for df in (moments, series))
    asks = moments.select(*shared, F.lit(1).alias("_asks"), F.struct(F.lit(1), *own).alias("_own"))
    both = asks.unionByName(series.select(*shared, F.lit(0).alias("_asks"), F.struct(*found).alias("_found")), allowMissingColumns=True)
    upto = Window.partitionBy(*by).orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("_found", F.last("_found", ignorenulls=True).over(upto)).where("_asks = 1")
    return met.select(*shared, *(F.col(f"_own.{c}") for c in own), *(F.col(f"_found.{c}") for c in found))
