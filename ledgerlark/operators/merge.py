"""Load strategies.

All merges share one full outer join of source and target on the key, which
labels every key ``insert`` (source only), ``update`` (both, changed),
``delete`` (target only) or ``unchanged``. *Tracked* columns decide whether a
matched key changed; the strategy decides which columns an update assigns.
Source keys must be unique and non-null (deduplicate first).

Parquet tables cannot be updated in place, so every merge returns the whole
next state of the target, to be written to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"


def pair_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join on ``key``: key columns, then structs ``s`` (source row)
    and ``t`` (target row); a struct is null when that side lacks the key."""
    key = list(key)
    s = source.select(*key, F.struct(*[F.col(c) for c in source.columns]).alias("s"))
    t = target.select(*key, F.struct(*[F.col(c) for c in target.columns]).alias("t"))
    return s.join(t, on=key, how="full")


def changed(tracked: Sequence[str]) -> Column:
    """True when any tracked column differs between ``s`` and ``t``; null
    equals only null."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    return cond


def _action(tracked: Sequence[str], extra_update: Column | None = None) -> Column:
    upd = changed(tracked)
    if extra_update is not None:
        upd = upd | extra_update
    return (
        F.when(F.col("t").isNull(), F.lit(INSERT))
        .when(F.col("s").isNull(), F.lit(DELETE))
        .when(upd, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )


def insert_if_absent(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key the target lacks: what an insert-only load
    appends. Stored rows are never altered. Deduplicate the source first.

    The stored keys that the batch holds are found first, so that only they, not
    all stored keys, meet the batch's rows."""
    key = list(key)
    seen = target.select(*key).join(source.select(*key), on=key, how="left_semi")
    return source.join(seen, on=key, how="left_anti")


def upsert(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    assigned: Sequence[str],
) -> DataFrame:
    """Inserts and updates; keys that vanished from the source stay.

    A matched key whose tracked columns differ takes the ``assigned`` columns
    from the source and keeps the others from the target."""
    p = pair_rows(source, target, key).withColumn("action", _action(tracked))
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
            continue
        from_s = F.col(f"s.{c}")
        from_t = F.col(f"t.{c}")
        upd = from_s if c in assigned else from_t
        cols.append(
            F.when(F.col("action") == INSERT, from_s)
            .when(F.col("action") == UPDATE, upd)
            .otherwise(from_t)
            .alias(c)
        )
    return p.select(*cols)


def mirror(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    assigned: Sequence[str],
    stamp_col: str,
    run_ts: datetime,
) -> DataFrame:
    """Make the target mirror the source: inserts, updates and removal of
    vanished keys. An update assigns ``assigned`` from the source and sets
    ``stamp_col`` to ``run_ts``; an insert keeps the source row as it is.
    An empty source empties the target."""
    p = pair_rows(source, target, key).withColumn("action", _action(tracked))
    p = p.where(F.col("action") != DELETE)
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
            continue
        from_s, from_t = F.col(f"s.{c}"), F.col(f"t.{c}")
        if c == stamp_col:
            upd = F.lit(run_ts).cast("timestamp")
        elif c in assigned:
            upd = from_s
        else:
            upd = from_t
        cols.append(
            F.when(F.col("action") == INSERT, from_s)
            .when(F.col("action") == UPDATE, upd)
            .otherwise(from_t)
            .alias(c)
        )
    return p.select(*cols)


def soft_delete_merge(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    run_ts: datetime,
    insert_exprs: dict[str, Column] | None = None,
    flag_col: str = "is_delete",
    stamp_col: str = "updated_at",
) -> DataFrame:
    """Inserts, updates, soft deletes and revivals.

    * source only: inserted with flag 0 and stamp ``run_ts``; ``insert_exprs``
      map target columns to expressions over ``s`` for new rows;
    * both: if a tracked column differs or the row was deleted, the tracked
      columns are taken from the source, flag 0, stamp ``run_ts`` (a revival);
    * target only and live: flag 1, stamp ``run_ts``; amounts are kept;
    * target only and already deleted: untouched.
    Other stored columns (such as a creation time) never change."""
    insert_exprs = insert_exprs or {}
    p = pair_rows(source, target, key)
    was_deleted = F.col(f"t.{flag_col}") == 1
    action = (
        F.when(F.col("t").isNull(), F.lit(INSERT))
        .when(F.col("s").isNull() & was_deleted, F.lit(UNCHANGED))
        .when(F.col("s").isNull(), F.lit(DELETE))
        .when(changed(tracked) | was_deleted, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    p = p.withColumn("action", action)
    ts = F.lit(run_ts).cast("timestamp")
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
            continue
        from_t = F.col(f"t.{c}")
        ins = insert_exprs.get(c, F.col(f"s.{c}") if c in source.columns else F.lit(None))
        if c == flag_col:
            ins, upd, dele = F.lit(0), F.lit(0), F.lit(1)
        elif c == stamp_col:
            ins, upd, dele = ts, ts, ts
        elif c in tracked:
            upd, dele = F.col(f"s.{c}"), from_t
        else:
            upd, dele = from_t, from_t
        dtype = target.schema[c].dataType
        cols.append(
            F.when(F.col("action") == INSERT, ins)
            .when(F.col("action") == UPDATE, upd)
            .when(F.col("action") == DELETE, dele)
            .otherwise(from_t)
            .cast(dtype)
            .alias(c)
        )
    return p.select(*cols, "action")


def change_counts(labelled: DataFrame, action_col: str = "action") -> DataFrame:
    """Rows per action of one merge; actions that did not occur are absent."""
    return labelled.groupBy(F.col(action_col).alias("action")).agg(F.count(F.lit(1)).alias("n"))


def scd2_merge(
    source: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    run_ts: datetime,
    guard_empty: bool = True,
) -> DataFrame:
    """Versioned (SCD type 2) merge of one snapshot into a history.

    History columns: the key, ``version``, the payload columns of ``source``,
    ``is_current``, ``is_deleted``, ``valid_from`` and ``valid_to``. Only
    current versions are compared. A changed key closes its current version
    (``is_current`` 0, ``valid_to`` = run_ts) and opens the next version; a key
    absent from the snapshot is closed with ``is_deleted`` 1; a new or returning
    key opens a version. Intervals are half-open ``[valid_from, valid_to)``.
    With ``guard_empty`` an empty snapshot leaves the history as it is; the
    check reads at most one row."""
    key = list(key)
    if guard_empty and source.limit(1).count() == 0:
        return history
    ts = F.lit(run_ts).cast("timestamp")
    payload = [c for c in source.columns if c not in key]
    live = (F.col("is_current") == 1) & (F.col("is_deleted") == 0)
    current = history.where(live)
    closed = history.where(~live)
    last_version = history.groupBy(*key).agg(F.max("version").alias("last_version"))
    target = current.join(last_version, on=key, how="right")
    p = pair_rows(source, target, key)
    has_current = F.col("t.version").isNotNull()
    nxt = F.coalesce(F.col("t.last_version"), F.lit(0)) + 1

    def version_row(prefix: str, version: Column, cur: int, deleted: int, vfrom: Column, vto: Column) -> Column:
        return F.struct(
            version.cast("int").alias("version"),
            *[F.col(f"{prefix}.{c}").alias(c) for c in payload],
            F.lit(cur).alias("is_current"),
            F.lit(deleted).alias("is_deleted"),
            vfrom.cast("timestamp").alias("valid_from"),
            vto.cast("timestamp").alias("valid_to"),
        )

    keep = version_row("t", F.col("t.version"), 1, 0, F.col("t.valid_from"), F.col("t.valid_to"))
    close = version_row("t", F.col("t.version"), 0, 0, F.col("t.valid_from"), ts)
    close_deleted = version_row("t", F.col("t.version"), 0, 1, F.col("t.valid_from"), ts)
    open_new = version_row("s", nxt, 1, 0, ts, F.lit(None))
    p = p.where(F.col("s").isNotNull() | has_current)
    rows = (
        F.when(F.col("s").isNull(), F.array(close_deleted))
        .when(~has_current, F.array(open_new))
        .when(changed(tracked), F.array(close, open_new))
        .otherwise(F.array(keep))
    )
    out = p.select(*key, F.explode(rows).alias("v")).select(*key, "v.*")
    return closed.select(*out.columns).unionByName(out)
