"""Relational building blocks: ordered deduplication, key joins and merges.

Each operator takes and returns DataFrames. Merges take snapshots of a source
and a target and return the target's next state; writing it is the caller's
(or a plan's) job.
"""

from ledgerlark.operators.dedup import dedup_first, dedup_latest, distinct_keys
from ledgerlark.operators.joins import latest_before, matched_rows, new_rows, vanished_rows
from ledgerlark.operators.merge import (
    change_counts,
    changed,
    insert_if_absent,
    mirror,
    pair_rows,
    scd2_merge,
    soft_delete_merge,
    upsert,
)

__all__ = [
    "change_counts",
    "changed",
    "dedup_first",
    "dedup_latest",
    "distinct_keys",
    "insert_if_absent",
    "latest_before",
    "matched_rows",
    "mirror",
    "new_rows",
    "pair_rows",
    "scd2_merge",
    "soft_delete_merge",
    "upsert",
    "vanished_rows",
]
