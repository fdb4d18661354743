"""Frequencies of hashed items over a whole table, in a fixed number of counters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import Texts, texts_of

COUNTERS = 1 << 20
BLOCK = 1 << 14  # counters that travel in one row


def counter(hashes: np.ndarray) -> np.ndarray:
    """The counter of each 64-bit hash."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def hashed_counts(docs: DataFrame, text: str, hashes_of: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """How often hashes of each counter occur in all texts. Tasks send sums, so a
    frequent item weighs no more than others on the way; the result has
    ``COUNTERS`` numbers whatever the table's size."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                total += np.bincount(counter(hashes_of(texts)), minlength=COUNTERS)
        parts = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(parts)), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "block int, counts binary"
    out = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for part in over_batches(docs.select(text), count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[part["block"]] = np.frombuffer(part["counts"], np.int64)
    return out.ravel()
