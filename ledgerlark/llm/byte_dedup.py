"""Substring deduplication by suffix arrays.

Shards of texts that may share substrings get a suffix array each. In it, suffixes that
begin with the same bytes are neighbours, so long repeats are runs of long common prefixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlark.llm.repeats import Units, covered, repeated_windows
from ledgerlark.llm.suffix_array import common_prefixes, suffix_array
from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import texts_of

GAP = 0xFF  # stands between two parts; never occurs in UTF-8


def search_by_suffixes(parts: list[bytes], starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which places of the joined ``parts`` (one place between two) begin ``length``
    bytes that also begin earlier."""
    data = np.frombuffer(bytes([GAP]).join([*parts, b""]), np.uint8)
    order = suffix_array(data)
    begins = np.flatnonzero(common_prefixes(data, order, GAP) < length)  # of groups of equal beginnings
    earliest = np.minimum.reduceat(order, begins)
    again = np.empty(len(data), bool)
    again[order] = order != np.repeat(earliest, np.diff(np.append(begins, len(order))))
    return again


def without_repeated_substrings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte that lies in ``length`` consecutive bytes which also begin earlier.

    One row per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the bytes that stay (a cut may split a character). What counts as
    earlier, and how nulls and repeated rows are taken, is told in ``repeats.repeated_windows``.
    """
    def step(batches):
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                rows = []
                for i, runs in enumerate(batch.column(2)[texts.first:texts.first + len(texts)].to_pylist()):
                    data = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                    gone = covered(runs, len(data), length) if runs else np.zeros(len(data), bool)
                    rows.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum()), data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.first:texts.first + len(texts)], *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_windows(docs, doc_id, text, Units("bytes", length, max(1, length // 4)), search_by_suffixes)
    return over_batches(found, step, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
