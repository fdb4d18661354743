"""Passage deduplication by fixed-block anchors.

A shard's texts are indexed by their non-overlapping blocks of half the least repeat's
length: any repeat holds a whole block of its earlier copy. Every rolling window of
that size probes the index, and each hit is extended to the maximal exact repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlark.llm.repeats import Units, covered, repeated_windows
from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import gram_hashes, mix, span_hashes, texts_of

PAIRS = 1 << 20  # hits that are extended at a time


def search_by_blocks(parts: list[bytes], starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which places of the joined ``parts`` (64-bit word hashes, one place between two
    parts) begin a window of ``length`` words that also begins earlier."""
    sizes = np.array([len(p) // 8 for p in parts])
    total = int(starts[-1] + sizes[-1]) + 1
    block = length // 2
    # every gap gets a value of its own, so no repeat reaches over one
    words = mix(np.arange(total, dtype=np.uint64), 77)
    inside = np.zeros(total, bool)
    for a, n, p in zip(starts.tolist(), sizes.tolist(), parts, strict=True):
        words[a:a + n] = np.frombuffer(p, np.uint64)
        inside[a:a + n - block + 1] = True
    hashes = gram_hashes(words, block)
    probes = np.flatnonzero(inside[:len(hashes)])
    owner = np.searchsorted(starts, probes, "right") - 1
    aligned = (probes - starts[owner]) % block == 0
    blocks, owner = probes[aligned], owner[aligned]
    # of blocks with the same surroundings, as far as a least repeat reaches, the earliest will do
    begin = np.maximum(blocks - (length - block), starts[owner])
    end = np.minimum(blocks + length, (starts + sizes)[owner])
    around = mix(span_hashes(words, begin, end) + (blocks - begin).astype(np.uint64))
    blocks = np.sort(blocks[np.unique(around, return_index=True)[1]])
    blocks = blocks[np.argsort(hashes[blocks], kind="stable")]
    low, high = (np.searchsorted(hashes[blocks], hashes[probes], side) for side in ("left", "right"))
    again = np.zeros(total + 1, np.int64)
    hits = np.concatenate([[0], np.cumsum(high - low)])
    done = 0
    while done < len(probes):
        upto = max(done + 1, int(np.searchsorted(hits, hits[done] + PAIRS, "right")) - 1)
        n = (high - low)[done:upto]
        here = np.repeat(probes[done:upto], n)
        there = blocks[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[done:upto], n)]
        here, there = here[there < here], there[there < here]
        left, right = np.zeros((2, len(here)), np.int64)
        for reach, step, edge in ((left, -1, 0), (right, 1, block - 1)):
            live = np.arange(len(here))
            for k in range(1, length - block + 1):
                a, b = here[live] + edge + step * k, there[live] + edge + step * k
                live = live[(b >= 0) & (a < total) & (words[np.minimum(a, total - 1)] == words[b])]
                reach[live] = k
        long = left + block + right >= length
        np.add.at(again, here[long] - left[long], 1)
        np.subtract.at(again, here[long] + block + right[long] - length + 1, 1)
        done = upto
    return np.cumsum(again[:-1]) > 0


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Remove each word that lies in ``length`` consecutive words which also begin earlier.

    One row per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that
    stay, joined by single spaces, in UTF-8. What counts as earlier, and how nulls and
    repeated rows are taken, is told in ``repeats.repeated_windows``.
    """
    def step(batches):
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words, rows = texts.words(), []
                repeats = batch.column(2)[texts.first:texts.first + len(texts)].to_pylist()
                for i, runs in enumerate(repeats):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    parts = texts.bytes_of(i).split()
                    if runs:
                        gone = covered(runs, b - a, length).tolist()
                        parts = [p for p, g in zip(parts, gone, strict=True) if not g]
                    rows.append((b - a, b - a - len(parts), b" ".join(parts)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.first:texts.first + len(texts)], *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.binary()], strict=True))], names=["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_windows(docs, doc_id, text, Units("words", length, max(1, length // 4)), search_by_blocks)
    return over_batches(found, step, "doc_id long, n_words long, n_removed long, kept binary")
