"""Repeated passages: which windows of a fixed length occur earlier in a corpus.

Windows must meet their copies, but shipping every window would multiply the corpus.
So each window is known by the rarest short gram inside it, and neighbouring windows
with the same one travel together as a segment (its hash, not its content):

* equal segments: all but the earliest are repeated throughout. Tasks settle this
  among their own rows first, so a passage that a third of all documents share
  sends one row per task;
* a gram with different segments: their content is sent to one shard, where a local
  search finds the windows that they share. Frequent grams are passed over wherever
  a window holds a rarer one, which keeps the borders of common passages, different
  in each document, from meeting in one shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.counters import counter, hashed_counts
from ledgerlark.llm.tables import over_batches, stored
from ledgerlark.llm.text_arrays import Texts, byte_values, gram_hashes, mix, span_hashes, texts_of

_TEXT_BITS, _START_BITS = 32, 31  # a text has fewer than 2**31 bytes


@dataclass(frozen=True)
class Units:
    """What windows consist of: ``length`` words or bytes, with grams of ``gram``."""

    kind: str
    length: int
    gram: int

    def values(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit value per unit, and the bounds of each text's units."""
        if self.kind == "bytes":
            return byte_values(texts.data), texts.offsets
        words = texts.words()
        return words.hashes, words.bounds


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


def segments(units: Units, values: np.ndarray, bounds: np.ndarray, frequent: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same rarest gram: gram, text, first window (place among
    all values), number of windows, and whether the gram occurs in them more than once.
    Only then can a run hold the same window twice."""
    if len(values) < units.length:
        return tuple(np.zeros(0, t) for t in (np.uint64, int, int, int, bool))
    grams = gram_hashes(values, units.gram) >> np.uint64(1)
    if frequent is not None:
        grams |= frequent[counter(grams << np.uint64(1))].astype(np.uint64) << np.uint64(63)
    rarest = _least(grams, units.length - units.gram + 1)
    changes = np.ones(len(rarest), bool)
    np.not_equal(rarest[1:], rarest[:-1], out=changes[1:])
    edges = np.concatenate([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - units.length + 1)])
    changes[edges[edges < len(rarest)]] = True
    first = np.flatnonzero(changes)
    count = np.diff(np.append(first, len(rarest)))
    owner = np.searchsorted(bounds, first, "right") - 1
    inside = first + units.length <= bounds[owner + 1]
    # a window begins with the gram, and the next one of the run, which lacks this occurrence, has another
    twice = np.append((grams[:len(rarest) - 1] == rarest[:-1]) & ~changes[1:], False)
    twice = np.logical_or.reduceat(twice, first)
    return rarest[first][inside], owner[inside], first[inside], count[inside], twice[inside]


def text_number(text: str) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text).bitwiseAND((1 << _TEXT_BITS) - 1)


def _segment_rows(docs: DataFrame, units: Units, frequent) -> DataFrame:
    """A row per segment; ``known`` ones repeat an earlier one of the same batch."""
    names = ["gram", "segment", "doc", "place", "windows", "twice", "known"]

    def step(batches):
        for batch in batches:
            parts = []
            ids, numbers = (batch.column(i).to_numpy() for i in (0, 1))
            for texts in texts_of(batch.column(2)):
                values, bounds = units.values(texts)
                gram, owner, first, count, twice = segments(units, values, bounds, frequent.value)
                content = span_hashes(values, first, first + count + units.length - 1)
                owner = owner + texts.first
                parts.append((gram.view(np.int64), content.view(np.int64), ids[owner], (numbers[owner] << _START_BITS) + first - bounds[owner - texts.first], count, twice))
            gram, content, doc, place, count, twice = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.lexsort((place, doc, content))
            fresh = np.r_[True, content[order[1:]] != content[order[:-1]]][:len(order)]
            first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]  # the earliest equal segment
            again = np.zeros(len(order), bool)
            again[order] = (doc[order] != doc[first]) | (place[order] != place[first])
            gram = np.where(again, mix(place.view(np.uint64) + doc.view(np.uint64)).view(np.int64), gram)  # settled; goes anywhere
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (gram, content, doc, place, count.astype(np.int32), twice, again)], names=names)

    return over_batches(docs.select("doc", "number", "text"), step, "gram long, segment long, doc long, place long, windows int, twice boolean, known boolean")


def _shared_windows(segments: DataFrame, docs: DataFrame, units: Units, search: Callable) -> DataFrame:
    """Windows (runs of them) of ``segments`` that occur earlier in one of the others with the same gram."""
    width = 8 if units.kind == "words" else 1

    def content(batches):
        for batch in batches:
            asked = batch.column(3).to_pylist()
            doc = batch.column(0).to_pylist()
            for texts in texts_of(batch.column(2)):
                values, bounds = (texts.data, texts.offsets) if width == 1 else units.values(texts)
                rows = [(s["gram"], doc[texts.first + i], s["place"], s["windows"], values[(a := bounds[i] + (s["place"] & ((1 << _START_BITS) - 1))):a + s["windows"] + units.length - 1].tobytes())
                        for i in range(len(texts)) for s in asked[texts.first + i]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()], strict=True)], names=["gram", "doc", "place", "windows", "content"])

    def found(rows: pa.Table) -> pa.RecordBatch:
        doc, place, count = (rows[c].to_numpy() for c in ("doc", "place", "windows"))
        order = np.lexsort((place, doc))  # positions in the shard follow the order of the corpus
        order = order[np.r_[True, (doc[order[1:]] != doc[order[:-1]]) | (place[order[1:]] != place[order[:-1]])]]
        parts = rows["content"].take(pa.array(order)).to_pylist()
        doc, place, count = doc[order], place[order], count[order].astype(np.int64)
        starts = np.cumsum([0, *(len(p) // width + 1 for p in parts)])[:-1]
        again = search(parts, starts, count, units.length)
        edges = np.diff(np.r_[False, again, False].astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)  # runs stay within a segment
        owner = np.searchsorted(starts, begin, "right") - 1
        return pa.RecordBatch.from_arrays([pa.array(doc[owner]), pa.array(place[owner] + begin - starts[owner]), pa.array((end - begin).astype(np.int32))], names=["doc", "place", "windows"])

    def shard(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(4).nbytes
            if size > 1 << 20:
                # whole grams go; the last one may continue in the next batch
                rows = pa.Table.from_batches(held)
                gram = rows["gram"].to_numpy()
                cut = int(np.searchsorted(gram, gram[-1]))
                if cut:
                    yield found(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
                size = sum(b.column(4).nbytes for b in held)
        if held:
            yield found(pa.Table.from_batches(held))

    asked = segments.groupBy("doc", F.shiftright("place", _START_BITS).alias("number")).agg(F.collect_list(F.struct("gram", "place", "windows")).alias("asked"))
    parts = over_batches(docs.join(asked, ["doc", "number"]).select("doc", "number", "text", "asked"), content, "gram long, doc long, place long, windows int, content binary")
    return over_batches(parts.repartition("gram").sortWithinPartitions("gram"), shard, "doc long, place long, windows int")


def repeated_windows(docs: DataFrame, doc_id: str, text: str, units: Units, search: Callable) -> DataFrame:
    """``docs`` (id, text) with ``repeats``: runs (start, windows) of windows of their
    text that occur earlier in the corpus, that is in a text of a smaller id, or further
    ahead in the same text. ``search`` finds the repeated windows of a shard.

    Null text is empty, a null id comes before all ids from -2**62 up. Exactly repeated rows count
    once and get the same result; other texts that share an id are ordered by a hash.
    """
    no_id = F.xxhash64(text).bitwiseAND((1 << 62) - 1) - F.lit(1 << 62) - F.lit(1 << 62)  # texts without an id are many; each gets a place of its own
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), no_id).alias("doc"), F.coalesce(text_number(text), F.lit(0)).alias("number"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = hashed_counts(docs, "text", lambda texts: segments(units, *units.values(texts), None)[0] << np.uint64(1))
    frequent = docs.sparkSession.sparkContext.broadcast(counts > max(64, 8 * counts.mean()))

    rows = _segment_rows(docs, units, frequent)
    place, same, gram = F.struct("doc", "place"), Window.partitionBy("gram", "segment"), Window.partitionBy("gram")
    rows = rows.withColumns({"first": F.min(place).over(same), "low": F.min("segment").over(gram), "high": F.max("segment").over(gram)})
    rows = rows.withColumn("settled", F.col("known") | (place != F.col("first")))
    rows = rows.where("settled OR low < high OR twice")  # a segment without others may repeat itself
    marks = stored(rows.select("gram", "doc", "place", "windows", "settled"), "segments")
    shared = _shared_windows(marks.where("NOT settled"), docs, units, search)
    runs = marks.where("settled").select("doc", "place", "windows").union(shared)
    start = F.col("place").bitwiseAND((1 << _START_BITS) - 1)
    repeats = runs.groupBy("doc", F.shiftright("place", _START_BITS).alias("number")).agg(F.sort_array(F.collect_set(F.struct(start.alias("start"), "windows"))).alias("repeats"))
    return docs.join(repeats, ["doc", "number"], "left").select("doc_id", "text", "repeats")


def covered(repeats, total: int, length: int) -> np.ndarray:
    """Which units the repeated windows of a text cover."""
    change = np.zeros(total + 1, np.int64)
    for r in repeats or ():
        change[r["start"]] += 1
        change[r["start"] + r["windows"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
