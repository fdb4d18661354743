"""Benchmark decontamination: finds test items in documents, a few edits apart.

An item with an error budget of k edits is cut into at least k + 1 pieces. Wherever a
document holds the item within k edits, one piece at least is there unchanged, in a
pair of pieces with one edit at most. One automaton finds the pieces of all items in
one pass over a text. The surroundings of each find are then compared by Myers'
bit-parallel edit distance, first with the pair and, if it is there, with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.tables import over_batches

BLOCK_CHARS = 2_000_000  # test items are taken in blocks of about this size, which bounds what tasks hold


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces of near equal length as (start, end, start of its pair, end of its pair)."""
    n = errors // 2 + 1
    cuts = [i * len(item) // n for i in range(n + 1)]
    for a, c in zip(cuts, cuts[1:], strict=False):
        b = (a + c) // 2
        yield a, b, a, c
        yield b, c, a, c


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and the first
    end of such a part (Myers 1999: a column of the distance matrix as bit vectors)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for i, c in enumerate(text, 1):
        same = masks.get(c, 0)
        x = same | down
        y = (((same & up) + up) ^ up) | same
        plus, minus = down | (full & ~(y | up)), up & y
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            if score < best:
                best, end = score, i
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(x | plus)), plus & x
    return best, end


class ItemFinder:
    """Finds a block of items (id, plain text) in plain texts."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [(i, t, len(t) * percent // 100) for i, t in items]
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int, int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            for a, b, first, last in pieces(text, errors) if errors else [(0, len(text), 0, len(text))]:
                if a < b:
                    places.setdefault(text[a:b], []).append((n, b, first, last))
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    @staticmethod
    def _pair_is_near(item: str, into: int, first: int, last: int, text: str) -> bool:
        """Whether ``text`` holds a pair within one edit, given the piece that ends at ``into``."""
        middle = (first + last) // 2 if into == last else into
        other = item[first:middle] if into == last else item[middle:last]
        half = len(other) // 2  # one edit leaves one half of the other piece as it is
        return (other[:half] in text or other[half:] in text) and best_match(item[first:last], text)[0] <= 1

    @staticmethod
    def _stands_alone(text: str, start: int, end: int) -> bool:
        """Whether neither end of a part of ``text`` is in the middle of a word."""
        return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Per item found: id, least distance, and where in the text its best match ends."""
        found: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for end, where in self.automaton.iter(text):
            for n, into, first, last in where:
                _, item, errors = self.items[n]
                begin = end + 1 - into  # where the item begins if nothing before the piece is edited
                start = max(0, begin - errors)
                if n in tried and tried[n] <= start <= tried[n] + errors:
                    continue  # a neighbouring piece has led here already
                if errors and not self._pair_is_near(item, into, first, last, text[max(0, begin + first - 1):begin + last + 1]):
                    continue
                if not errors and not self._stands_alone(text, begin, end + 1):
                    continue
                tried[n] = start
                distance, stop = best_match(item, text[start:start + len(item) + 4 * errors])
                if distance <= errors and distance < found.get(n, (errors + 1, 0))[0]:
                    found[n] = distance, start + stop
        return [(self.items[n][0], d, e) for n, (d, e) in sorted(found.items())]


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[int, str]]]:
    """The items that aren't blank, as plain text, in blocks of bounded size."""
    block, size = [], 0
    for i, t in items.select(F.col(item_id).cast("long"), item_text).toLocalIterator():
        if plain(t):
            block.append((i, plain(t)))
            size += len(t)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_test_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", percent: int = 10) -> DataFrame:
    """One row per document row and test item that it holds: ``doc_id``, ``item_id``,
    ``distance`` (edits) and ``end`` (where the match ends in the plain text).

    Up to ``percent`` edits per 100 characters of an item are allowed; case and white
    space don't count. An item too short for an edit (under 100 / ``percent`` characters)
    is found only where it stands as whole words. Items that are null or blank are never found; null and empty
    texts hold nothing. Equal items are each reported, repeated documents too.
    """
    schema = "doc_id long, item_id long, distance long, end long"
    picked, found = docs.select(F.col(doc_id).cast("long"), text), docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def step(batches, sent=sent):
            finder = ItemFinder(sent.value, percent)
            for batch in batches:
                rows = [(d, *hit) for d, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for hit in finder.find(plain(t.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4)], names=["doc_id", "item_id", "distance", "end"])

        found = found.union(over_batches(picked, step, schema))
    return found


def without_test_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", percent: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, as ``find_test_items`` finds them."""
    at = docs.columns.index(text)
    for block in _blocks(items, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def step(batches, sent=sent):
            finder = ItemFinder(sent.value, percent)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain(t.as_py())) for t in batch.column(at)], pa.bool_()))

        docs = over_batches(docs, step, docs.schema)
    return docs
