"""Fill-in-the-middle examples: a text's middle moves to its end, behind marks.

Cuts are drawn by number of characters, but texts are bytes. The places where
characters begin are kept in containers of 2**16 bytes each, in the smallest of three
forms: single places, a bitmap, or runs. Running totals of the containers lead from a
character's number to its container, and a search inside gives its byte.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import texts_of

CONTAINER = 1 << 16
BITMAP_BYTES = CONTAINER // 8
MARKS = ("<P>", "<S>", "<M>")


class Places:
    """Single places of a container, in order."""

    def __init__(self, inside: np.ndarray):
        self.places = np.flatnonzero(inside).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class Bitmap:
    """One bit per place, and the number of places before each byte of bits."""

    def __init__(self, inside: np.ndarray):
        self.bits = np.packbits(inside)
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.before, rank, "right"))
        rank -= int(self.before[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[rank])


class Runs:
    """Unbroken runs of places: where each starts, and the number of places before it."""

    def __init__(self, inside: np.ndarray):
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts, lengths = edges[::2], edges[1::2] - edges[::2]
        self.before = np.cumsum(lengths) - lengths

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(inside: np.ndarray) -> Places | Bitmap | Runs:
    """The smallest container for the places where ``inside`` is true."""
    runs = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + bool(inside[0])
    sizes = {Runs: 4 * runs, Places: 2 * int(np.count_nonzero(inside)), Bitmap: BITMAP_BYTES}
    return min(sizes, key=sizes.get)(inside)


class BoundarySet:
    """Where the characters of UTF-8 bytes begin, and where the last one ends."""

    def __init__(self, data: np.ndarray):
        inside = np.ones(len(data) + 1, bool)
        inside[:-1] = (data & 0xC0) != 0x80
        parts = [inside[i:i + CONTAINER] for i in range(0, len(inside), CONTAINER)]
        self.containers = [container(p) for p in parts]
        self.totals = np.cumsum([np.count_nonzero(p) for p in parts])

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, rank: int) -> int:
        """The byte of boundary ``rank``, counted from 0."""
        i = int(np.searchsorted(self.totals, rank, "right"))
        return i * CONTAINER + self.containers[i].select(rank - (int(self.totals[i - 1]) if i else 0))


def _draws(doc_id: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut every text in three at two random characters and put its middle last.

    Returns per row ``doc_id``, ``n`` (characters of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. With the marks P, S and M, form
    ``psm`` is P prefix S suffix M middle and form ``spm`` is S suffix P prefix M middle.
    Form ``plain`` is the text itself, with null counts: ``plain_percent`` of the texts,
    and all that are empty or hold a mark. ``suffix_first_percent`` of the others are
    ``spm``. Cuts depend on seed and id, so a repeated id is cut at the same draws. Null
    text counts as empty and a null id as an empty one; other columns are ignored.
    ``restored_text`` gives the text back.
    """
    p, s, m = (x.encode() for x in marks)

    def arrange(data: np.ndarray, draws: list[int]) -> tuple:
        text, bounds = data.tobytes(), BoundarySet(data)
        n = len(bounds) - 1
        if not n or draws[2] % 100 >= 100 - plain_percent or any(x in text for x in (p, s, m)):
            return n, "plain", None, None, text
        a, b = sorted(d % (n + 1) for d in draws[:2])
        i, j = bounds.select(a), bounds.select(b)
        prefix, middle, suffix = text[:i], text[i:j], text[j:]
        if draws[3] % 100 < suffix_first_percent:
            return n, "spm", a, b - a, b"".join((s, suffix, p, prefix, m, middle))
        return n, "psm", a, b - a, b"".join((p, prefix, s, suffix, m, middle))

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def step(batches):
        for batch in batches:
            draws = batch.column(2).to_pylist()
            for texts in texts_of(batch.column(1)):
                rows = [arrange(texts.data[a:b], d) for (a, b), d in zip(pairwise(texts.offsets.tolist()), draws[texts.first:], strict=False)]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return over_batches(docs.select(F.col(doc_id).cast("long"), text, _draws(doc_id, seed)), step, schema)


def restored_text(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output from. A text with a mark in it
    is never cut, so the only marks found are those between the parts."""
    part = F.split(output, "|".join(re.escape(x) for x in marks))
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col(output)))
