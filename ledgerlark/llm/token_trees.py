"""Token counts that follow edits, from a tree of partial counts per document.

A document is cut into leaves of a few hundred characters, always after a space, tab or
line break, which no token crosses. Its tree holds the tokens of each leaf and their sums
over pairs, pairs of pairs and so on. After an edit only the leaves that it touches, and
the one behind if the space between them is gone, are encoded again; then the sums above
them. Leaves that have grown too long are cut anew.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import texts_of
from ledgerlark.llm.token_ids import TextEncoder

LEAF_CHARS = 400
_SPACE = re.compile(r"[ \t\r\n]")
TREE = [StructField("leaf_starts", ArrayType(LongType())), StructField("token_tree", ArrayType(LongType()))]


def leaf_starts(text: str) -> list[int]:
    """Where the leaves of ``text`` begin; the last one may be half as long again."""
    starts = [0]
    while (space := _SPACE.search(text, starts[-1] + LEAF_CHARS)) and len(text) - space.end() > LEAF_CHARS // 2:
        starts.append(space.end())
    return starts


def sum_tree(counts: list[int]) -> list[int]:
    """Node 1 is the root, the children of ``i`` are ``2 * i`` and ``2 * i + 1``."""
    width = 1 << (len(counts) - 1).bit_length()
    tree = [0] * width + counts + [0] * (width - len(counts))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def touched(text: str, starts: list[int], edits: list[tuple[int, int, str]]) -> tuple[str, list[int], list[int | str]]:
    """The edited text, the starts of its leaves, and per leaf its old number, or its text
    if that has changed. Where leaves grow together, empty ones keep the others' places."""
    groups: list[list] = []  # first leaf, last leaf, edits
    done = 0
    for start, end, new in sorted(edits, key=lambda e: e[0]):  # insertions at one place keep their order
        start = min(max(start, done), len(text))
        end = done = min(max(end, start), len(text))
        first, last = (bisect_right(starts, at) - 1 for at in (start, end))
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][2].append((start, end, new))
        else:
            groups.append([first, last, [(start, end, new)]])
    bounds = [*starts, len(text)]
    leaves: list[int | str] = []
    parts, old = [], 0  # old: first leaf that isn't taken over yet
    for first, last, own in groups:
        inside, here = [], bounds[first]
        for start, end, new in own:
            inside += [text[here:start], new]
            here = end
        whole = "".join([*inside, text[here:bounds[last + 1]]])
        cuts = leaf_starts(whole) if len(whole) > 2 * LEAF_CHARS else [0]
        pieces = [whole[a:b] for a, b in zip(cuts, [*cuts[1:], len(whole)], strict=True)]
        leaves += [*range(old, first), *pieces, *[""] * (last - first + 1 - len(pieces))]
        parts += [text[bounds[old]:bounds[first]], whole]
        old = last + 1
    leaves += range(old, len(starts))
    lengths = [len(leaf) if isinstance(leaf, str) else bounds[leaf + 1] - bounds[leaf] for leaf in leaves]
    return "".join([*parts, text[bounds[old]:]]), [0, *np.cumsum(lengths[:-1], dtype=int).tolist()], leaves


def with_counts(tree: list[int], leaves: list[int | str], counts: Iterator[int]) -> list[int]:
    """``tree`` with new ``counts`` for the leaves that are given as text. Sums change
    along the paths to these leaves; only if there are more leaves, all are added up."""
    width = len(tree) // 2
    if len(leaves) > width:
        return sum_tree([next(counts) if isinstance(leaf, str) else tree[width + leaf] for leaf in leaves])
    old = tree[width:]
    for i, leaf in enumerate(leaves):
        if leaf != i:
            at, more = width + i, (next(counts) if isinstance(leaf, str) else old[leaf]) - old[i]
            while at:
                tree[at] += more
                at //= 2
    return tree


def _count(encoder: TextEncoder, texts: list[str]) -> list[int]:
    return [n for _, _, bounds in encoder.encode(pa.array(texts, pa.string())) for n in np.diff(bounds).tolist()]


def _parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows in parts of a few megabytes of text, which bounds what a task holds."""
    for batch in batches:
        for texts in texts_of(batch.column(batch.schema.get_field_index(text)), 2 << 20):
            yield batch.slice(texts.first, len(texts))


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def add_token_trees(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``leaf_starts`` (code points) and ``token_tree`` of each text; node 1
    of the tree counts all tokens. The tokenizer must drop white space. Null text is
    empty. Columns that have these names already are replaced."""
    docs = docs.drop(*(f.name for f in TREE))

    def step(batches):
        encoder = TextEncoder.of(tokenizer)
        for batch in _parts(batches, text):
            texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            starts = [leaf_starts(t) for t in texts]
            counts = _count(encoder, [t[a:b] for t, s in zip(texts, starts, strict=True) for a, b in zip(s, [*s[1:], len(t)], strict=True)])
            ends = np.cumsum([len(s) for s in starts]).tolist()
            trees = [sum_tree(counts[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield _with_columns(batch, {"leaf_starts": pa.array(starts, pa.list_(pa.int64())), "token_tree": pa.array(trees, pa.list_(pa.int64()))})

    return over_batches(docs, step, StructType([*docs.schema.fields, *TREE]))


def apply_edits(docs: DataFrame, tokenizer: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``docs`` (with token trees) after their edits: text, leaves and tree are updated,
    and ``encoded_chars`` tells how many characters were encoded for it.

    ``edits`` is an array of (``start``, ``end``, ``new``): code points of the old text
    that ``new`` replaces. Places beyond the text count as its end; where edits overlap,
    the later one begins after the earlier. No edits, or null, leave a row as it is."""
    def step(batches):
        encoder = TextEncoder.of(tokenizer)
        for batch in _parts(batches, text):
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            texts, trees = column[text].to_pylist(), column["token_tree"].to_pylist()
            starts = column["leaf_starts"].to_pylist()
            changes: dict[int, list[int | str]] = {}
            for i, asked in enumerate(column[edits].to_pylist()):
                if asked:
                    texts[i], starts[i], changes[i] = touched(texts[i] or "", starts[i], [(e["start"], e["end"], e["new"] or "") for e in asked])
            new = {i: [leaf for leaf in leaves if isinstance(leaf, str)] for i, leaves in changes.items()}
            counts = iter(_count(encoder, [leaf for leaves in new.values() for leaf in leaves]))
            for i, leaves in changes.items():
                trees[i] = with_counts(trees[i], leaves, counts)
            yield _with_columns(batch, {text: pa.array(texts, column[text].type), "leaf_starts": pa.array(starts, pa.list_(pa.int64())), "token_tree": pa.array(trees, pa.list_(pa.int64())),
                                        "encoded_chars": pa.array([sum(map(len, new.get(i, ()))) for i in range(len(texts))], pa.int64())})

    return over_batches(docs, step, StructType([*docs.schema.fields, StructField("encoded_chars", LongType())]))
