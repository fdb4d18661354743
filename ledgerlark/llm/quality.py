"""Quality rules whose thresholds follow each language and source.

Every document gets a few measures. Per language and source, a mergeable quantile
sketch of each measure gives the group's quartiles, and from them the range of
usual values. A document outside its group's ranges is rejected, so a source of
tables or of poetry is held against its own habits, not against fixed cutoffs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.tables import over_batches, stored
from ledgerlark.llm.text_arrays import Texts, byte_values, gram_hashes, mix, span_hashes, texts_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

# Measures that are suspicious when high, each with the least width of its usual
# range above the third quartile: groups of near equal documents stay whole.
RATES = {
    "symbol_rate": ("n_symbols / word_chars", 0.05),
    "repeat_rate": ("n_repeat_words / n_words", 0.35),
    "dup_line_rate": ("n_dup_lines / n_words", 0.05),
    "capital_rate": ("n_capitals / word_chars", 0.1),
    "mark_rate": ("n_marks / word_chars", 0.05),
}


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOLS = _table(b"#*$%&|<>")
_CAPITALS = _table(bytes(range(65, 91)))
_MARKS = _table(b"!?~^_=+@{}[]\\")


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    docs, data, words = len(texts), texts.data, texts.words()
    bounds = texts.offsets

    def per_doc(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))

    n_words = np.diff(words.bounds)
    # characters in words: their bytes, less the bytes that continue a UTF-8 character
    lengths = np.concatenate([[0], np.cumsum(words.stops - words.starts)])
    chars = np.diff(lengths[words.bounds]) - per_doc((data & 0xC0) == 0x80)

    # lines: from a text's start or a newline up to the next one
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, bounds[:-1])
    starts = starts[starts < len(data)]
    stops = np.minimum(np.append(starts[1:], len(data)), len(data))
    if len(data):
        stops = stops - ((stops > starts) & (data[np.maximum(stops - 1, 0)] == 10))
    full = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[full], stops[full]
    owner = np.searchsorted(bounds, starts, "right") - 1
    lines = mix(span_hashes(byte_values(data), starts, stops) + owner.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(owner, minlength=docs) - np.bincount(owner[first], minlength=docs)

    # three-word windows inside one text that occur in it twice or more
    grams = gram_hashes(words.hashes, 3)
    owner = np.repeat(np.arange(docs), n_words)
    at = np.flatnonzero(owner[:len(grams)] == owner[2:]) if len(grams) else np.zeros(0, int)
    keys = mix(grams[at] + owner[at].astype(np.uint64))
    ordered = np.sort(keys)
    again = at[np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + 3, 1)
    repeats = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=docs)
    return dict(zip(COUNTS, [n_words, chars, per_doc(_SYMBOLS[data]), dup_lines, repeats, per_doc(_CAPITALS[data]), per_doc(_MARKS[data])], strict=True))


def _limits(passed: DataFrame, keys: list[str], fence: float) -> DataFrame:
    """The highest usual value of every rate per group, with the group's size."""
    sketches = passed.groupBy(*keys).agg(F.count("*").alias("size"), *(F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in RATES))
    return sketches.select(*keys, "size", F.struct(*((F.col(name)[1] + F.greatest(F.lit(width), fence * (F.col(name)[1] - F.col(name)[0]))).alias(name) for name, (_, width) in RATES.items())).alias("limits"))


def _judged(docs: DataFrame, doc_id: str, text: str, groups: tuple[str, ...], least_words: int, most_repeats: int, fence: float, least_group: int) -> tuple[DataFrame, list[str]]:
    keys = [f"group_{i}" for i in range(len(groups))]

    def step(batches):
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                counts = measure(texts)
                rest = [batch.column(i).slice(texts.first, len(texts)) for i in (0, *range(2, batch.num_columns))]
                yield pa.RecordBatch.from_arrays([*rest, *(pa.array(c, pa.int64()) for c in counts.values())], names=["doc_id", "text_key", *keys, *COUNTS])

    schema = ", ".join(["doc_id long, text_key long", *(f"{k} string" for k in keys), *(f"{c} long" for c in COUNTS)])
    picked = docs.select(F.col(doc_id).cast("long"), text, F.xxhash64(text), *(F.col(g).cast("string").alias(k) for g, k in zip(groups, keys, strict=True)))
    counts = stored(over_batches(picked, step, schema), "quality-counts")
    rated = counts.withColumns({name: F.coalesce(F.expr(f"try_divide({rate.replace(' /', ',')})"), F.lit(0.0)) for name, (rate, _) in RATES.items()})
    rated = rated.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words")))

    # the narrowest group that is large enough decides; all documents together always are
    passed = rated.where("NOT base_failed")
    limits = []
    for depth in range(len(keys), 0, -1):
        of = [f"of_{depth}_{k}" for k in keys[:depth]]
        found = _limits(passed, keys[:depth], fence).where(F.col("size") >= least_group).select(*(F.col(k).alias(o) for k, o in zip(keys, of, strict=False)), F.col("limits").alias(f"limits_{depth}"))
        rated = rated.join(found, [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, of, strict=False)], "left")
        limits.append(F.col(f"limits_{depth}"))
    overall = _limits(passed, [], fence).first()["limits"]
    limits.append(F.struct(*(F.lit(overall[name]).cast("double").alias(name) for name in RATES)))
    rated = rated.withColumn("limits", F.coalesce(*limits))
    usual = F.lit(True)
    for name in RATES:
        usual &= F.col(name) <= F.col(f"limits.{name}")
    return rated.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False))), keys


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), least_words: int = 50, most_repeats: int = 50, fence: float = 3.0, least_group: int = 100) -> DataFrame:
    """Judge every row: ``doc_id``, the ``COUNTS``, the rates, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeats`` percent
    of them in repeated three-word windows. ``kept``: passes that, and every rate is
    at most its group's third quartile plus ``fence`` times the distance between the
    quartiles. Sketches cover every document that passes the base rules. A group with
    fewer than ``least_group`` of these has no habits to go by: its documents are held
    against the wider group (all sources of their language), then against all. Null
    text is empty text; null groups are groups like others; repeated rows each count.
    """
    judged, _ = _judged(docs, doc_id, text, groups, least_words, most_repeats, fence, least_group)
    return judged.select("doc_id", *COUNTS, *RATES, "base_failed", "kept")


def with_usual_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), least_words: int = 50, most_repeats: int = 50, fence: float = 3.0, least_group: int = 100) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, each judged by its own text."""
    judged, keys = _judged(docs, doc_id, text, groups, least_words, most_repeats, fence, least_group)
    good = judged.where("kept").select(F.struct("doc_id", "text_key", *keys).alias("good")).distinct()
    # whole rows travel in one column, so that no name of theirs can clash
    row = F.struct(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), *(F.col(g).cast("string").alias(k) for g, k in zip(groups, keys, strict=True)))
    return docs.select(row.alias("key"), F.struct("*").alias("row")).join(good, F.col("key") == F.col("good"), "left_semi").select("row.*")
