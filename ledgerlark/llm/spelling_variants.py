"""Spelling variants: words one character apart, led back to the commonest spelling.

1. Each word's bigrams are ordered from rare to frequent. Its prefix are the three
   rarest. Its pivots are two of them that share no character, chosen for the least
   total frequency by dynamic programming.
2. One inserted, deleted or replaced character damages at most one of two disjoint
   bigrams. So of two near words, the one whose prefix ends at the rarer bigram has a
   pivot in the other one's prefix, and the edit says where it may stand: words are
   joined on bigram, place and length.
3. What the join finds is verified by edit distance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.tables import over_batches, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "([A-Za-zÀ-ÿ]+)"
# How one edit changes a word's length and the place of a bigram that it leaves whole.
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]
LEAST_CHARS = 4  # shorter words have no two disjoint bigrams among three


def words_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, A-Z as a-z: ``doc_id``, ``word``.
    Null texts have none."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS))).alias("word"))


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two of the ascending ``places`` that are two characters apart at least and
    cost least together. The cheapest partner so far is carried from place to place."""
    best, first, waiting = None, None, 0
    for place, cost in zip(places, costs, strict=True):
        while places[waiting] <= place - 2:
            first = min(first or (costs[waiting], places[waiting]), (costs[waiting], places[waiting]))
            waiting += 1
        if first and (best is None or first[0] + cost < best[0]):
            best = first[0] + cost, first[1], place
    return best[1:]


def _grams(word: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(word) - 1), lambda i: F.substring(word, i, 2))


def _signatures(words: DataFrame) -> DataFrame:
    """Per word its length, pivots and prefix, as (gram, at) with grams numbered from
    rare to frequent, and ``last``, the number of its prefix's last gram."""
    # at most one row per pair of letters, whatever the number of words
    counts = words.select(F.explode(_grams("word")).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).orderBy("n", "gram").collect()
    table = words.sparkSession.sparkContext.broadcast({r["gram"]: (i, r["n"]) for i, r in enumerate(counts)})
    place = pa.list_(pa.struct([("gram", pa.int32()), ("at", pa.int32())]))

    def sign(batches):
        known = table.value
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                grams = [known[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(grams)[2][0]
                prefix = [i for i, (number, _) in enumerate(grams) if number <= last]
                chosen = pivots(prefix, [grams[i][1] for i in prefix])
                rows.append((len(word), last, *([{"gram": grams[i][0], "at": i} for i in places] for places in (chosen, prefix))))
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), place, place), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["word", "size", "last", "pivots", "prefix"])

    spots = "array<struct<gram: int, at: int>>"
    return over_batches(words.select("word"), sign, f"word string, size int, last int, pivots {spots}, prefix {spots}")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of the distinct ``word`` values that differ by one inserted, deleted or
    replaced character, in both directions: ``word``, ``near``. Words need four
    characters at least."""
    signed = stored(_signatures(words), "word-signatures")
    shifts = F.array(*(F.struct(F.lit(size).alias("size"), F.lit(at).alias("at")) for size, at in SHIFTS))
    asked = signed.select("word", "last", "size", F.explode("pivots").alias("p")).select("*", F.explode(shifts).alias("by"))
    asked = asked.select("word", "last", F.col("p.gram").alias("gram"), (F.col("p.at") + F.col("by.at")).alias("at"), (F.col("size") + F.col("by.size")).alias("size"))
    index = signed.select(F.col("word").alias("near"), F.col("last").alias("near_last"), "size", F.explode("prefix").alias("p")).select("near", "near_last", "size", "p.gram", "p.at")
    found = asked.join(index, ["gram", "at", "size"]).where((F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*").distinct()


def spelling_variants(words: DataFrame, word: str = "word", least_chars: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead rare spellings back to common ones.

    ``words`` holds one row per occurrence. Words of at least ``least_chars``
    characters (four or more) and ``least_count`` occurrences take part. Returns one
    row per such word: ``word``, ``n`` (occurrences), ``n_near`` (words one character
    apart), ``form``, the most frequent near word (of equals, the first by code point)
    if it occurs ``ratio`` times as often or more, else null, ``form_n``, its
    occurrences, and ``root``, where forms lead in the end: the word itself if it has
    none. Null words are ignored; an empty table gives an empty result.
    """
    if least_chars < LEAST_CHARS or ratio < 2:
        raise ValueError("least_chars must be 4 or more and ratio 2 or more")
    long = words.select(F.col(word).alias("word")).where(F.char_length("word") >= least_chars)
    counted = stored(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word-counts")

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted).join(counted.toDF("near", "near_n"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = counted.join(near, "word", "left")
    common = -F.col("best.less") >= ratio * F.col("n")
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")

    # every round doubles how far each word has followed its forms, which get more frequent by ``ratio`` each time
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = stored(further, "word-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
