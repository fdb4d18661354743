"""N-gram Jaccard join: groups documents whose sets of word n-grams overlap.

1. Every n-gram of every document is counted into a table of ``2**20`` hashed
   counters, whose size doesn't depend on the input. It orders n-grams from rare
   to frequent.
2. Two sets of similarity ``t`` must share one of their rarest ``n - ceil(t*n) + 1``
   n-grams. Only this prefix of each set is kept, and sets are joined on it.
   Equal sets are represented by one document from here on.
3. Pairs go through a length filter, a positional filter (what can still be
   shared after the common n-gram) and a suffix filter (a bitmap of each whole
   set bounds their difference from below). What is left is verified once per
   pair, on the whole sets.
4. A group of k near copies has up to k*k/2 links, but k - 1 connect it. So each
   n-gram's documents are first compared with the most central one of them. The
   second join looks at documents that are still in different groups, and makes
   the result exact: none of the links it leaves out could join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.components import connected_components
from ledgerlark.llm.counters import counter, hashed_counts
from ledgerlark.llm.tables import over_batches, scratch, stored
from ledgerlark.llm.text_arrays import Texts, gram_hashes, mix, span_hashes, texts_of

FEW_NODES = 8  # sets that may meet at an n-gram without a look at their bitmaps


def ngram_sets(texts: Texts, n: int, lower: bool) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A text of fewer words has
    its whole word sequence as its only one, a text without words has none."""
    words = texts.words(lower)
    grams = gram_hashes(words.hashes, n)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        else:
            yield span_hashes(words.hashes[a:b], np.zeros(1, int), np.full(1, b - a)) if b > a else grams[:0]


def _needed(size: int, percent: int) -> int:
    """n-grams that a partner must share at least with a set of this size."""
    return -(-percent * size // 100)


def _fingerprint(grams: np.ndarray) -> int | None:
    """One number per set; equal sets, and in practice only they, have the same."""
    return int(mix(grams, 1).sum().view(np.int64)) if len(grams) else None


def _signatures(docs: DataFrame, doc_id: str, text: str, n: int, percent: int, lower: bool) -> DataFrame:
    """Per row: its set's size, fingerprint (``node``), prefix and bitmap, and ``alone``,
    which is lowest where the prefix reaches the most frequent n-grams."""
    counts = hashed_counts(docs, text, lambda texts: np.concatenate(list(ngram_sets(texts, n, lower))))
    counters = docs.sparkSession.sparkContext.broadcast(counts.astype(np.uint32))
    schema = "doc long, text_key long, n long, node long, prefix array<long>, bits array<long>, alone long"
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]

    def sign(batches):
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                rows = []
                for s in ngram_sets(texts, n, lower):
                    if not len(s):
                        rows.append((0, None, [], [], 0))
                        continue
                    seen = counters.value[counter(s)]
                    first = np.lexsort((s, seen))[:len(s) - _needed(len(s), percent) + 1]
                    longs = 1 << max(0, (len(s) - 1).bit_length() - 6)
                    bits = np.zeros(longs, np.uint64)
                    h = mix(s, 5)
                    np.bitwise_xor.at(bits, ((h >> np.uint64(6)) & np.uint64(longs - 1)).astype(np.int64), np.uint64(1) << (h & np.uint64(63)))
                    rows.append((len(s), _fingerprint(s), s[first].view(np.int64), bits.view(np.int64), -int(seen[first[-1]])))
                ids = [batch.column(i).slice(texts.first, len(texts)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names=["doc", "text_key", "n", "node", "prefix", "bits", "alone"])

    return over_batches(docs.select(F.col(doc_id).cast("long"), text, F.xxhash64(text)), sign, schema)


def _may_link(percent: int) -> Column:
    """Length and suffix filter for sides ``a`` and ``b``. Bits that differ once the
    longer bitmap is folded to the shorter one's length are n-grams that differ."""
    most = F.floor((100 - percent) * (F.col("a.n") + F.col("b.n")) / (100 + percent))
    return (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (F.expr("""
        aggregate(sequence(0, least(size(a.bits), size(b.bits)) - 1), 0, (s, i) -> s + bit_count(
            a.bits[i] ^ b.bits[i]
            ^ if(size(a.bits) > size(b.bits), a.bits[i + size(b.bits)], 0L)
            ^ if(size(b.bits) > size(a.bits), b.bits[i + size(a.bits)], 0L)))""") <= most)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (x, y) of nodes that pass the length and suffix filters, as (a, b).
    Bitmaps travel once per pair, whatever the number of n-grams that led to it."""
    both = pairs.join(sets.select("node", "n", "bits").alias("a"), F.col("x") == F.col("a.node")).join(sets.select("node", "n", "bits").alias("b"), F.col("y") == F.col("b.node"))
    return both.where(_may_link(percent)).select(F.col("x").alias("a"), F.col("y").alias("b"))


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, doc_id: str, text: str, n: int, lower: bool, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of nodes whose whole sets are similar
    enough, stored. The whole sets are kept only while they are compared."""

    def whole(batches):
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                sets = list(ngram_sets(texts, n, lower))
                yield pa.RecordBatch.from_pydict({"node": pa.array([_fingerprint(s) for s in sets], pa.int64()), "grams": pa.array([s.tobytes() for s in sets], pa.binary())})

    def verify(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node").select(F.col("doc").alias(doc_id))
    texts = docs.select(doc_id, text).join(asked, doc_id, "left_semi").select(text)
    with scratch(docs.sparkSession) as keep:
        sets = keep(over_batches(texts, whole, "node long, grams binary").dropDuplicates(["node"]), "ngram-sets")
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        return stored(over_batches(both.select("a", "b", "x", "y"), verify, "a long, b long"), "links")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Group documents linked by word n-gram sets of Jaccard similarity of at
    least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id``, the smallest id that it reaches over links, itself included,
    ``group``, a number of its group, and ``text_key``, Spark's hash of its text.
    ``lower`` takes A-Z as a-z. Null and text without words have an empty set and
    no link. Every row is judged by its own text, also where an id is repeated. A
    text that occurs only with null ids links nothing and has a null component.
    Other columns are ignored; an empty table gives an empty result.
    """
    with scratch(docs.sparkSession) as keep:  # prefixes and bitmaps stay once per set, not per row
        signed = keep(_signatures(docs, doc_id, text, n, percent, lower), "ngram-signatures")
        sets = stored(signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc").alias("doc"), *(F.first(c).alias(c) for c in ("n", "prefix", "bits", "alone"))), "ngram-prefixes")
        rows = stored(signed.select("doc", "text_key", "n", "node"), "ngram-nodes")
    how = (sets.select("node", "doc"), docs, doc_id, text, n, lower, percent)

    grams = sets.select("node", "alone", F.explode("prefix").alias("gram"))
    centres = grams.groupBy("gram").agg(F.min(F.struct("alone", "node")).alias("centre"), F.count("*").alias("nodes")).where("nodes > 1").select("gram", F.col("centre.node").alias("centre"))
    pairs = grams.join(centres, "gram").where("node <> centre").select(F.least("node", "centre").alias("x"), F.greatest("node", "centre").alias("y")).distinct()
    tried = stored(_possible(pairs, sets, percent), "pairs")
    near = _links(tried, *how)
    groups = connected_components(near)

    # n-grams whose documents are in different groups still. The smaller set of a pair has
    # to share most of its n-grams, so a shorter prefix of it must hold a common one.
    grouped = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grams = grouped.select("node", "n", "component", F.posexplode("prefix").alias("at", "gram"))
    open_grams = grams.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes")).where("low < high").select("gram", "nodes")
    rest = stored(grams.join(open_grams, "gram"), "open-ngrams")
    can_share = F.least("a.at", "b.at") + F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    may_meet = ((F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component"))
                & (F.struct("a.n", "a.node") < F.struct("b.n", "b.node")) & (100 * F.col("a.n") >= percent * F.col("b.n"))
                & ((100 + percent) * can_share >= percent * (F.col("a.n") + F.col("b.n"))))

    def met(found: DataFrame, how: Column) -> DataFrame:
        smaller = found.where(F.col("at") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)))
        return smaller.alias("a").join(found.alias("b"), how).select("a.node", F.col("b.node").alias("other"))

    # where many sets share an n-gram, their bitmaps come along and pairs are told apart as they arise
    busy = rest.where(F.col("nodes") > FEW_NODES).join(sets.select("node", "bits"), "node")
    pairs = met(rest.where(F.col("nodes") <= FEW_NODES), may_meet).union(met(busy, may_meet & _may_link(percent)))
    pairs = pairs.select(F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y")).distinct()
    pairs = pairs.join(tried.toDF("x", "y"), ["x", "y"], "left_anti")
    more = _links(stored(_possible(pairs, sets, percent), "pairs"), *how)
    groups = connected_components(near.union(more))

    labels = sets.select("node", "doc").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("doc").alias("component_id"))
    labels = labels.join(smallest, "component").select("node", "component_id", F.col("component").alias("group"))
    return rows.join(labels, "node", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc")).otherwise(F.col("component_id")).alias("component_id"), "group", "text_key")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one of the smallest id.
    Rows without words are in no group and stay, repeated ones once."""
    groups = near_copy_groups(docs, doc_id, text, **how)
    ids = groups.groupBy("group", F.when(F.col("group").isNull(), F.struct("doc_id", "text_key"))).agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
    # whole rows travel in one column, so that no name of theirs can clash
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("key"), F.struct("*").alias("row")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("kept.doc_id")) & (F.col("d.key") == F.col("kept.text_key"))
    return keyed.join(ids.select("kept"), same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
