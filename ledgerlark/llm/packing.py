"""Packing: cuts documents' tokens into training sequences of a steady mixture.

Each source is a queue of tokens. Every window takes from each queue its share of
tokens; what a share leaves over in fractions of a token is a deficit that later
windows make up (deficit round-robin). Because each queue's deficit after any number
of windows is known by arithmetic, every document finds its own windows: nothing is
packed in order by one task. When a queue runs dry, the others share its part.

Sources too small for a few tokens in every window save them up: they share a queue, in
which each gives a larger piece every so many windows, from the first to the last.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import over_batches, stored
from ledgerlark.llm.token_ids import TextEncoder

SCALE = 1 << 20


@dataclass(frozen=True)
class Phase:
    """``windows`` sequences of ``size`` tokens from number ``first`` on. Queue ``q``
    has given ``used[q]`` tokens before, and now gets the part from ``parts[q]`` up to
    ``parts[q + 1]`` of each window, in units of ``1 / whole``."""

    first: int
    windows: int
    size: int
    used: np.ndarray
    parts: np.ndarray
    whole: int

    def taken(self, q, windows):
        """Tokens taken from queue ``q`` after so many windows of this phase."""
        return self.before(q + 1, windows) - self.before(q, windows)

    def before(self, q, windows):
        """Tokens taken from all queues ahead of ``q``: ``tokens * parts[q] // whole`` without
        a product that outgrows 64 bits."""
        full, rest = np.divmod(windows * self.size, self.whole)
        return full * self.parts[q] + rest * self.parts[q] // self.whole


def plan_phases(totals: list[int], size: int, targets: list[float] | None = None) -> list[Phase]:
    """Phases that use up queues of these totals. ``targets`` are the wished shares;
    without them, each queue's share of all tokens. The rest that doesn't fill a
    window goes into sequences of powers of two, which need no padding."""
    left, first, phases = np.array(totals, np.int64), 0, []
    while left.sum():
        window = size if left.sum() >= size else 1 << int(left.sum()).bit_length() - 1
        wish = np.where(left > 0, left if targets is None else targets, 0).astype(float)
        wish = wish / wish.sum() if wish.sum() else left / left.sum()
        wish = np.where(wish > 0, np.maximum(wish, 1.5 / window), 0)  # a short queue gives a token per window
        wish /= wish.sum()
        parts = np.concatenate([[0], np.round(np.cumsum(wish) * SCALE)]).astype(np.int64)
        share, active = np.diff(parts), wish > 0
        # a queue gives at most one token more than its share of all these windows
        lasts = ((n - 1) * SCALE // max(s * window, 1) for n, s in zip(left[active].tolist(), share[active].tolist(), strict=True))
        windows = min(*lasts, int(left.sum()) // window)
        whole = SCALE
        if windows < 1 or (share[active] * window < SCALE).any() or window < size:
            # some queue is about to end: one window of whole tokens, the dry queue's part going to the others
            take = np.minimum(left, np.floor(wish * window).astype(np.int64))
            take = np.where(left <= np.ceil(wish * window) + 1, np.minimum(left, window), take)
            for q in np.argsort(-left, kind="stable"):
                take[q] += min(left[q] - take[q], max(0, window - take.sum()))
            for q in np.argsort(-take, kind="stable"):
                take[q] -= min(take[q], max(0, take.sum() - window))
            windows, whole, parts = 1, window, np.concatenate([[0], np.cumsum(take)])
        phase = Phase(first, windows, window, np.array(totals, np.int64) - left, parts, whole)
        left = left - np.array([phase.taken(q, windows) for q in range(len(left))])
        phases.append(phase)
        first += windows
    return phases


def cut(phases: list[Phase], q: int, begin: int, end: int) -> list[tuple[int, int, int, int]]:
    """Pieces of the tokens ``begin`` up to ``end`` of queue ``q``: (begin, length,
    sequence, offset in it)."""
    out = []
    for phase in phases:
        used, total = int(phase.used[q]), int(phase.taken(q, phase.windows))
        a, b = max(begin - used, 0), min(end - used, total)
        if a >= b:
            continue
        share = int(phase.parts[q + 1] - phase.parts[q]) * phase.size / phase.whole
        near = np.arange(max(0, int(a / share) - 2), min(phase.windows, int(b / share) + 2) + 1)
        edges = phase.taken(q, near)  # the queue's tokens after so many windows
        before = phase.before(q, near)
        starts, stops = np.maximum(edges[:-1], a), np.minimum(edges[1:], b)
        for i in np.flatnonzero(starts < stops).tolist():
            offset = int(before[i + 1] - before[i] + starts[i] - edges[i])
            out.append((int(starts[i]) + used, int(stops[i] - starts[i]), phase.first + int(near[i]), offset))
    return out


def take_turns(before: int, tokens: int, total: int, rounds: int, begin: int, end: int) -> list[tuple[int, int, int]]:
    """Pieces (begin, length, place) of a source's tokens ``begin`` up to ``end`` in a stream
    of ``total`` tokens. In each of its ``rounds``, every source gives an equal part of
    its tokens; the sources ahead of this one have ``before`` tokens, itself ``tokens``."""
    def given(i):
        return (before + tokens) * i // rounds - before * i // rounds

    i, out = max(0, begin * rounds // tokens - 2), []
    while begin < end:
        if (stop := min(end, given(i + 1))) > begin:
            ahead = before * (i + 1) // rounds - before * i // rounds
            out.append((begin, stop - begin, total * i // rounds + ahead + begin - given(i)))
            begin = stop
        i += 1
    return out


def merge_streams(totals: list[int], k: int, begin: int, end: int, piece: int) -> list[tuple[int, int, int]]:
    """Pieces (begin, length, place) of the tokens ``begin`` up to ``end`` of stream ``k`` in
    a queue that spreads each stream evenly over its whole length, ``piece`` tokens at a time."""
    if len(totals) == 1:
        return [(begin, end - begin, begin)]
    pieces, out = [-(-t // piece) for t in totals], []
    j = ((begin + 1) * pieces[k] - 1) // totals[k]
    while begin < end:
        stop = min(end, totals[k] * (j + 1) // pieces[k])
        # piece j of n stands at (j + 1/2) / n of the queue
        ahead = [((((2 * j + 1) * n - (i >= k)) // pieces[k]) + 1) // 2 for i, n in enumerate(pieces)]
        place = sum(t * a // n for t, a, n in zip(totals, ahead, pieces, strict=True)) + begin - totals[k] * j // pieces[k]
        if out and out[-1][2] + out[-1][1] == place:
            out[-1] = (out[-1][0], out[-1][1] + stop - begin, out[-1][2])
        else:
            out.append((begin, stop - begin, place))
        begin, j = stop, j + 1
    return out


def share_queues(groups: list, size: int) -> list[list]:
    """Queues as lists of groups (name, wanted, level, n, wish). Those without a name share
    one, wanted ones apart from the rest. If that would still get less than four
    tokens per window, the smallest named group joins it."""
    queues, wishes = [], sum(g.wish for g in groups)
    for wanted in (True, False):
        named, shared = ([g for g in groups if g.wanted == wanted and (g.name is None) == small] for small in (False, True))
        if shared and named and (not wanted or sum(g.wish for g in shared) * size < 4 * wishes):
            shared.append(named.pop(min(range(len(named)), key=lambda i: (named[i].wish, named[i].n))))
        queues += [[g] for g in named] + [shared] * bool(shared)
    return queues


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, doc_id: str = "doc_id", text: str = "text", source: str = "source", targets: dict[str, float] | None = None) -> DataFrame:
    """Pack every row's token ids, followed by ``end_id``, into sequences of ``size``.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``source``. ``tokenizer`` is
    a file's path. ``targets`` gives the wished share per source, by default that of
    all tokens. Null text is empty, a null source is one named "". Repeated rows are
    packed each. Sources whose share is less than four tokens per window take turns, in
    proportion to their tokens, and together get the sum of their targets. Sources
    without a target follow when the others have ended.
    """
    def encode(batches):
        encoder, run, used = TextEncoder.of(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for texts, ids, bounds in encoder.encode(batch.column(1)):
                ids = ids.astype("<u2" if encoder.tokenizer.get_vocab_size() < 1 << 16 else "<u4")
                here = slice(texts.first, texts.first + len(texts))
                sources, at = batch.column(2)[here].to_pylist(), []
                counts = np.diff(bounds) + 1
                for s, n in zip(sources, counts.tolist(), strict=True):
                    at.append(used.get(s, 0))
                    used[s] = at[-1] + n
                columns = [batch.column(0)[here], sources, [run] * len(texts), at, counts, [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()], strict=True)], names=["doc", "source", "run", "at", "tokens", "ids"])

    picked = docs.select(F.col(doc_id).cast("long"), text, F.coalesce(F.col(source).cast("string"), F.lit("")))
    encoded = stored(over_batches(picked, encode, "doc long, source string, run long, at long, tokens long, ids binary"), "token-ids")
    runs = stored(encoded.groupBy("source", "run").agg(F.sum("tokens").alias("tokens")), "token-runs")
    per_source = runs.groupBy("source").agg(F.sum("tokens").alias("n"))
    if targets:
        wishes = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, wish double")
        per_source = per_source.join(F.broadcast(wishes), "source", "left").fillna(0.0, ["wish"])
    else:
        per_source = per_source.withColumn("wish", F.col("n").cast("double"))
    all_tokens, all_wishes = (x or 0 for x in per_source.agg(F.sum("n"), F.sum("wish")).first())
    # at most half of ``size`` sources have four tokens or more per window, by their tokens or their target
    own = (F.col("n") * size >= 4 * all_tokens) | ((F.col("wish") > 0) & (F.col("wish") * size >= 4 * all_wishes))
    piece = max(1, size // 64)  # a small source gives one to two of these in each of its 2 ** level rounds
    level = F.greatest(F.lit(0), F.floor(F.log2(F.col("n") / piece))).cast("int")
    per_source = per_source.select("source", "n", "wish", F.when(own, F.col("source")).alias("name"), (F.col("wish") > 0).alias("wanted"), F.when(own, 0).otherwise(level).alias("level"))
    groups = per_source.groupBy("name", "wanted", "level").agg(F.sum("n").alias("n"), F.sum("wish").alias("wish")).orderBy(F.col("name").asc_nulls_last(), "level").collect()
    queues = share_queues(groups, size)
    totals = [[g.n for g in queue] for queue in queues]
    phases = plan_phases([sum(t) for t in totals], size, [sum(g.wish for g in queue) for queue in queues] if targets else None)
    number = docs.sparkSession.createDataFrame([(g.name, g.wanted, g.level, q, k) for q, queue in enumerate(queues) for k, g in enumerate(queue)], "name string, wanted boolean, level int, number int, stream int")
    earlier = F.sum("n").over(Window.partitionBy("name", "wanted", "level").orderBy("source").rowsBetween(Window.unboundedPreceding, -1))
    per_source = per_source.withColumn("ahead", F.coalesce(earlier, F.lit(0))).alias("s").join(F.broadcast(number).alias("q"), F.expr("s.name <=> q.name AND s.wanted = q.wanted AND s.level = q.level")).select("source", "n", "ahead", "s.level", "number", "stream")
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("source", "run", F.coalesce(before, F.lit(0)).alias("before")).join(per_source, "source")

    def place(batches):
        for batch in batches:
            rows = []
            for doc, name, at, tokens, ids, before, n, ahead, level, q, k in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(np.frombuffer(ids, "<u2" if len(ids) == 2 * (tokens - 1) else "<u4"), end_id).astype("<u4")
                begin = before + at
                for a, given, at in take_turns(ahead, n, totals[q][k], 1 << level, begin, begin + tokens):
                    for b, part, spot in merge_streams(totals[q], k, at, at + given, max(1, size // 16)):
                        for c, length, sequence, offset in cut(phases, q, spot, spot + part):
                            start = a - begin + b - at + c - spot
                            rows.append((doc, start, length, zlib.crc32(ids[start:start + length]), tokens, sequence, offset, name))
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 7 + [pa.string()], strict=True)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    placed = encoded.join(runs, ["source", "run"]).select("doc", "source", "at", "tokens", "ids", "before", "n", "ahead", "level", "number", "stream")
    return over_batches(placed, place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")
