"""Packed sequences put together again."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlark.llm.packing import cut, pack_documents, plan_phases

SCHEMA = "doc_id long, text string, source string, length string"


@pytest.fixture
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_queues_fill_every_window():
    rnd = random.Random(1)
    for _ in range(300):
        totals = [rnd.choice([1, 5, 80, 3000, 90_000]) * rnd.randint(1, 5) for _ in range(rnd.randint(1, 9))]
        targets = rnd.choice([None, [rnd.choice([0, 1, 2, 9]) for _ in totals]])
        phases, filled = plan_phases(totals, 64, targets), defaultdict(list)
        for q, total in enumerate(totals):
            edges = sorted({0, total, *(rnd.randrange(total + 1) for _ in range(20))})
            at = 0
            for a, b in zip(edges, edges[1:], strict=False):
                for begin, length, sequence, offset in cut(phases, q, a, b):
                    assert begin == at
                    at += length
                    filled[sequence].append((offset, length))
            assert at == total
        sizes = []
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            sizes.append(end)
        assert sum(sizes) == sum(totals) and all(n == 64 or n & n - 1 == 0 for n in sizes)
        assert sum(n < 64 for n in sizes) <= 6


def test_huge_queues_take_few_phases():
    totals = [2 * 10**13, 10**13, 7]
    phases = plan_phases(totals, 4096)
    assert len(phases) < 60
    assert [sum(int(p.taken(q, p.windows)) for p in phases) for q in range(3)] == totals
    for begin in (0, 10**13 + 1, 2 * 10**13 - 9000):
        pieces = cut(phases, 0, begin, begin + 9000)
        assert sum(length for _, length, *_ in pieces) == 9000 and all(0 <= offset < 4096 for *_, offset in pieces)


def test_each_id_lies_in_one_piece(spark, tokenizer):
    from tokenizers import Tokenizer

    rnd, encoder = random.Random(2), Tokenizer.from_file(tokenizer)
    texts = [None, "", " \n", "</s> [SEP] <s>", "one", *(" ".join(rnd.choices(["some", "Words,", "é", "漢字", "x1", "🙂", "rare-ish"], k=rnd.choice([3, 80, 900, 9000]))) for _ in range(60))]
    rows = [(i, t, rnd.choice(["a", "a", "b", None, f"tiny{i}"]), "clash") for i, t in enumerate(texts)]
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for window in windows.values():
        end = 0
        for r in sorted(window, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end == 4096 or end & end - 1 == 0


def test_mixture_and_odd_tables(spark, tokenizer):
    rows = [(i, "word " * 400, "a" if i % 4 else "b", "") for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    share = defaultdict(int)
    for r in pack_documents(docs, tokenizer, size=1024, targets={"a": 0.5, "b": 0.5}).where("sequence_id < 60").collect():
        share[r.sequence_id, r.source] += r.length
    assert all(abs(n - 512) <= 1 for n in share.values()) and len(share) == 120
    assert sum(r.length for r in pack_documents(docs, tokenizer).collect()) == 401 * 401
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []


def test_small_sources_are_spread_over_all_windows(spark, tokenizer):
    rows = [(i, "word " * 99, f"s{i % 300}" if i < 1200 else "tiny" if i < 1202 else "big", "") for i in range(2400)]
    docs, windows, places = spark.createDataFrame(rows, SCHEMA), defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for r in pack_documents(docs, tokenizer, size=1024).collect():
        windows[r.sequence_id][r.source] += r.length
        places[r.source].add(r.sequence_id)
    full = [w for w in windows.values() if sum(w.values()) == 1024]
    assert sum(sum(w.values()) for w in windows.values()) == 2400 * 100
    assert all(len(w) > 10 and abs(w["big"] - 511) < 9 for w in full[:-3])
    assert all(max(places[f"s{i}"]) - min(places[f"s{i}"]) > len(full) / 2 for i in range(300))


def test_targets_of_small_sources(spark, tokenizer):
    rows = [(i, "word " * 99, "small" if i < 2 else f"s{i}" if i < 12 else "big", "") for i in range(4000)]
    share = defaultdict(int)
    for r in pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer, size=1024, targets={"small": 0.125, "big": 0.875}).collect():
        share[r.sequence_id, r.source] += r.length
    assert share[0, "small"] == 128 and share[0, "big"] == 896
    assert min(s for s, name in share if name.startswith("s") and name != "small") > 300
