"""Removed repeats against a plain scan of all windows in corpus order."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlark.llm.byte_dedup import without_repeated_substrings
from ledgerlark.llm.passage_dedup import without_repeated_passages
from ledgerlark.llm.suffix_array import common_prefixes, suffix_array


def by_plain_scan(rows, units, length):
    seen, out = set(), []
    for _, text in sorted(set(rows)):
        items = units(text or "")
        gone = [False] * len(items)
        for i in range(len(items) - length + 1):
            window = tuple(items[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out.append((items, gone))
    return out


def texts_with_repeats(seed):
    """Made-up texts: copies, edited copies, shared passages, repeats inside a text, odd texts."""
    rnd = random.Random(seed)
    words = [rnd.choice(["a", "the", "é", "of"]) if rnd.random() < 0.3 else f"w{i}ö" for i in range(500)]
    base = [rnd.choices(words, k=rnd.choice([19, 20, 21, 45, 150, 600])) for _ in range(12)]
    passage = rnd.choices(words, k=33)
    texts = ["", " \n", "x " * 90, "x " * 25, "xy" * 200, "one two"]
    for _ in range(80):
        t = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 0, 1, 3, 8])):
            t[rnd.randrange(len(t))] = rnd.choice(words)
        kind = rnd.random()
        if kind < 0.3:
            t[5:5] = passage
        elif kind < 0.4:
            t += t[:30]
        texts.append("".join(w + rnd.choice([" ", " ", " ", "\n"]) for w in t))
    return [(i * 7, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows = texts_with_repeats(seed)
    docs = spark.createDataFrame([*rows, rows[8], (9999, None)], "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert (got[9999].n_words, got[9999].n_removed, bytes(got[9999].kept)) == (0, 0, b"")
    for (i, _), (words, gone) in zip(rows, by_plain_scan(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 20), strict=True):
        assert bytes(got[i].kept).decode() == " ".join(w for w, g in zip(words, gone, strict=True) if not g), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))


def test_repeated_substrings(spark):
    rows = texts_with_repeats(3)
    docs = spark.createDataFrame([*rows, rows[8], (9999, None)], "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in without_repeated_substrings(docs).collect()}
    for (i, _), (data, gone) in zip(rows, by_plain_scan(rows, str.encode, 100), strict=True):
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g), i
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(gone), spans)


@pytest.mark.parametrize("doc_id", [None, 5])
def test_many_texts_share_an_id(spark, doc_id):
    """Made-up texts: only the earliest of each passage's copies stays whole, whichever that is."""
    rnd = random.Random(6)
    passages = [" ".join(f"{rnd.random()}" for _ in range(22)) for _ in range(40)]
    texts = [f"t{i} {passages[i % 40]}" if i % 3 else f"short {i}" for i in range(9000)]
    docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
    words, data = (rule(docs).agg(F.sum("n_removed"), F.count("*")).first() for rule in (without_repeated_passages, without_repeated_substrings))
    assert tuple(words) == (22 * (6000 - 40), 9000)
    assert data[0] >= sum(len(p) for i in range(9000) if i % 3 for p in [passages[i % 40]]) - sum(map(len, passages))


def test_short_runs_that_no_other_text_has(spark):
    """Each text repeats itself only, in fewer windows than one gram can be in."""
    rnd = random.Random(5)
    others = [" ".join(f"{c}{rnd.random()}" for _ in range(30)) for c in "abcd"]
    words = ["x " * 25, "one two three " * 8, f"{others[0]} {'y ' * 22}{others[1]}"]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in without_repeated_passages(docs).collect()}
    assert got == {i: sum(gone) for i, (_, gone) in enumerate(by_plain_scan(list(enumerate(words)), str.split, 20))}
    assert got[0] == 24 and all(got.values())
    runs = ["x" * 120, "abcdefg" * 16, f"{others[2]}{'-' * 101}{others[3]}"]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in without_repeated_substrings(docs).collect()}
    assert got == {i: sum(gone) for i, (_, gone) in enumerate(by_plain_scan(list(enumerate(runs)), str.encode, 100))}
    assert got[0] == 119 and all(got.values())


def test_suffix_arrays_of_random_strings():
    rnd = random.Random(4)
    for _ in range(400):
        text = bytes(rnd.choices(rnd.choice([b"ab", b"abc\xff", bytes(range(256))]), k=rnd.randint(0, 60))) * rnd.randint(1, 3)
        order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), np.array(order, int), 0xFF).tolist() if text else []
        for k in range(1, len(order)):
            a, b = text[order[k - 1]:], text[order[k]:]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y or x == 0xFF), min(len(a), len(b)))
