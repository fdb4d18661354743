"""Fill-in-the-middle: exact round trips, and cuts against plain slicing."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlark.llm.fill_in_middle import Bitmap, BoundarySet, Places, Runs, fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, output string"
ODD = [None, "", "x", "ä", "<P> is a mark", "a <S", "S> b", "tail <M", "\0\n\t", "𝄞𝄞𝄞 clef", "é" * 70000, "ascii " * 30000, "mixed ä𝄞 " * 20000]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_round_trip(spark):
    rnd = random.Random(3)
    texts = ODD * 8 + ["".join(rnd.choices("ab<>PSMäß𝄞 \n", k=rnd.randrange(60))) for _ in range(300)]
    rows = [(i, t, "clashing name") for i, t in enumerate(texts)] + [(None, "no id", ""), (1, "again", ""), (1, "again", "")]
    got = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("restored", restored_text()).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *expected(i, t), t or "") for i, t, _ in rows), key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(("text", "kinds"), [("a" * 200000, {Runs}), ("é" * 90000, {Bitmap, Places, Runs}), ("€uro" * 40000, {Bitmap, Runs}), ("x" * 65536 + "𝄞" * 16384 * 2, None)])
def test_every_boundary_is_found(text, kinds):
    data = text.encode()
    bounds = BoundarySet(np.frombuffer(data, np.uint8))
    assert len(bounds) == len(text) + 1
    if kinds:
        assert {type(c) for c in bounds.containers} <= kinds
    for rank in [*range(0, len(text), 997), len(text) - 1, len(text)]:
        assert bounds.select(rank) == len(text[:rank].encode())


def test_containers_agree():
    rnd = np.random.default_rng(5)
    for density in (0.001, 0.2, 0.9, 0.999):
        inside = rnd.random(1 << 16) < density
        places = np.flatnonzero(inside)
        for kind in (Places, Bitmap, Runs):
            held = kind(inside)
            assert [held.select(r) for r in range(0, len(places), 61)] == places[::61].tolist()
