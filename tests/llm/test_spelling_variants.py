"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ledgerlark.llm.spelling_variants import pivots, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def by_all_pairs(occurrences, least_chars=6, least_count=5, ratio=5):
    n = {w: c for w, c in Counter(w for w in occurrences if w is not None).items() if len(w) >= least_chars and c >= least_count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def made_up_words(seed):
    """Made-up words with few letters, so that bigrams repeat, and misspelt copies of them."""
    rnd = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(rnd.choices("abcé" if rnd.random() < 0.5 else "abcdefghijkl", k=rnd.randrange(5, 12)))
        words += [word] * rnd.choice([5, 30, 200, 1000])
        for _ in range(rnd.randrange(6)):
            w = list(word)
            for _ in range(rnd.choice([1, 1, 1, 2])):
                at = rnd.randrange(len(w))
                w[at:at + rnd.randrange(2)] = rnd.choice([[], ["a"], ["x"]])
            words += ["".join(w)] * rnd.choice([4, 5, 6, 26, 40])
    return [*words, *["aaaaaa"] * 9, *["aaaaaaa"] * 60, *["ababab"] * 5, *["bababa"] * 7, *["babab"] * 9, None, ""]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_equals_all_pairs(spark, seed):
    words = made_up_words(seed)
    got = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, near int").repartition(3)).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in got) == by_all_pairs(words)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb", "aaaabbbb"]
    rows = [(w,) for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]
    got = {r["word"]: r["root"] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_empty_table_and_short_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError, match="least_chars"):
        spelling_variants(spark.createDataFrame([], "word string"), least_chars=3)


def test_words_of_texts(spark):
    texts = ["Ärger, ÄRGER don't x2y", None, "", "a×b÷c ſtrange Straße"]
    got = words_of(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    want = [(i, re.sub("[A-Z]", lambda m: m.group().lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, got)) == sorted(want)


def test_pivots_cost_least():
    rnd = random.Random(7)
    for _ in range(300):
        places = sorted(rnd.sample(range(12), rnd.randrange(3, 8)))
        costs = [rnd.randrange(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)
