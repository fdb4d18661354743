"""Test items found in documents, against the full edit-distance matrix."""

import random
import re

import pytest

from ledgerlark.llm.decontaminate import ItemFinder, best_match, find_test_items, plain, without_test_items


def by_matrix(item, text):
    """Least edit distance between ``item`` and any part of ``text``."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        left, row = row, [0]
        for i, x in enumerate(item, 1):
            row.append(min(left[i] + 1, row[i - 1] + 1, left[i - 1] + (x != c)))
        best = min(best, row[-1])
    return best


def edited(rnd, text, edits, letters):
    text = list(text)
    for _ in range(edits):
        at = rnd.randrange(len(text))
        text[at:at + rnd.choice([0, 1, 1])] = rnd.choice([[], [rnd.choice(letters)]])
    return "".join(text)


def test_least_distance():
    rnd = random.Random(1)
    for _ in range(500):
        item, text = ("".join(rnd.choices("abc", k=rnd.randint(low, 90))) for low in (1, 0))
        assert best_match(item, text)[0] == by_matrix(item, text)


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop"])
def test_every_item_within_its_budget_is_found(letters):
    rnd = random.Random(2)
    for _ in range(1500):
        item = "".join(rnd.choices(letters, k=rnd.randint(1, 12))) * rnd.choice([1, 1, 3, 6])  # some repeat themselves
        budget = len(item) * 10 // 100
        text = "".join(rnd.choices(letters, k=rnd.randint(0, 40))) + rnd.choice(["", " "]) + edited(rnd, item, rnd.randint(0, budget + 1), letters) + rnd.choice(["", " "]) + "".join(rnd.choices(letters, k=rnd.randint(0, 40)))
        least = by_matrix(item, text)
        found = ItemFinder([(7, item)], 10).find(text)
        there = least <= budget if budget else re.search(rf"\b{item}\b", text)
        assert [f[0] for f in found] == ([7] if there else []), (item, text)


def test_short_items_are_whole_words():
    finder = ItemFinder([(1, "art"), (2, "c++")], 10)
    assert finder.find("we start here, martha") == []
    assert [f[0] for f in finder.find("is it art?")] == [1]
    assert [f[0] for f in finder.find("start with art")] == [1]
    assert [f[0] for f in finder.find("c++ code")] == [2]


def test_tables(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rnd.choices(words, k=25)), "clash") for i in range(20)]
    texts = [" ".join(rnd.choices(words, k=200)) for _ in range(40)]
    planted = {i: i % 20 for i in range(0, 40, 3)}
    for i, n in planted.items():
        texts[i] = texts[i][:300] + " " + edited(rnd, items[n][1].upper().replace(" ", "\n "), 3, "xyz") + " " + texts[i][300:]
    rows = [*enumerate(texts), (50, None), (51, ""), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item_id string")
    asked = spark.createDataFrame([*items, (90, None, ""), (91, " ", ""), (92, items[0][1], "")], "item_id long, text string, doc_id string")
    want = sorted((i, n) for i, _ in rows if i in planted for n in ([0, 92] if planted[i] == 0 else [planted[i]]))
    assert sorted((r.doc_id, r.item_id) for r in find_test_items(docs, asked).collect()) == want
    clean = without_test_items(docs, asked)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _ in rows if i not in planted)
    assert find_test_items(docs.limit(0), asked).collect() == find_test_items(docs, asked.limit(0)).collect() == []
    assert plain(None) == ""
