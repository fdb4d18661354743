"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlark.llm import near_copies
from ledgerlark.llm.components import connected_components
from ledgerlark.llm.near_copies import near_copy_groups, one_per_group

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("component", StringType())])


def by_all_pairs(rows, n, percent, lower=True):
    """Component of each row by comparing every pair of sets."""
    sets = []
    for _, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text) if lower else text)
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, row in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), smallest[root(i)]) for i, row in enumerate(rows))


def family_rows(seed):
    """Made-up texts: families of edited copies, exact copies, a passage shared by many, and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n ", "One", "one", "ONE TWO", "one\ttwo", "ä ö", "Ä ö"]
    for _ in range(6):
        base = rnd.choices(words, k=rnd.choice([12, 60, 200, 700]))
        for _ in range(14):
            t = list(base)
            for _ in range(int(len(t) * rnd.choice([0, 0.01, 0.02, 0.04, 0.1]))):
                t[rnd.randrange(len(t))] = rnd.choice(words)
            texts.append(" ".join(t))
    passage = " ".join(rnd.choices(words, k=40))
    texts += [passage + " " + " ".join(rnd.choices(words, k=30)) for _ in range(20)]
    rnd.shuffle(texts)
    return [(i * 3 + 1, t, "clashing name") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, n, percent):
    rows = family_rows(n)
    rows += rows[:2] + [(rows[5][0], rows[9][1], None)]  # repeated rows, and an id with two texts
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), n=n, percent=percent).collect()
    assert sorted((r[:3] for r in got)) == by_all_pairs(rows, n, percent)


def test_empty_table_and_null_ids(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    got = near_copy_groups(spark.createDataFrame([(None, "a b", ""), (None, None, ""), (4, "x y", ""), (2, "X y", "")], SCHEMA)).collect()
    assert sorted((r[:3] for r in got), key=str) == [(2, 1, 2), (4, 1, 2), (None, 0, None), (None, 1, None)]


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)]
    got = dict(map(tuple, connected_components(spark.createDataFrame([*chain, *hub, (5, 5), (None, 3)], "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_one_row_of_each_group_stays(spark):
    rows = family_rows(5)
    rows += [rows[3], (rows[5][0], rows[9][1], None), (None, "a text of its own", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {r["group"] for r in near_copy_groups(docs).collect()} - {None}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    wordless = {(i, t) for i, t, _ in rows if not (t or "").split()}
    assert kept.count() == len(groups) + len(wordless)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x", 1.0), (2, "a b c", 8, "y", 2.0)], "doc_id long, text string, kept_key long, row string, id double")
    assert [tuple(r) for r in one_per_group(docs).collect()] == [(1, "a b c", 7, "x", 1.0)]


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    """Made-up pages that share 93 of 100 words link with none; twice as many make no more than twice the pairs."""
    rnd, verified = random.Random(9), []
    template = [f"t{i}" for i in range(930)]
    links = near_copies._links
    monkeypatch.setattr(near_copies, "_links", lambda pairs, *how: verified.append(pairs.count()) or links(pairs, *how))
    for n in (150, 300):
        rows = [(i, " ".join(template + [f"w{rnd.randrange(10**9)}" for _ in range(70)]), "") for i in range(n)]
        got = near_copy_groups(spark.createDataFrame(rows, SCHEMA), n=3, percent=90).collect()
        assert all(r.component_id == r.doc_id for r in got)
    assert sum(verified[2:]) <= 2.2 * sum(verified[:2]) + 10
