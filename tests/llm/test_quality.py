"""Counts and verdicts of quality rules against plain Python over whole texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlark.llm.quality import COUNTS, RATES, quality_verdicts, with_usual_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def made_up_texts(seed):
    """Made-up texts with repeated lines, symbols, odd white space and wide characters."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["é", "漢字", "🙂", "A#b", "$5", "<p>", "x"]
    texts = [None, "", "\n", " \n \n", "a", "a b c a b c", "x\nx\n\nx", "x\nx ", "\n\na b\na b\n", "a a a a a", "\x1c a\x85b c"]
    for _ in range(80):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(0, 12))) for _ in range(rnd.randint(1, 12))]
        texts.append(rnd.choice(["\n", "\n", "\r\n", "\n\n"]).join(rnd.choices(lines, k=rnd.randint(1, 15))))
    return texts


def test_counts(spark):
    texts = made_up_texts(1)
    rows = [(i, t, None if i % 3 else "en", "s", "clash") for i, t in enumerate(texts)]
    got = quality_verdicts(spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = counts_of(texts[r.doc_id])
        assert {c: r[c] for c in want} == want, texts[r.doc_id]
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert r.base_failed == failed and not (failed and r.kept)
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_source_is_held_against_its_own_habits(spark):
    rnd = random.Random(2)

    def prose(symbols):
        return " ".join("#" if rnd.random() < symbols else f"w{rnd.randrange(5000)}" for _ in range(100))

    rows = [(i, prose(0.3), "en", "tables", "") for i in range(100)] + [(100 + i, prose(0), "en", None, "") for i in range(100)]
    rows.append((200, prose(0.3), "en", None, ""))
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got if not r.kept] == [200]


def test_verdicts_follow_exact_quartiles(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choices([f"w{k}" for k in range(300)] + ["#"] * rnd.choice([0, 3, 9, 90]), k=80)), "en", f"s{i % 2}", "") for i in range(300)]
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    limits = {}
    for group in (0, 1):
        passed = [r for r in got if r.doc_id % 2 == group and not r.base_failed]
        for name, (_, width) in RATES.items():
            low, high = np.quantile([r[name] for r in passed], [0.25, 0.75], method="inverted_cdf")
            limits[group, name] = high + max(width, 3 * (high - low))
    assert 0 < sum(not r.kept for r in got) < 150
    assert all(r.kept == (not r.base_failed and all(r[n] <= limits[r.doc_id % 2, n] for n in RATES)) for r in got)
    assert set(COUNTS) < set(got[0].asDict())


def test_small_sources_follow_their_language(spark):
    """Made-up texts full of symbols: one from each of 20 sources, and 120 from a source of such texts."""
    rnd = random.Random(4)

    def prose(symbols):
        return " ".join("#" if rnd.random() < symbols else f"w{rnd.randrange(5000)}" for _ in range(100))

    rows = [(i, prose(0), "en", f"large{i % 2}", "") for i in range(800)] + [(1000 + i, prose(0.4), "en", f"small{i}", "") for i in range(20)]
    rows += [(2000 + i, prose(0.4), "en", "tables", "") for i in range(120)] + [(3000, prose(0.4), "xx", "alone", ""), (3001, prose(0), "xx", "alone", "")]
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.kept} == {*range(1000, 1020), 3000}


def test_rows_are_judged_by_their_own_text(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(1, good, "en", "a", "x"), (1, "too short", "en", "a", "x"), (None, good + " more", None, None, "y"), (None, None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").withColumn("group_0", F.lit(1)).withColumn("row", F.lit("r"))
    kept = with_usual_quality(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text for r in kept.collect())) == sorted((good, good + " more"))
    assert with_usual_quality(docs.limit(0)).collect() == []
