"""Updated token counts against encoding the edited texts anew."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlark.llm.token_ids import TextEncoder
from ledgerlark.llm.token_trees import add_token_trees, apply_edits


def test_counts_after_edits(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rnd, rows, edited = random.Random(8), [], {}
    for i in range(300):
        text = "".join(rnd.choices(["some", "words", "é", ",", "x1", " ", " ", " ", "\n", "🙂"], k=rnd.choice([0, 1, 30, 600, 3000])))
        edits, at, parts = [], 0, []
        for start in sorted(rnd.choices(range(len(text) + 1), k=rnd.randint(0, 4))):
            start, end = max(start, at), min(len(text), max(start, at) + rnd.choice([0, 1, 2, 50, 900]))
            new = rnd.choice(["", " ", "new", " a b "])
            edits.append((start, end, new))
            parts += [text[at:start], new]
            at = end
        rows.append((i, text or None, edits or None, "clash"))
        edited[i] = "".join([*parts, text[at:]])
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, end: long, new: string>>, token_tree string")
    got = apply_edits(add_token_trees(docs, path), path).collect()
    encoder = TextEncoder(path)
    for r in got:
        assert (r.text or "") == edited[r.doc_id]
        assert r.token_tree[1] == len(encoder._encode([edited[r.doc_id]])[0]), (rows[r.doc_id], r.text)


def test_leaves_stay_small(spark):
    """Lines without spaces are cut too, and text that was put in is cut before the next edit."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    edit = "array<struct<start: long, end: long, new: string>>"
    docs = spark.createDataFrame([(1, "line\n" * 20_000, [(50_000, 50_000, "x")]), (2, "a few words", [(2, 2, "more words " * 20_000)])], f"doc_id long, text string, edits {edit}")
    first = apply_edits(add_token_trees(docs, path), path)
    second = apply_edits(first.withColumn("edits", F.expr(f"cast(array(struct(100000L, 100000L, 'y')) as {edit})")).withColumnRenamed("encoded_chars", "before"), path)
    encoder = TextEncoder(path)
    for r in second.collect():
        assert r.encoded_chars < 1000 and (r.doc_id == 2 or r.before < 1000)
        assert r.token_tree[1] == len(encoder._encode([r.text])[0])
