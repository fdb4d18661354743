"""Jobs that apply the corpus operators to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.byte_dedup import without_repeated_substrings
from ledgerlark.llm.decontaminate import find_test_items
from ledgerlark.llm.fill_in_middle import fill_in_middle, restored_text
from ledgerlark.llm.near_copies import near_copy_groups
from ledgerlark.llm.packing import pack_documents
from ledgerlark.llm.page_text import main_texts
from ledgerlark.llm.passage_dedup import without_repeated_passages
from ledgerlark.llm.quality import COUNTS, RATES, quality_verdicts
from ledgerlark.llm.secret_scan import BASE_RULES, find_secrets, kind_count, span_list
from ledgerlark.llm.top_matches import top_matches
from ledgerlark.llm.url_rules import judge_urls
from ledgerlark.sources.tables import read_table


def near_copy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 of 100 three-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict per document, by the habits of its language and source."""
    judged = quality_verdicts(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", *COUNTS[5:], *RATES)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of passwords, keys and tokens per document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in BASE_RULES]
    return found.select("doc_id", *(kind_count(k).alias(f"n_{k}") for k in base), F.sha2(span_list(base), 256).alias("base_sha256"), span_list().alias("spans"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, give or take 10 edits per 100 characters."""
    return find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 4096, each with the corpus' mixture of sources."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their address. ``rule`` names site rules only."""
    judged = judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict", F.when(F.col("rank") == 0, F.col("rule")).alias("pattern_rule"))


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without its repeated passages of 20 words or more."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without its repeated substrings of 100 bytes or more."""
    kept = without_repeated_substrings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    texts = main_texts(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), keep=("url",))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return top_matches(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with digests of these and of the texts
    rebuilt from them."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
