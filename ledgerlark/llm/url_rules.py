"""URL filter: which pages rules allow or block, by their address.

Every rule is a regular expression with words that any matching address must hold.
Of these, the one that the fewest addresses hold is the rule's key. An address's own
words fetch the rules with these keys, and only such rules' expressions are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = "([A-Za-z0-9]+)"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path, joined; ``name`` is what reports show.
    ``rank`` 1 goes before 0; within a rank, the longest name wins."""

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains, where the path starts as in ``site``
    (such as ``example.com/en/``, which ends with a slash)."""
    return UrlRule(site, action, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(re.findall(_WORDS, site)), 1)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
# addresses that serve adverts, counters or forms rather than text
PATTERN_RULES = (
    UrlRule("ads host", "block", r"^(?:[^/]*[.-])?ads[.-][^/]*", ("ads",)),
    UrlRule("adserver host", "block", r"^(?:[^/]*[.-])?adserver[.-][^/]*", ("adserver",)),
    UrlRule("tracker host", "block", r"^(?:[^/]*[.-])?track[.-][^/]*", ("track",)),
    UrlRule("log-in page", "block", r"/login(?:[/.]|$)", ("login",)),
    UrlRule("shopping cart", "block", r"/cart(?:[/.]|$)", ("cart",)),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: tuple[UrlRule, ...] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (name of the
    rule that decides, or null), ``rank`` (its rank) and ``verdict``.

    Without a fitting rule a page is allowed. A null address, or one without ``://``,
    has an empty host and path, and no rule fits it. Repeated rows are judged alike."""
    address = F.coalesce(F.col(url), F.lit(""))
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"))
    places = parts.select("host", "path").distinct()
    words = places.select("host", "path", F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(_WORDS), F.lit(1)))).alias("word"))

    spark = pages.sparkSession
    listed = spark.createDataFrame([(r.name, r.action, r.pattern, r.rank, list(r.words)) for r in rules], "rule string, action string, pattern string, rank int, words array<string>")
    asked = listed.select("rule", F.explode("words").alias("word"))
    counts = words.join(asked.select("word").distinct(), "word").groupBy("word").count()
    keys = asked.join(counts, "word", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word"))
    fetched = words.join(listed.drop("words").join(keys, "rule"), "word").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = fetched.groupBy("host", "path").agg(F.max(F.struct("rank", F.length("rule"), "rule", "action")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.rank").alias("rank"), F.coalesce("best.action", F.lit("allow")).alias("verdict"))
