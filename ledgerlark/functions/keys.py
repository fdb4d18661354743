"""Deterministic row keys: lowercase hex MD5 of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import _col


def hash_key(*parts: Column | str, sep: str = "|") -> Column:
    """MD5 of the parts joined by ``sep``. Each part is cast to text and a
    null part is written ``None``, so no part is silently skipped."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("None")) for p in parts]
    return F.md5(F.concat_ws(sep, *texts))


def md5_concat(*parts: Column | str) -> Column:
    """MD5 of the parts written one after another with no separator."""
    return hash_key(*parts, sep="")
