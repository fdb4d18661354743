"""Date and period expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import _col


def period_text_from_name(c: Column | str) -> Column:
    """First run of eight ASCII digits in a file name, as text; null if none.
    Longer runs count by their first eight digits. Not checked as a date."""
    return F.nullif(F.regexp_extract(_col(c), r"([0-9]{8})", 1), F.lit(""))


def period_from_name(c: Column | str) -> Column:
    """``period_text_from_name`` as an integer."""
    return period_text_from_name(c).cast("int")


def feed_date(c: Column | str) -> Column:
    """Date written in a feed stamp such as ``Mon, 01 Dec 2025 00:00:01 +0700``,
    read in the text's own offset (the day is never shifted to UTC)."""
    m = F.regexp_extract(_col(c), r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})", 0)
    return F.when(m != "", F.try_to_date(m, "d MMM yyyy"))


def day_month_year(c: Column | str) -> Column:
    """Date from ``dd/mm/yyyy`` text (one or two digits for day and month);
    empty or unreadable text gives null."""
    m = F.regexp_extract(_col(c), r"\A\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*\z", 1)
    return F.when(m != "", F.try_to_date(m, "d/M/yyyy"))
