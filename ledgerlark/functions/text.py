"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, blank_to_null: bool = False) -> Column:
    """Strip Unicode whitespace from both ends; optionally turn blank into null.
    Plain ``trim`` keeps tabs and no-break spaces, so the set is explicit."""
    out = F.trim(_col(c), F.lit(UNICODE_SPACES))
    if blank_to_null:
        out = F.when(out != "", out)
    return out


def all_ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"\A[0-9]+\z")


def contains_markers(cells: Column | str, markers: list[str]) -> Column:
    """True when the row's cells, null read as empty and joined by newlines,
    contain every marker after lowercasing. Markers are matched as written,
    without Unicode normalisation of the input."""
    joined = F.lower(F.array_join(_col(cells), "\n", ""))
    cond = F.lit(True)
    for m in markers:
        cond = cond & joined.contains(F.lit(m.lower()))
    return cond


def last_token(c: Column | str) -> Column:
    """Last whitespace-separated word; null when the text holds no word."""
    words = F.split(clean_text(c), r"(?U)\s+")
    last = F.element_at(words, -1)
    return F.when(last != "", last)


def build_url(template: str, *columns: Column | str) -> Column:
    """Plain interpolation of columns into a ``%s`` template, with no escaping."""
    return F.format_string(template, *[_col(c) for c in columns])
