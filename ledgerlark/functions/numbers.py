"""Number parsing expressions.

The feeds write numbers in several local styles. Each parser here is strict
about what it accepts and returns null (or a reject reason, upstream) rather
than guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import UNICODE_SPACES, _col

AMOUNT_LIMIT = 10**15

_DECIMAL_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FLOAT_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def grouped_integer_text(c: Column | str) -> Column:
    """Cleaned text of a grouped integer such as ``1.234.567``, ``1,234,567``
    or ``-1 234 567``: white space at the ends and every space, dot and comma
    are deleted in one pass. Use ``integer_text_ok`` to test the result."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$|[ .,]", "")


def integer_text_ok(t: Column) -> Column:
    """True when cleaned text is an optional minus then ASCII digits."""
    return t.rlike(r"\A-?[0-9]+\z")


def is_null_or_zero_text(t: Column) -> Column:
    """For cleaned text: not an integer (so null), or zero."""
    return F.coalesce(~integer_text_ok(t) | t.rlike(r"\A-?0+\z"), F.lit(True))


def grouped_integer(c: Column | str) -> Column:
    """The grouped integer as decimal(38,0); null when it is not an integer
    or does not fit 38 digits."""
    t = grouped_integer_text(c)
    return F.when(integer_text_ok(t), t.try_cast("decimal(38,0)"))


def bounded_amount(t: Column) -> Column:
    """Decimal amount from cleaned integer text, null when not an integer or
    above 1e15 in magnitude (exactly 1e15 stays)."""
    v = F.when(integer_text_ok(t), t.try_cast("decimal(38,0)"))
    return F.when(F.abs(v) <= F.lit(AMOUNT_LIMIT).cast("decimal(38,0)"), v)


def strip_commas(c: Column | str) -> Column:
    """Delete commas and trim; empty input gives null, blank gives empty text."""
    x = _col(c)
    return F.when(x.isNotNull() & (x != ""), F.trim(F.translate(x, ",", ""), F.lit(UNICODE_SPACES)))


def decimal_text(t: Column) -> Column:
    """True when the text is a plain decimal number such as ``76960`` or ``-1.5``."""
    return t.rlike(_DECIMAL_RE)


def strict_double(c: Column | str, delete: str = ",") -> Column:
    """Delete the given characters, trim, and read a double when the text is a
    number; null otherwise. Callers decide whether null is a reject."""
    t = F.trim(F.translate(_col(c), delete, ""), F.lit(UNICODE_SPACES))
    return F.when(t.rlike(_FLOAT_RE), t.try_cast("double"))


def lenient_number(c: Column | str) -> Column:
    """Upload-style amount: delete commas and spaces, keep the dot as a decimal
    point, and read a double; text that is not a number gives null."""
    t = F.regexp_replace(_col(c).cast("string"), r"[, ]", "")
    return F.when(t.rlike(_FLOAT_RE), t.try_cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
