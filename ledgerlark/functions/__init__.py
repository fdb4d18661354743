"""Column expressions for cleaning text, numbers, dates and keys.

Every function returns a built-in ``Column`` expression, so the work stays in
the JVM inside whole-stage code generation; none of them is a Python UDF.
"""

from ledgerlark.functions.dates import feed_date, period_from_name, period_text_from_name
from ledgerlark.functions.keys import hash_key, md5_concat
from ledgerlark.functions.numbers import (
    bounded_amount,
    decimal_text,
    finite_or_null,
    grouped_integer,
    grouped_integer_text,
    integer_text_ok,
    is_null_or_zero_text,
    lenient_number,
    strict_double,
    strip_commas,
)
from ledgerlark.functions.text import (
    all_ascii_digits,
    build_url,
    clean_text,
    contains_markers,
    last_token,
)

__all__ = [
    "all_ascii_digits",
    "bounded_amount",
    "build_url",
    "clean_text",
    "contains_markers",
    "decimal_text",
    "feed_date",
    "finite_or_null",
    "grouped_integer",
    "grouped_integer_text",
    "integer_text_ok",
    "hash_key",
    "is_null_or_zero_text",
    "last_token",
    "lenient_number",
    "md5_concat",
    "period_from_name",
    "period_text_from_name",
    "strict_double",
    "strip_commas",
]
