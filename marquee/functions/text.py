"""Text expressions: field splitting, trimming and number recognition.

Every helper returns a Column built from built-in functions, so the work stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: U+0000 to U+0020 (space, tab,
# CR, LF and the other control characters), the set Java's String.trim strips.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_NAN_PATTERN = r"^(?i)nan$"


def trim_controls(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends (Spark's ``trim`` strips only spaces)."""
    return F.btrim(col, F.lit(CONTROL_CHARS))


def split_keep_empty(col: Column, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields,
    trailing ones included."""
    return F.split(col, re.escape(separator), -1)


def int64_or_null(text: Column) -> Column:
    """The value of an optionally signed decimal integer that fits 64 bits, else NULL.

    ``text`` should already be trimmed; spaces, points and exponents are not
    accepted, and out-of-range values give NULL rather than wrapping.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal_number(text: Column) -> Column:
    """True for an optional sign, digits and at most one decimal point."""
    return text.rlike(_DECIMAL_PATTERN)


def is_nan_literal(text: Column) -> Column:
    """True for ``NaN`` in any letter case."""
    return text.rlike(_NAN_PATTERN)


def split_tokens(col: Column, separator: str = "|", drop: tuple[str, ...] = ()) -> Column:
    """Split a list field into distinct trimmed tokens, dropping empty tokens
    and any token listed in ``drop``; the first occurrence order is kept."""
    tokens = F.transform(split_keep_empty(col, separator), trim_controls)
    excluded = ("",) + tuple(drop)
    kept = F.filter(tokens, lambda t: ~t.isin(*excluded))
    return F.array_distinct(kept)
