"""Column expressions shared across the jobs; all are built-in Spark functions."""

from marquee.functions.text import (
    CONTROL_CHARS,
    int64_or_null,
    is_decimal_number,
    is_nan_literal,
    split_keep_empty,
    split_tokens,
    trim_controls,
)

__all__ = [
    "CONTROL_CHARS",
    "int64_or_null",
    "is_decimal_number",
    "is_nan_literal",
    "split_keep_empty",
    "split_tokens",
    "trim_controls",
]
