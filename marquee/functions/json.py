"""Typed reads of JSON document fields through Spark's VARIANT type.

``parse_json`` keeps the kind of every value (integer, decimal, double,
string, null), which a plain JSON schema loses: the number 12.0 and the string
"12.0" would both read as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import int64_or_null, trim_controls

_INTEGRAL_DECIMAL = r"^[+-]?[0-9]+(\.0*)?$"


def field(doc_variant: Column, name: str) -> Column:
    """The variant value of a top-level field (SQL NULL when missing)."""
    return F.variant_get(doc_variant, f"$.{name}", "variant")


def field_kind(value: Column) -> Column:
    """Kind of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(value)


def field_text(value: Column) -> Column:
    """A scalar as text: a string's content, a number's decimal digits."""
    return F.try_variant_get(value, "$", "string")


def integer_value(value: Column, bits: int = 64) -> Column:
    """The integer held by a JSON value, else NULL.

    Accepted: a JSON integer, an integral number (12.0, 1e1), or a string of
    decimal digits with optional sign and surrounding blanks. The value must
    fit ``bits`` (32 or 64) bits; out-of-range values give NULL, never a
    wrapped or clipped number.
    """
    kind = field_kind(value)
    text = field_text(value)
    integral_text = F.regexp_replace(text, r"\.0*$", "")
    as_double = F.try_variant_get(value, "$", "double")
    from_double = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(2.0**63)),
        as_double.try_cast("decimal(20,0)").try_cast("bigint"),
    )
    parsed = (
        F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), text.try_cast("bigint"))
        .when(kind.startswith("DECIMAL") & text.rlike(_INTEGRAL_DECIMAL), int64_or_null(integral_text))
        .when(kind.isin("DOUBLE", "FLOAT"), from_double)
        .when(kind == "STRING", int64_or_null(trim_controls(text)))
    )
    if bits == 64:
        return parsed
    if bits == 32:
        return F.when(parsed.between(-(2**31), 2**31 - 1), parsed.cast("int"))
    raise ValueError("bits must be 32 or 64")
