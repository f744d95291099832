"""Parsers for the raw catalog, rating and tag files.

Input is a table of text lines (``src``, ``line_no``, ``value``), one row per
line of a delimited file. Each parser splits on every separator, keeping empty
fields, trims every field of characters up to U+0020, and validates ids,
timestamps and scores. Valid lines become typed rows; invalid lines are kept
with a reason so they can be written to a quarantine table instead of failing
the job.

Reasons, first applicable wins:

* ``too_few_fields``: fewer fields than the record needs (a blank line is one field);
* ``bad_integer``: an id or timestamp is not an optionally signed decimal
  integer fitting 64 bits;
* ``bad_score``: (ratings) the score is not a decimal number or NaN.

Fields beyond the record's width are ignored. Everything is column
expressions, so a parse is a single narrow stage with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    int64_or_null,
    is_decimal_number,
    is_nan_literal,
    split_keep_empty,
    trim_controls,
)
from marquee.schemas import MOVIE_TEXT_FIELDS

LINE_COLUMNS = ["src", "line_no", "value"]
REJECT_COLUMNS = ["src", "line_no", "value", "reason"]


@dataclass(frozen=True)
class LineFormat:
    """How one kind of line maps to a record.

    ``fields`` lists the output columns in field order with their kind:
    ``int`` (64-bit integer), ``score`` (double, decimal or NaN) or ``text``.
    """

    separator: str
    fields: list[tuple[str, str]] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.fields)


MOVIE_FORMAT = LineFormat("^", [("mid", "int")] + [(name, "text") for name in MOVIE_TEXT_FIELDS])
RATING_FORMAT = LineFormat(",", [("uid", "int"), ("mid", "int"), ("score", "score"), ("timestamp", "int")])
TAG_FORMAT = LineFormat(",", [("uid", "int"), ("mid", "int"), ("tag", "text"), ("timestamp", "int")])


def _score_or_null(text: Column) -> Column:
    return F.when(is_decimal_number(text) | is_nan_literal(text), text.try_cast("double"))


def parse_lines(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Parse every line; returns the line columns, ``reason`` (NULL when the
    line is valid) and one typed column per record field."""
    parts = lines.select(
        *LINE_COLUMNS, split_keep_empty(F.col("value"), fmt.separator).alias("_parts")
    )
    # The fields are produced by a one-row `inline`: the optimizer cannot push
    # the validity filter below a generator, so each line is split and trimmed
    # once instead of once per reference in the filter and the projection.
    fields = F.struct(
        F.size("_parts").alias("_n"),
        *[trim_controls(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(fmt.width)],
    )
    trimmed = parts.select(*LINE_COLUMNS, F.inline(F.array(fields)))
    typed = []
    integer_checks = []
    score_checks = []
    for i, (name, kind) in enumerate(fmt.fields):
        raw = F.col(f"_f{i}")
        if kind == "int":
            typed.append(int64_or_null(raw).alias(name))
            integer_checks.append(F.col(name).isNull())
        elif kind == "score":
            typed.append(_score_or_null(raw).alias(name))
            score_checks.append(F.col(name).isNull())
        else:
            typed.append(raw.alias(name))
    converted = trimmed.select(*LINE_COLUMNS, "_n", *typed)

    def any_of(checks: list[Column]) -> Column:
        out = F.lit(False)
        for check in checks:
            out = out | check
        return out

    reason = (
        F.when(F.col("_n") < fmt.width, F.lit("too_few_fields"))
        .when(any_of(integer_checks), F.lit("bad_integer"))
        .when(any_of(score_checks), F.lit("bad_score"))
    )
    names = [name for name, _ in fmt.fields]
    return converted.select(*LINE_COLUMNS, reason.alias("reason"), *names)


def valid_rows(parsed: DataFrame, fmt: LineFormat, keep_position: bool = False) -> DataFrame:
    """The typed rows of valid lines; with ``keep_position`` also src and line_no."""
    names = [name for name, _ in fmt.fields]
    extra = ["src", "line_no"] if keep_position else []
    return parsed.where(F.col("reason").isNull()).select(*extra, *names)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Invalid lines exactly as stored, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def load_movies(movie_lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed movies ``mid bigint`` plus nine text fields, one per valid line."""
    return valid_rows(parse_lines(movie_lines, MOVIE_FORMAT), MOVIE_FORMAT, keep_position)


def load_ratings(rating_lines: DataFrame, keep_position: bool = False, separator: str = ",") -> DataFrame:
    """Typed ratings ``uid, mid, score, timestamp``, one per valid line."""
    fmt = RATING_FORMAT if separator == "," else LineFormat(separator, RATING_FORMAT.fields)
    return valid_rows(parse_lines(rating_lines, fmt), fmt, keep_position)


def load_tags(tag_lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed tag applications ``uid, mid, tag, timestamp``, one per valid line."""
    return valid_rows(parse_lines(tag_lines, TAG_FORMAT), TAG_FORMAT, keep_position)


def rejected_lines(movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Quarantine report over the three line tables: source, src, line_no,
    value and reason for every line the loaders reject."""
    parts = [
        rejected_rows(parse_lines(lines, fmt)).select(F.lit(source).alias("source"), *REJECT_COLUMNS)
        for source, lines, fmt in (
            ("movies", movie_lines, MOVIE_FORMAT),
            ("ratings", rating_lines, RATING_FORMAT),
            ("tags", tag_lines, TAG_FORMAT),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
