"""Word counting with the tokenization of a Java ``line.split(" ")`` over text lines.

Texts are cut into lines at ``\\n``, ``\\r\\n`` or ``\\r``. An empty line gives
one empty token, a non-empty line made only of spaces gives none, and any other
line loses its trailing spaces and is split at every single space, so double
and leading spaces give empty tokens. Case, punctuation and tabs are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def line_tokens(line: Column) -> Column:
    """Tokens of one line as an array, following the rules above."""
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def text_tokens(text: Column) -> Column:
    """Tokens of a whole multi-line text."""
    return F.flatten(F.transform(F.split(text, LINE_BREAK, -1), line_tokens))


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """``word, count`` over every token of every text. The explode and the
    partial count run in one stage, so frequent words are combined inside each
    task before the shuffle."""
    return (
        texts.where(F.col(column).isNotNull())
        .select(F.explode(text_tokens(F.col(column))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
