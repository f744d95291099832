"""Randomized lines, parsed by Spark and by a plain-Python statement of the
parsing rules, must agree line by line. All lines are made up for the test,
most of them malformed on purpose."""

from __future__ import annotations

import math
import random
import re

import pytest

from marquee.sources import lines as lp

INT_RE = re.compile(r"[+-]?[0-9]+")
SCORE_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
PIECES = ["1", "7", "42", "007", "-3", "+8", " ", "\t", "\r", "\x00", "\x7f", ".", "5.", ".5", "4.5", "NaN", "nan",
          "-NaN", "1e3", "x", "é", "٣", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
          ",", ",", ",", "^", "^", "|", '"', "", "  12  "]


def py_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and text[start] <= "\x20":
        start += 1
    while end > start and text[end - 1] <= "\x20":
        end -= 1
    return text[start:end]


def py_int(text: str):
    if INT_RE.fullmatch(text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def py_score(text: str):
    if SCORE_RE.fullmatch(text):
        return float(text)
    if text.lower() == "nan":
        return math.nan
    return None


def py_parse(value: str, fmt: lp.LineFormat):
    fields = value.split(fmt.separator)
    if len(fields) < fmt.width:
        return ("too_few_fields",)
    trimmed = [py_trim(f) for f in fields[: fmt.width]]
    out = []
    bad_int = bad_score = False
    for (_, kind), text in zip(fmt.fields, trimmed):
        if kind == "int":
            v = py_int(text)
            bad_int |= v is None
        elif kind == "score":
            v = py_score(text)
            bad_score |= v is None
        else:
            v = text
        out.append(v)
    if bad_int:
        return ("bad_integer",)
    if bad_score:
        return ("bad_score",)
    return (None, *out)


INT_LIKE = ["1", "42", "007", "-3", "+8", " 12 ", "\t5\r", "9223372036854775807", "9223372036854775808",
            "1.0", "x1", "", "٣", "5\x7f"]
SCORE_LIKE = ["4.5", "5.", ".5", "+3", "NaN", "nan", " nAn ", "-NaN", "1e3", "3.5.5", "", "2"]


def random_lines(seed: int, fmt: lp.LineFormat, n: int) -> list[str]:
    """Half free-form lines, half lines built field by field from values
    close to valid, so every outcome occurs."""
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        if rng.random() < 0.5:
            parts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 3)))
                     for _ in range(rng.randint(0, fmt.width + 2))]
        else:
            parts = []
            for _, kind in fmt.fields:
                if kind == "int":
                    parts.append(rng.choice(INT_LIKE))
                elif kind == "score":
                    parts.append(rng.choice(SCORE_LIKE))
                else:
                    parts.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 2)))
                                 .replace(fmt.separator, ""))
            parts += ["extra"] * rng.randint(0, 1)
        lines.append(fmt.separator.join(parts))
    return lines


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("fmt,seed", [(lp.RATING_FORMAT, 1), (lp.TAG_FORMAT, 2), (lp.MOVIE_FORMAT, 3)])
def test_spark_parser_agrees_with_python_rules(spark, fmt, seed):
    values = random_lines(seed, fmt, 3000)
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "src string, line_no bigint, value string")
    names = [name for name, _ in fmt.fields]
    parsed = {r.line_no: r for r in lp.parse_lines(df, fmt).collect()}
    reasons = set()
    for i, value in enumerate(values):
        expected = py_parse(value, fmt)
        row = parsed[i]
        reasons.add(expected[0])
        if expected[0] is None:
            assert row.reason is None, (value, row)
            assert norm(tuple(row[n] for n in names)) == norm(expected[1:]), (value, row)
        else:
            assert row.reason == expected[0], (value, row, expected)
    assert None in reasons and "too_few_fields" in reasons and "bad_integer" in reasons


def py_tokens(text: str) -> list[str]:
    out = []
    for line in re.split(r"\r\n|\r|\n", text):
        if line == "":
            out.append("")
        elif line.strip(" ") == "":
            continue
        else:
            out.extend(line.rstrip(" ").split(" "))
    return out


def test_word_count_agrees_with_python_rules(spark):
    from collections import Counter

    from marquee.operators.text import word_count

    rng = random.Random(11)
    pieces = ["a", "b", "The", "the", ",", " ", " ", "  ", "\t", "\n", "\r\n", "\r", "é", "-", "x1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    expected = Counter(token for t in texts for token in py_tokens(t))
    assert got == dict(expected)
