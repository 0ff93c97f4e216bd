"""Number parsing and display text against plain-Python versions."""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_number
from panelspark.operators.headers import YEAR_PATTERN

# Cell texts as exports write them, placeholders and oddities included (made up).
CELLS = ["1e3", "+5", ".5", "0", " 12 ", "5.", "-3.25", "1,234", "-", "", "X", "NaN", "12p",
         "1d", "1_000", "inf", "١٢", None, "\t7\n", "1e", "--1", "0x10", "1.2.3"]


def python_number(cell):
    if cell is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", cell, re.ASCII):
        return None
    return float(cell.strip())


@pytest.mark.parametrize("ending", ["\u0085", "\u2028", "\u2029", "\u00a0"])
def test_line_ends_beyond_ascii_make_no_number(spark, ending):
    cells = spark.createDataFrame([("12" + ending,), ("12\n",)], "cell string")
    assert [r[0] for r in cells.select(parse_number(F.col("cell"))).collect()] == [None, 12.0]


def test_a_year_header_ends_with_its_digits(spark):
    texts = spark.createDataFrame([("2020",), ("2020\n",), ("2020\u2028",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(YEAR_PATTERN)).collect()] == [True, False, False]


def test_parse_number_matches_python(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    got = {r.cell: r.value for r in df.select("cell", parse_number(F.col("cell")).alias("value")).collect()}
    for cell in CELLS:
        assert got[cell] == python_number(cell), cell


def python_text(value: float, grouped: bool) -> str:
    """Shortest round-trip digits in positional notation, '.0' when whole."""
    text = format(Decimal(repr(value)), ",f" if grouped else "f")
    if "." not in text:
        text += ".0"
    return text


FIXED = [1234567.0, 1234.5, 0.5, 0.0, -0.0, -1234.5, 1e22, 1e-7, 2.82879384806159e17,
         0.30000000000000004, 123456789012.0, 5e-324, 1.7976931348623157e308, 27.0, 120.0, 1e16, 9.5]
