"""Unpivot of region lines into value cells, and their coercion to numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_number


def unpivot_cells(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per value column a line actually has, keeping missing and non-numeric cells.

    A line's cells are paired with its export's column labels by position:
    cells beyond the header are ignored and cells missing from a short line
    give no row, while a null element does. The pairing is a single projection
    over the line's own arrays, so it runs in the same stage as the scan. Arrays are cut and
    zipped as wholes, which Spark compiles; a function of each element would be interpreted, at twice the time.
    """
    n = F.greatest(F.least(F.size("cells") - 1, F.size("years")), F.lit(0))
    cells = F.arrays_zip(
        F.slice(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), 1, n).alias("col_pos"),
        F.slice("years", 1, n).alias("year"),
        F.slice("labels", 1, n).alias("category"),
        F.slice("cells", 2, n).alias("cell"))
    return lines.select(*keep, F.inline(cells))


def coerce_values(cells: DataFrame) -> DataFrame:
    """Add ``value`` (the plain number written in ``cell``, else null) and ``is_number``."""
    return (cells.withColumn("value", parse_number(F.col("cell")))
            .withColumn("is_number", F.col("value").isNotNull()))


def unpack_years(rows: DataFrame) -> DataFrame:
    """One row per figure from rows that hold the ``categories`` and ``values`` of one line and year; rows stay where they are."""
    figures = F.arrays_zip(F.col("categories").alias("category"), F.col("values").alias("value"))
    return rows.select(*[c for c in rows.columns if c not in ("categories", "values")], F.inline(figures)).where(F.col("value").isNotNull())
