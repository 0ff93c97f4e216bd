"""Data lines of accepted exports: deduplication, region lines and total lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(export_id, line_no)`` once; a repeated line is a copy of the first.

    Because repeats are exact copies, whole-row ``distinct`` gives the same
    result as deduplicating on the key, and it runs as a hash aggregation
    (deduplicating on the key alone would keep the cell array in an
    aggregation buffer and fall back to sorting). The shuffle is keyed by the
    line itself, so a file with a large share of all lines still spreads over
    every reducer, and the map side drops the copies it sees before shuffling.
    """
    return lines.select("export_id", "line_no", "cells").distinct()


def body_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Lines below the header rows of accepted exports, with what ``accepted`` tells of their export."""
    return listed_lines(distinct_lines(lines), accepted)


def listed_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """As ``body_lines``, but with every copy of a line."""
    return (lines.select("export_id", "line_no", "cells").filter(F.col("line_no") >= 1)
            .join(accepted, "export_id")
            .filter(F.col("line_no") >= F.col("header_rows"))
            .withColumn("first_cell", F.get(F.col("cells"), 0)))


def _is_total(first_cell, total_label):
    return F.coalesce(first_cell == total_label, F.lit(False))


def region_lines(body: DataFrame) -> DataFrame:
    """Body lines whose first cell is not the total label (a null first cell is kept)."""
    return body.filter(~_is_total(F.col("first_cell"), F.col("total_label")))


def total_lines(body: DataFrame) -> DataFrame:
    """Body lines whose first cell is exactly the statistic's total label."""
    return body.filter(_is_total(F.col("first_cell"), F.col("total_label")))
