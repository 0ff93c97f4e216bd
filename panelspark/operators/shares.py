"""Donut segments: a percentage and its remainder to 100, with the display label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import with_percent_label


def share_and_remainder(rows: DataFrame, category: str) -> DataFrame:
    """Two rows per share of ``category``: topic '' with ``100 - value``, topic ``category`` with ``value``.

    No clamping: a share of 120 leaves a remainder of -20.
    """
    shares = rows.filter(F.col("category") == F.lit(category))
    labelled = with_percent_label(shares, "value", "label")
    segments = F.array(
        F.struct(F.lit("").alias("topic"), (F.lit(100.0) - F.col("value")).alias("pct")),
        F.struct(F.lit(category).alias("topic"), F.col("value").alias("pct")))
    return labelled.select("export_id", "line_no", "col_pos", F.inline(segments), "label")
