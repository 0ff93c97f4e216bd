"""Audits of an ingest: unmapped names, non-numeric cells, listed-twice regions, file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def unmapped_regions(panel: DataFrame) -> DataFrame:
    """Region names of panel rows without a code; a null name is a row of its own."""
    return (panel.filter(F.col("code").isNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("export_id").alias("n_exports")))


def non_numeric_cells(values: DataFrame) -> DataFrame:
    """Value cells that are not plain numbers, counted by their exact text."""
    return (values.filter(F.col("value").isNull()).groupBy("cell")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.count_distinct("export_id").alias("n_exports")))


def alias_collisions(values: DataFrame) -> DataFrame:
    """Regions listed on two or more lines of one export for the same year and category."""
    rows = values.filter(F.col("value").isNotNull() & F.col("region").isNotNull())
    grouped = rows.groupBy("export_id", "region", "year", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sort_array(F.collect_set("raw_region")).alias("raw_names"))
    return grouped.filter(F.col("n_rows") >= 2)


def export_profile(lines: DataFrame, parsed: DataFrame, body: DataFrame, values: DataFrame,
                   totals: DataFrame) -> DataFrame:
    """One row per exported file: lines, repeats, header verdict and what it yields.

    Every count is a partial aggregation keyed by export (or by export and
    line), joined on one row per export.
    """
    per_line = lines.groupBy("export_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    line_counts = per_line.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("copies").alias("n_rows"))
    is_total = F.coalesce(F.col("first_cell") == F.col("total_label"), F.lit(False))
    body_counts = body.filter(~is_total).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_region_lines"))
    total_counts = totals.groupBy("export_id").agg(F.count_distinct("line_no").alias("n_total_lines"))
    panel_counts = values.filter(F.col("value").isNotNull()).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_panel_rows"),
        F.count(F.when(F.col("code").isNull(), F.lit(1))).alias("n_unmapped_rows"))

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return (parsed.select("export_id", "stat_id", "accepted")
            .join(line_counts, "export_id", "left")
            .join(body_counts, "export_id", "left")
            .join(total_counts, "export_id", "left")
            .join(panel_counts, "export_id", "left")
            .select("export_id", "stat_id", zero("n_lines"),
                    (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_lines", F.lit(0))).cast("long")
                    .alias("n_repeated"),
                    "accepted", zero("n_region_lines"), zero("n_total_lines"),
                    zero("n_panel_rows"), zero("n_unmapped_rows")))
