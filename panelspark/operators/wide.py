"""The merged panel turned back into wide tables, one per statistic, in the form that the portal exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import with_decimal_text
from panelspark.operators.ordering import number_within_groups
from panelspark.operators.sizing import broadcast_if_small


def wide_lines(merged: DataFrame, stat_tables: DataFrame) -> DataFrame:
    """``stat_id, line_no, cells``: a line of years, one of categories, then one per region in the order of its name.

    Each year with figures has one column per category. Cells without a figure are null. A region's figures, as many as its line has
    columns, are gathered by one shuffle; lines are numbered without putting a statistic into one task.
    """
    years = merged.groupBy("stat_id").agg(F.array_sort(F.collect_set("year")).alias("years"))
    columns = F.flatten(F.transform("years", lambda y: F.transform("categories", lambda c: F.struct(y.alias("year"), c.alias("category")))))
    layout = years.join(stat_tables, "stat_id").select("stat_id", "key_header", columns.alias("columns"))

    def header(line_no: int, cell) -> F.Column:
        return F.struct(F.lit(line_no).alias("line_no"), F.concat(F.array("key_header"), F.transform("columns", cell)).alias("cells"))

    headers = layout.select("stat_id", F.inline(F.array(
        header(0, lambda c: F.lpad(c["year"].cast("string"), 4, "0")), header(1, lambda c: c["category"]))))
    figures = with_decimal_text(merged, "value", "text").select(
        "stat_id", "region", F.struct("year", "category").alias("column"), F.regexp_replace("text", r"\.0$", "").alias("text"))
    regions = (figures.groupBy("stat_id", "region").agg(F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("figures"))
               .join(broadcast_if_small(layout, "columns"), "stat_id")
               .select("stat_id", "region", F.concat(F.array("region"), F.transform("columns", lambda c: F.try_element_at("figures", c))).alias("cells")))
    numbered = number_within_groups(regions, ["stat_id"], [F.col("region").asc()], "line_no", base=2)
    return headers.unionByName(numbered.select("stat_id", "line_no", "cells"))
