"""Slices of the panel: selectors, extents, scaled values, ranked tables, grids and map rows.

A slice is one export, year and category, that is one column of an export: at most
one row per region line. Slices are many and each fits a task, so rows are ranked by a
window over their slice. A grid holds a category's columns of all years; its rows are numbered
year by year, and each year begins where the one before ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.scale import bar_length, intensity
from panelspark.functions.text import side_title, slice_title
from panelspark.operators.sizing import broadcast_if_few
from panelspark.session import ensure_checkpoint_dir

SLICE = ["export_id", "year", "category"]
SHAPE = ["feature_id", "code", "geometry_type", "coordinates"]


def slice_filter(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given values (a slice or a category of an export)."""
    for column, value in equals.items():
        df = df.filter(F.col(column) == F.lit(value))
    return df


def distinct_years(panel: DataFrame) -> DataFrame:
    """Years with data per export, in reverse order of first appearance (the year selector).

    ``export_id, year, first_col, position``; an export lists a few dozen years
    at most, so the window per export is small.
    """
    years = panel.groupBy("export_id", "year").agg(F.min("col_pos").alias("first_col"))
    w = Window.partitionBy("export_id").orderBy(F.col("first_col").desc())
    return years.withColumn("position", F.row_number().over(w).cast("int"))


def distinct_categories(panel: DataFrame) -> DataFrame:
    """Categories with data per export, in order of first appearance (the category selector)."""
    cats = panel.groupBy("export_id", "category").agg(F.min("col_pos").alias("first_col"))
    w = Window.partitionBy("export_id").orderBy(F.col("first_col").asc())
    return cats.withColumn("position", F.row_number().over(w).cast("int"))


def opening_slices(figures: DataFrame) -> DataFrame:
    """``export_id, year, category``: the first year and the first category that an export's selectors list."""
    year = distinct_years(figures).filter("position = 1").select("export_id", "year")
    cat = distinct_categories(figures).filter("position = 1").select("export_id", "category")
    return year.join(cat, "export_id")


def default_selection(panel: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """The year and category each export's dashboard opens with, chosen independently.

    ``export_id, year, category, slice_rows``; the slice can be empty. ``figures`` are the panel's figures, possibly repeated.
    Only the rows of the chosen slices, one per export, are counted.
    """
    chosen = opening_slices(panel if figures is None else figures)
    sizes = panel.join(F.broadcast(chosen), SLICE, "left_semi").groupBy(*SLICE).agg(F.count(F.lit(1)).alias("slice_rows"))
    return (chosen.join(sizes, SLICE, "left")
            .select(*SLICE, F.coalesce("slice_rows", F.lit(0)).cast("long").alias("slice_rows")))


def slice_extents(values: DataFrame) -> DataFrame:
    """Per slice: cells listed, cells with a number, and the smallest and largest value."""
    return values.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def slice_scales(figures: DataFrame) -> DataFrame:
    """The smallest and largest value of every slice, ``_lo`` and ``_hi``, computed once; marked for broadcast unless very many."""
    ensure_checkpoint_dir(figures.sparkSession)
    return broadcast_if_few(figures.groupBy(*SLICE).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).checkpoint())


def scaled_panel(panel: DataFrame, figures: DataFrame) -> DataFrame:
    """Every panel row with its bar against the slice maximum and its colour intensity.

    ``figures`` are the panel's figures, possibly repeated.
    """
    return (panel.join(slice_scales(figures), SLICE)
            .select("export_id", "line_no", "col_pos", "value",
                    bar_length(F.col("value"), F.col("_hi")).alias("bar"),
                    intensity(F.col("value"), F.col("_lo"), F.col("_hi")).alias("intensity")))


def slice_positions(panel: DataFrame) -> DataFrame:
    """0-based position of each row within its slice in file order (the prior-year alignment)."""
    listed = Window.partitionBy(*SLICE).orderBy("line_no")
    return panel.select("export_id", "line_no", "col_pos", "year", "category", (F.row_number().over(listed) - 1).alias("pos"))


def ranked_slices(panel: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The ranked table of every slice: largest value first, with bars against the slice maximum.

    Ties go to the region name (nulls last), then the line number. ``dealt_by`` names columns that all rows of a slice agree in and
    that the panel has been shuffled by, so that it needn't be again; they are kept.
    """
    keys = list(dict.fromkeys([*SLICE, *dealt_by]))
    ranks = Window.partitionBy(*keys).orderBy(F.col("value").desc(), F.col("region").asc_nulls_last(), F.col("line_no").asc())
    return panel.select(*keys, "line_no", "region", "code", "value",
                        bar_length(F.col("value"), F.first("value").over(ranks)).alias("bar"),
                        F.row_number().over(ranks).alias("position"))


def heatmap_grids(panel: DataFrame) -> DataFrame:
    """Year by region grid of every export and category: largest value per cell, scaled colour.

    Cells without rows stay absent; a null region is a region of its own.
    """
    cells = panel.groupBy("export_id", "category", "year", "region").agg(F.max("value").alias("value"))
    # a null category is a category of its own, also for the join
    cells = cells.withColumn("_none", F.col("category").isNull()).fillna("", ["category"])
    keys = ["export_id", "_none", "category", "year"]
    grid = Window.partitionBy(*keys[:3])
    years = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).select(
        *keys, (F.sum("n").over(grid.orderBy("year")) - F.col("n")).alias("_before"),
        F.min("lo").over(grid).alias("_lo"), F.max("hi").over(grid).alias("_hi"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("region").asc_nulls_last()))
    return cells.withColumn("_rank", rank).join(years, keys).select(
        "export_id", F.when(~F.col("_none"), F.col("category")).alias("category"), "year", "region", "value",
        intensity(F.col("value"), F.col("_lo"), F.col("_hi")).alias("intensity"),
        (F.col("_before") + F.col("_rank")).cast("int").alias("position"))


def map_layers(panel: DataFrame, layer: DataFrame) -> DataFrame:
    """Slice rows matched to boundary features by code, coloured over the whole slice.

    The slice extent includes rows without a code or shape; only matched pairs
    are returned. ``layer`` holds the features of one boundary set.
    """
    stats = panel.groupBy(*SLICE).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return coloured(panel.join(layer.select(*SHAPE), "code"), stats)


def coloured(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """Map rows, that is panel rows with their boundary feature, coloured between the limits that ``scales`` has for their slice."""
    return rows.join(scales, SLICE).select(*SLICE, "line_no", "feature_id", "region", "code", "value",
                       intensity(F.col("value"), F.col("_lo"), F.col("_hi")).alias("intensity"),
                       "geometry_type", "coordinates")


def slice_titles(panel: DataFrame) -> DataFrame:
    """The heading texts of every slice present in the panel."""
    return (panel.select(*SLICE).distinct()
            .select(*SLICE, slice_title(F.col("year"), F.col("category")).alias("title"),
                    side_title(F.col("category")).alias("side_title")))
