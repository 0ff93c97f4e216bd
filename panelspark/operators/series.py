"""Yearly series of one region's figures: their gaps, their trend and figures out of line with the rest.

A series is all figures of one statistic, region and category. Its length is the number of calendar years covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["stat_id", "region", "category"]


def series_gaps(values: DataFrame) -> DataFrame:
    """The years missing inside a series: ``stat_id, region, category, year, n_listed``.

    ``values`` are unpivoted cells, with or without a number. ``n_listed`` counts the exports that list the figure without one:
    none means that no download covers it, more that a number is missing at the source.
    All three groupings do without a shuffle if the cells come gathered by statistic and region.
    """
    cells = values.where(F.col("region").isNotNull()).select(*SERIES, "year", "export_id", "is_number")
    exports = cells.groupBy(*SERIES, "year", "export_id").agg(F.max("is_number").alias("has_figure"))
    years = exports.groupBy(*SERIES, "year").agg(F.max("has_figure").alias("has_figure"), F.count(F.lit(1)).alias("n_exports"))
    found = years.groupBy(*SERIES).agg(
        F.min(F.when(F.col("has_figure"), F.col("year"))).alias("first"), F.max(F.when(F.col("has_figure"), F.col("year"))).alias("last"),
        F.collect_list(F.when(F.col("has_figure"), F.col("year"))).alias("filled"),
        F.map_from_entries(F.collect_list(F.when(~F.col("has_figure"), F.struct("year", "n_exports")))).alias("listed"))
    missing = F.array_except(F.sequence("first", "last"), "filled")
    return (found.where(F.col("first") < F.col("last")).select(*SERIES, "listed", F.explode(missing).alias("year"))
            .select(*SERIES, "year", F.coalesce(F.try_element_at("listed", F.col("year")), F.lit(0)).cast("long").alias("n_listed")))


def series_trends(merged: DataFrame) -> DataFrame:
    """Each series' least-squares slope per year, with the years it rests on; null for a single year.

    The slope comes from centred moments, which merge between partitions without the loss that
    sums of squared years would bring. A region has one code, which is therefore a key and not an aggregate.
    """
    return (merged.groupBy(*SERIES, "code")
            .agg(F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.regr_slope("value", F.col("year").cast("double")).alias("slope")))


def _median(values: Column) -> Column:
    """The middle of an array that isn't empty; of an even number of values, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.element_at(ordered, ((n + 1) / 2).cast("int")) + F.element_at(ordered, (n / 2).cast("int") + 1)) / 2


def packed_series(packed: DataFrame) -> DataFrame:
    """``stat_id, region, category, figures`` from the packed merged panel, whose rows hold all series of a region: no row moves."""
    regions = packed.select("stat_id", "region", "figures", F.explode(F.array_distinct("figures.category")).alias("category"))
    return regions.select(*SERIES, F.transform(F.filter("figures", lambda f: f.category.eqNullSafe(F.col("category"))),
                                               lambda f: F.struct(f.year.alias("year"), f.value.alias("value"), f.export_id.alias("export_id"))).alias("figures"))


def series_outliers(merged: DataFrame, limit: float = 3.5, least_figures: int = 5, gathered: DataFrame | None = None) -> DataFrame:
    """Figures whose distance from their series' median is far beyond the usual one.

    ``score`` is 0.6745 times the distance over the median distance, which for normally distributed figures counts standard
    deviations; one wrong figure can't hide itself by shifting a mean. Where most figures are equal, the usual distance is 0:
    then every other figure is reported, without a score. ``sets_scale`` marks the largest figure of a statistic's year and
    category, which the bars of that slice are scaled to. ``gathered`` are the same figures by series, where they are at hand.
    """
    if gathered is None:
        gathered = merged.groupBy(*SERIES).agg(F.collect_list(F.struct("year", "value", "export_id")).alias("figures"))
    found = (gathered.where(F.size("figures") >= least_figures)
             .withColumn("median", _median(F.col("figures.value")))
             .withColumn("mad", _median(F.transform("figures", lambda f: F.abs(f.value - F.col("median")))))
             .select(*SERIES, "median", "mad", F.inline("figures")))
    distance = F.abs(F.col("value") - F.col("median"))
    scored = found.withColumn("score", F.when(F.col("mad") > 0, 0.6745 * distance / F.col("mad")))
    outliers = scored.where((F.col("score") > limit) | ((F.col("mad") == 0) & (distance > 0)))
    largest = merged.groupBy("stat_id", "year", "category").agg(F.max("value").alias("largest"))
    return outliers.join(largest, ["stat_id", "year", "category"]).select(
        *SERIES, "year", "value", "export_id", "median", "mad", "score", (F.col("value") == F.col("largest")).alias("sets_scale"))
