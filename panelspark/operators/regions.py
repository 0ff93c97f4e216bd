"""Region names: renamed regions to canonical names, canonical names to codes.

Names are compared exactly, with no trimming, case or Unicode folding, so a
name in decomposed form or with a trailing blank stays unmapped and shows up in
the audit of unmapped regions rather than being silently merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.sizing import broadcast_if_few


def lookup_regions(lines: DataFrame, aliases: DataFrame, codes: DataFrame,
                   raw: str = "first_cell") -> DataFrame:
    """Add ``region``, ``code`` and ``renamed`` to lines keyed by their raw region text.

    One pass through the aliases (no chains), then a many-to-one lookup of the
    code. Both dictionaries are unique on their key, so the joins never add
    rows. Null names find nothing and keep null region and code.
    """
    return attach_codes(rename_regions(lines, aliases, raw), codes)


def rename_regions(lines: DataFrame, aliases: DataFrame, raw: str = "first_cell") -> DataFrame:
    """Add ``region`` and ``renamed``. Lines stay where they are unless there are very many aliases."""
    alias_map = aliases.select(F.col("alias").alias("_alias"), F.col("region_name").alias("_canonical"))
    return (lines.join(broadcast_if_few(alias_map), F.col(raw) == F.col("_alias"), "left")
            .withColumn("renamed", F.col("_alias").isNotNull())
            .withColumn("region", F.coalesce(F.col("_canonical"), F.col(raw)))
            .drop("_alias", "_canonical"))


def attach_codes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the ``code`` of each line's ``region``. Lines that are dealt by region stay where they are."""
    code_map = codes.select(F.col("region_name").alias("_region"), F.col("code"))
    return lines.join(code_map, F.col("region") == F.col("_region"), "left").drop("_region")


def codes_in_force(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """``figures`` with ``code``, the one in force on the last day of their year, and ``latest_code``, the one they came with.

    ``periods`` are a register's rows: ``valid_from`` is the first day, ``valid_to`` the first day after; null leaves that side open.
    Where periods overlap, the one that began last counts. A region's few periods travel as one array, so that the join keeps
    one row per figure. A year that no period covers has no code.
    """
    register = periods.where(F.col("region_name").isNotNull()).groupBy(F.col("region_name").alias("region")).agg(
        F.collect_list(F.struct("valid_from", "period_id", "code", "valid_to")).alias("periods"))
    day = F.make_date("year", F.lit(12), F.lit(31))
    holding = F.filter("periods", lambda p: (p.valid_from.isNull() | (p.valid_from <= day)) & (p.valid_to.isNull() | (p.valid_to > day)))
    return (figures.withColumnRenamed("code", "latest_code").join(register, "region", "left")
            .withColumn("code", F.array_max(holding).code).drop("periods"))
