"""Known regions that a region name without a code may stand for.

Names at most ``distance`` edits apart have a form in common that is reached from either by leaving out at most as many
characters. Names meet under such forms, so no name is compared with all others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tidied(name: str) -> Column:
    """A name in composed Unicode form, without outer blanks and with single inner ones.

    Spark SQL has no function for Unicode forms, so this one step runs in Python, over distinct names only.
    """

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")

    return F.trim(F.regexp_replace(composed(name), r"(?U)\s+", " "))


def _shortened(name: str, distance: int) -> Column:
    """``name`` and what is left of it without any one character, any two, up to ``distance``."""

    def without_one(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
                           lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))

    forms = found = F.array(name)
    for _ in range(distance):
        forms = F.array_distinct(F.flatten(F.transform(forms, without_one)))
        found = F.concat(found, forms)
    return F.array_distinct(found)


def region_suggestions(unmapped: DataFrame, aliases: DataFrame, codes: DataFrame, distance: int = 1) -> DataFrame:
    """``region, suggestion, code, distance, n_rows``: every known region within ``distance`` edits of an unmapped name.

    A region is known by its own name and by its aliases; the nearest of them counts. Case matters, Unicode form and
    extra blanks don't. A null name has no suggestion.
    """
    regions = codes.select(F.col("region_name").alias("suggestion"), "code")
    renamed = aliases.select(F.col("region_name").alias("suggestion"), F.col("alias").alias("known")).join(regions, "suggestion")
    known = (regions.withColumn("known", F.col("suggestion")).unionByName(renamed).where("known is not null")
             .withColumn("known", _tidied("known")))
    longest = known.agg(F.coalesce(F.max(F.length("known")), F.lit(0))).first()[0]
    names = (unmapped.where("region is not null").select("region", "n_rows", _tidied("region").alias("name"))
             .where(F.length("name") <= longest + distance))
    pairs = names.withColumn("form", F.explode(_shortened("name", distance))).join(
        known.withColumn("form", F.explode(_shortened("known", distance))), "form")
    return (pairs.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= distance)
            .groupBy("region", "suggestion", "code", "n_rows").agg(F.min("distance").alias("distance"))
            .select("region", "suggestion", "code", "distance", "n_rows"))
