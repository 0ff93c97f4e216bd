"""Labelling the columns of exports with a broken header from their sub-header.

Some downloads have notes in their year cells (``2019 p)``) or repeat a year more often than
the statistic has categories. Where a second header line names each column's category, the years and
categories can still be told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.headers import header_lines, value_headers

# Exactly four ASCII digits, then the end or anything but a digit.
LEADING_YEAR = r"^[0-9]{4}([^0-9]|\z)"


def recover_headers(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """The rejected exports of ``parsed``, of which those with a usable sub-header are now accepted.

    An export is accepted if it has two header rows or more and every value column begins with a year. A cell
    without a year, such as a second label column, means lines finer than regions, and the export stays
    rejected. Columns that the sub-header gives no known category have a null label. So have repeats of a year and
    category to the right of the first.
    """
    headers = header_lines(lines).join(header_lines(lines, 1).withColumnRenamed("header", "names"), "export_id")
    years = F.transform(value_headers(F.col("header")), lambda x: F.when(x.rlike(LEADING_YEAR), F.substring(x, 1, 4).cast("int")))
    staged = (parsed.where("not accepted").drop("accepted", "labels", "years").join(headers, "export_id", "left")
              .withColumn("years", F.when(F.col("header_rows") >= 2, years)))
    named = F.transform("years", lambda year, i: F.struct(year.alias("year"), F.get("names", i + 1).alias("name")))
    staged = staged.withColumn("named", named)
    first = F.transform("named", lambda c, i: F.when(
        F.array_contains("categories", c["name"]) & (F.array_position("named", c) == i + 1), c["name"]))
    usable = F.coalesce(F.forall("years", lambda year: year.isNotNull()), F.lit(False))
    return staged.withColumn("labels", first).withColumn("accepted", usable).drop("header", "names", "named")
