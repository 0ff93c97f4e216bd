"""Header lines: numbering repeated names, labelling value columns, validation.

An export's line 0 holds the key header and then one cell per value column
containing its year. Each year repeats once per category: the n-th occurrence
of a year is the statistic's n-th category. A header is rejected when line 0 is
missing, when a value column does not hold exactly four ASCII digits, or when a
year occurs more often than the statistic has categories.

Everything here works on one row per export, using array functions on the
header cells, so no shuffle is needed beyond deduplicating line 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_PATTERN = r"^[0-9]{4}\z"

NO_HEADER = "no_header"
NOT_A_YEAR = "not_a_year"
TOO_MANY = "too_many_occurrences"


def export_catalog(export_files: DataFrame, stat_tables: DataFrame) -> DataFrame:
    """Exports with the layout facts of their statistic.

    ``stat_tables`` has one row per published statistic (a fixed, small set),
    so it is broadcast.
    """
    stats = stat_tables.select("stat_id", "key_header", "total_label", "categories")
    return export_files.select("export_id", "stat_id", "header_rows", "downloaded_at", "arrived_at") \
        .join(F.broadcast(stats), "stat_id")


def header_lines(lines: DataFrame, line_no: int = 0) -> DataFrame:
    """Line 0 of every export, or another one, once: ``export_id, header``."""
    return (lines.filter(F.col("line_no") == line_no)
            .select("export_id", F.col("cells").alias("header"))
            .dropDuplicates(["export_id"]))


def value_headers(header) -> F.Column:
    """Header cells of the value columns (positions 1..n)."""
    return F.slice(header, 2, F.greatest(F.size(header) - 1, F.lit(0)))


def columns_by_year(years, labels) -> F.Column:
    """The columns of a labelled header, one element per year: ``year``, its ``categories`` and their ``places`` from 0."""
    def of(year) -> F.Column:
        places = F.filter(F.transform(years, lambda y, i: F.when(y == year, i)), F.isnotnull)
        return F.struct(year.alias("year"), F.transform(places, lambda i: F.get(labels, i)).alias("categories"), places.alias("places"))

    return F.transform(F.array_distinct(years), of)


def _occurrences(values) -> F.Column:
    """For each value header, how many earlier value headers have the same text (null equals null)."""
    return F.transform(values, lambda x, i: F.size(F.filter(F.slice(values, 1, i), lambda y: y.eqNullSafe(x))))


def numbered_headers(lines: DataFrame) -> DataFrame:
    """One row per value column of line 0, named by occurrence like a spreadsheet reader.

    ``export_id, col_pos, header_text, occurrence, name``: the first ``2023``
    keeps its name, the next ones become ``2023.1``, ``2023.2`` and so on.
    """
    hdr = header_lines(lines)
    values = value_headers(F.col("header"))
    with_occ = hdr.select(
        "export_id",
        F.arrays_zip(values.alias("text"), _occurrences(values).alias("occ")).alias("cols"))
    out = with_occ.select("export_id", F.posexplode("cols").alias("i", "c"))
    return out.select(
        "export_id",
        (F.col("i") + 1).cast("int").alias("col_pos"),
        F.col("c.text").alias("header_text"),
        F.col("c.occ").cast("int").alias("occurrence"),
        F.when(F.col("c.occ") == 0, F.col("c.text"))
         .otherwise(F.concat(F.col("c.text"), F.lit("."), F.col("c.occ").cast("string")))
         .alias("name"),
    )


def parse_headers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate and label the header of every catalogued export.

    One row per export in ``catalog`` with: ``has_header``, ``n_value_columns``,
    ``key_text``, the first offending ``bad_pos`` / ``bad_text`` / ``reason``
    (null when accepted), ``accepted``, and for accepted exports the arrays
    ``years`` and ``labels`` (category names), indexed by ``col_pos - 1``.
    """
    hdr = header_lines(lines)
    joined = catalog.join(hdr, "export_id", "left")
    values = value_headers(F.col("header"))
    occ = _occurrences(values)
    n_cats = F.size("categories")
    is_year = F.transform(values, lambda x: F.coalesce(x.rlike(YEAR_PATTERN), F.lit(False)))
    staged = joined.select(
        "*",
        values.alias("_values"),
        occ.alias("_occ"),
        is_year.alias("_is_year"),
    )
    bad = F.transform(F.arrays_zip(F.col("_is_year").alias("y"), F.col("_occ").alias("o")),
                      lambda z: ~z["y"] | (z["o"] >= n_cats))
    staged = staged.withColumn("_bad_pos", F.array_position(bad, True).cast("int"))
    has_header = F.col("header").isNotNull()
    bad_pos = F.when(has_header & (F.col("_bad_pos") > 0), F.col("_bad_pos"))
    bad_text = F.when(bad_pos.isNotNull(), F.try_element_at("_values", F.col("_bad_pos")))
    bad_is_year = F.try_element_at("_is_year", F.col("_bad_pos"))
    reason = (F.when(~has_header, F.lit(NO_HEADER))
              .when(bad_pos.isNull(), F.lit(None).cast("string"))
              .when(~bad_is_year, F.lit(NOT_A_YEAR))
              .otherwise(F.lit(TOO_MANY)))
    accepted = has_header & bad_pos.isNull()
    return staged.select(
        "export_id", "stat_id", "header_rows", "downloaded_at", "arrived_at",
        "total_label", "categories",
        has_header.alias("has_header"),
        F.when(has_header, F.size("header") - 1).cast("int").alias("n_value_columns"),
        F.when(has_header, F.get(F.col("header"), 0)).alias("key_text"),
        bad_pos.alias("bad_pos"),
        bad_text.alias("bad_text"),
        reason.alias("reason"),
        accepted.alias("accepted"),
        F.when(accepted, F.transform("_values", lambda x: x.cast("int"))).alias("years"),
        F.when(accepted, F.transform("_occ", lambda o: F.element_at(F.col("categories"), o + 1)))
         .alias("labels"),
    )


def accepted_headers(parsed: DataFrame) -> DataFrame:
    """Accepted exports with what their data lines need: layout and column labels."""
    return parsed.filter("accepted").select(
        "export_id", "stat_id", "header_rows", "downloaded_at", "total_label", "years", "labels")


def rejected_exports(parsed: DataFrame) -> DataFrame:
    """Exports whose header cannot be labelled, with the first offending column and why."""
    return parsed.filter(~F.col("accepted")).select(
        "export_id", "stat_id",
        F.col("bad_pos").alias("col_pos"),
        F.col("bad_text").alias("header_text"),
        "reason")


def measure_labels(accepted: DataFrame) -> DataFrame:
    """One row per value column of each accepted export: year, category, '<year>_<category>'."""
    z = accepted.select("export_id", F.posexplode(F.arrays_zip(
        F.col("years").alias("year"), F.col("labels").alias("category"))).alias("i", "c"))
    return z.select(
        "export_id",
        (F.col("i") + 1).cast("int").alias("col_pos"),
        F.col("c.year").alias("year"),
        F.col("c.category").alias("category"),
        F.concat(F.col("c.year").cast("string"), F.lit("_"), F.col("c.category")).alias("label"),
    )


def export_headers(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per exported file: key header text, number of value columns, header rows and line count."""
    hdr = header_lines(lines).select(
        "export_id",
        F.get(F.col("header"), 0).alias("key_header"),
        (F.size("header") - 1).cast("int").alias("n_value_columns"))
    counts = lines.groupBy("export_id").agg(F.count_distinct("line_no").alias("n_lines"))
    return (export_files.select("export_id", "stat_id", "header_rows")
            .join(hdr, "export_id", "left")
            .join(counts, "export_id", "left")
            .select("export_id", "stat_id", "key_header", "n_value_columns", "header_rows",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")))
