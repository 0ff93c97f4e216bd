"""Declared schemas of the export tables, and a loader for a folder of them.

Every table is read with its schema declared, never inferred, so a file with a
drifted type fails at the scan instead of half-way through a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAT_TABLES = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("region_level", T.IntegerType()),
    T.StructField("key_header", T.StringType()),
    T.StructField("total_label", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

EXPORT_FILES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("stat_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header_rows", T.IntegerType()),
    T.StructField("downloaded_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

REGION_CODES = T.StructType([
    T.StructField("region_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("parent_code", T.StringType()),
])

REGION_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("renamed_on", T.DateType()),
])

BOUNDARY_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("set_id", T.LongType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])

REGION_CODE_PERIODS = T.StructType([
    T.StructField("period_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

SCHEMAS = {
    "stat_tables": STAT_TABLES,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "region_codes": REGION_CODES,
    "region_aliases": REGION_ALIASES,
    "boundary_features": BOUNDARY_FEATURES,
    "region_code_periods": REGION_CODE_PERIODS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The input tables of the panel jobs, as lazily read DataFrames."""

    stat_tables: DataFrame
    export_files: DataFrame
    export_lines: DataFrame
    region_codes: DataFrame
    region_aliases: DataFrame
    boundary_features: DataFrame | None = None


def load_tables(spark: SparkSession, tables_dir: str, with_boundaries: bool = False) -> Tables:
    """Open the export tables stored under ``tables_dir``."""
    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return Tables(
        stat_tables=read("stat_tables"),
        export_files=read("export_files"),
        export_lines=read("export_lines"),
        region_codes=read("region_codes"),
        region_aliases=read("region_aliases"),
        boundary_features=read("boundary_features") if with_boundaries else None,
    )
