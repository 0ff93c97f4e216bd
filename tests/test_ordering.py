"""Ordered numbering within groups against a window function, with a hot group and null keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.operators.ordering import number_within_groups


def test_matches_row_number_with_hot_group(spark):
    # Made-up rows: 80% in one group, 10% with a null group key, ties in value.
    df = spark.range(0, 50000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot"))
         .when(F.col("id") % 10 == 8, F.lit(None))
         .otherwise((F.col("id") % 37).cast("string")).alias("g"),
        (F.col("id") * 7919 % 500).cast("double").alias("v"),
        F.col("id"))
    got = number_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()],
                               extents={"hi": ("max", "v"), "lo": ("min", "v"), "n": ("count", "v")})
    w = Window.partitionBy("g")
    expected = (df.withColumn("exp", F.row_number().over(w.orderBy(F.col("v").desc(), "id")))
                .withColumn("ehi", F.max("v").over(w)).withColumn("elo", F.min("v").over(w))
                .withColumn("en", F.count("v").over(w)))
    joined = got.join(expected, "id")
    assert joined.count() == 50000
    bad = joined.filter((F.col("position") != F.col("exp")) | (F.col("hi") != F.col("ehi"))
                        | (F.col("lo") != F.col("elo")) | (F.col("n") != F.col("en")))
    assert bad.count() == 0


def test_base_zero_and_multiple_keys(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "a", 1), (1, "b", 2), (2, "a", 5)], "e int, c string, k int")
    got = number_within_groups(df, ["e", "c"], [F.col("k").asc()], name="pos", base=0)
    assert sorted((r.e, r.c, r.k, r.pos) for r in got.collect()) == [
        (1, "a", 1, 0), (1, "a", 3, 1), (1, "b", 2, 0), (2, "a", 5, 0)]
