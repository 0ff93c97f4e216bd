"""GeoJSON boundary files read into boundary features: one row per feature.

A FeatureCollection is one JSON document, often of hundreds of megabytes, and Spark's JSON reader gives such a
file to one task. Here files are read as text that ends at every closing brace, so Spark can split them between
tasks anywhere. A feature is what lies between two braces that close an object right inside the
collection. To find these, each piece needs to know two things of what stands before it in the file: whether
it starts inside a quoted string, and how many objects are open. Pieces count both for
themselves, one row per split carries the counts on to the next split, and only then are the pieces of each
feature put together and parsed with a declared schema.

Coordinates and properties stay text, so polygons and multipolygons share one column and codes keep leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.sources.names import file_name

FEATURE = ("type string, id string, properties map<string,string>, geometry struct<type: string, coordinates: string>")
SET_NUMBER = r"^[^0-9]*([0-9]+)"

# The array of a geometry as it is written; Spark's JSON functions write its numbers anew.
_COORDINATES = r'"geometry"\s*:\s*\{[^{}]*?"coordinates"\s*:\s*(\[[-+0-9.eE,\[\]\s]*+)'
_STRING = r'"(?:[^"\\]++|\\.)*+(?:"|\z)'


def _opened(text: Column) -> Column:
    """Opening braces outside strings, if ``text`` starts outside one."""
    rest = F.regexp_replace(text, f"(?s){_STRING}|[^{{\"]++", "")
    return F.length(rest)


def _feature_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, number, text``: the objects right inside each file's outermost one, in file order."""
    pieces = spark.read.option("lineSep", "}").text(paths).select(
        "value", file_name().alias("file_name"), "_metadata.file_path", F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"))
    unescaped = F.regexp_replace("value", r"(?s)\\.", "")
    odd = (F.length(unescaped) - F.length(F.replace(unescaped, F.lit('"'), F.lit("")))) % 2 == 1
    per_split = Window.partitionBy("file_path", "split").orderBy("piece")
    so_far = per_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (pieces.withColumn("odd", odd).withColumn("outside", _opened(F.col("value")))
              .withColumn("inside", _opened(F.concat(F.lit('"'), "value")))
              .withColumn("ends", F.count_if("odd").over(so_far) % 2))
    starts = (F.col("ends") + F.col("odd").cast("int")) % 2

    def change(inside: int) -> Column:
        """How a piece changes the number of open objects, if its split starts outside (0) or inside (1) a string."""
        opened = F.when(starts == inside, F.col("outside")).otherwise(F.col("inside"))
        return opened - F.when(F.col("ends") == inside, 1).otherwise(0)

    pieces = pieces.select("file_path", "file_name", "split", "piece", "value", "odd", "ends", *[
        F.sum(change(inside)).over(so_far).alias(f"depth_{inside}") for inside in (0, 1)])
    last = F.struct("piece", "depth_0", "depth_1")
    splits = pieces.groupBy("file_path", "split").agg(F.count_if("odd").alias("odd"), F.max(last).alias("last"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("in_string", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    depth = F.when(F.col("in_string") == 0, F.col("last.depth_0")).otherwise(F.col("last.depth_1"))
    splits = splits.select("file_path", "split", "in_string", F.coalesce(F.sum(depth).over(earlier), F.lit(0)).alias("open"))
    depth = F.col("open") + F.when(F.col("in_string") == 0, F.col("depth_0")).otherwise(F.col("depth_1"))
    closed = ((depth == 1) & (F.col("ends") == F.col("in_string"))).cast("int")
    pieces = (pieces.join(splits, ["file_path", "split"]).withColumn("closed", closed)
              .withColumn("here", F.sum("closed").over(so_far) - F.col("closed")))
    counts = pieces.groupBy("file_path", "split").agg(F.sum("closed").alias("closed"))
    counts = counts.select("file_path", "split", F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("before"))
    whole = (pieces.join(counts, ["file_path", "split"])
             .groupBy("file_path", "file_name", (F.col("before") + F.col("here")).alias("number"))
             .agg(F.array_sort(F.collect_list(F.struct("split", "piece", "value"))).alias("parts")))
    text = F.concat(F.array_join(F.transform("parts", lambda p: p["value"]), "}"), F.lit("}"))
    text = F.when(F.col("number") == 0, F.regexp_replace(text, r"^[^{]*\{", "")).otherwise(text)
    return whole.select("file_name", "number", F.regexp_replace(text, rf'(?s)^(?:[^{{"]++|{_STRING})*+', "").alias("text"))


def read_boundary_features(spark: SparkSession, paths: str | list[str], set_id: int | None = None,
                           set_pattern: str = SET_NUMBER) -> DataFrame:
    """``feature_id, set_id, properties, geometry`` for the features of the GeoJSON files at ``paths`` (files or folders).

    ``set_id`` names the boundary set, for instance one vintage of province boundaries; left out, it is the
    number that ``set_pattern`` finds in the file's name. A feature keeps its own id. One without an id, or whose id is no whole number,
    gets one made from its file's name and its position, which stays the same when the file is read again.
    """
    parsed = _feature_texts(spark, paths).withColumn("f", F.from_json("text", FEATURE)).where("f.type = 'Feature'")
    made = F.xxhash64("file_name", "number")
    number = F.lit(set_id) if set_id is not None else F.expr("nullif(number_text, '')")
    written = F.regexp_replace(F.regexp_extract("text", _COORDINATES, 1), r"\s+|,\s*\z", "")
    coordinates = F.when(F.col("f.geometry.coordinates").isNotNull(), written)
    return parsed.withColumn("number_text", F.regexp_extract("file_name", set_pattern, 1)).select(
        F.coalesce(F.col("f.id").try_cast("long"), made).alias("feature_id"),
        number.cast("long").alias("set_id"),
        F.col("f.properties").alias("properties"),
        F.when(F.col("f.geometry").isNotNull(), F.struct(F.col("f.geometry.type").alias("type"), coordinates.alias("coordinates")))
        .alias("geometry"))
