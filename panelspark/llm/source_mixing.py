"""Mixing sources to target weights, in built-in Spark SQL functions only.

Every document gets a hash-random key. Documents are range-sorted by key within
their source, running totals of their words are summed up across the sorted
pieces, and each source is cut where its budget is spent: whole passes over the
source first, then the documents in key order, and of the last one just the words
still missing. A source thus gives its target to the word, and reruns agree.

The cut is kept per source (one row each), so applying it to the texts needs no
join on documents and moves no text.

Defined cases: null and empty texts have size 0 and give nothing; a null source
is a source of its own, the last in order; rows of equal id and size share one
place in the order and get the same share; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.host_quality import split_words
from panelspark.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17


def running_totals(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Add ``<value>_through`` for each of ``values``: its sum over the group up to and including the row.

    Rows are range-partitioned, so a large group is spread over many partitions;
    each piece is summed alone and then lifted by the pieces before it. The sorted
    rows are checkpointed, because the piece sums and the rows must see the same cuts.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    pieces = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    pieces = pieces.withColumn("_piece", F.spark_partition_id()).checkpoint()
    sums = pieces.groupBy("_piece", *groups).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    lifts = sums.select(F.col("_piece").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                        *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_lift_{v}") for v in values])
    inside = Window.partitionBy("_piece", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        pieces = pieces.withColumn(f"{v}_through", F.sum(v).over(inside))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups], F.col("_piece") == F.col("_p"))
    joined = pieces.join(lifts, same)
    for v in values:
        joined = joined.withColumn(f"{v}_through", F.col(f"{v}_through") + F.col(f"_lift_{v}"))
    return joined.select(*rows.columns, *[f"{v}_through" for v in values])


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: a share of all words by weight, at most ``max_repeats`` times the source.

    Sources in code point order take ``weights`` in turn. What a full source cannot
    take goes to the others by weight: sources ordered by how soon they fill up are
    full as long as the level that the rest would reach is above theirs.
    """
    ranked = running_totals(sources.withColumn("one", F.lit(1)), [], [F.col("source").asc_nulls_last()], ["one"])
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("one_through") - 1, F.lit(len(weights))) + 1).cast("int"))
    caps = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("cap"))
    caps = caps.withColumn("fills_at", F.col("cap") / F.col("weight"))
    filling = running_totals(caps, [], [F.col("fills_at"), F.col("source").asc_nulls_last()], ["cap", "weight"])
    total = filling.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    words, all_weight = total["words"] or 0, total["weight"] or 0
    left = F.lit(words) - (F.col("cap_through") - F.col("cap"))
    level = left / (F.lit(all_weight) - (F.col("weight_through") - F.col("weight")))
    filling = filling.withColumn("full", F.col("fills_at") <= level)
    full = filling.where("full").agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight")).first()
    rest = all_weight - (full["weight"] or 0)
    share = (words - (full["cap"] or 0)) / rest if rest else 0.0
    return filling.select("source", "source_size", F.when(F.col("full"), F.col("cap").cast("double"))
                          .otherwise(F.lit(float(share)) * F.col("weight")).alias("target"))


def _place(doc_id: Column, size: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), doc_id).alias("key"), doc_id.alias("id"), size.alias("size"))


def mix_plan(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Per source of ``id, source, size``: its size and target, whole passes, and the place where the last pass is cut."""
    ensure_checkpoint_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_repeats)
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size")).checkpoint()
    placed = sizes.select("source", "size", _place(F.col("id"), F.col("size"), seed).alias("place"))
    ordered = running_totals(placed, ["source"], [F.col("place")], ["size"])
    budgets = targets.select(F.col("source").alias("_source"), "rest")
    cuts = (ordered.join(budgets, F.col("source").eqNullSafe(F.col("_source")))
            .where(F.col("size_through") > F.col("rest"))
            .groupBy("_source").agg(F.min(F.struct("place", (F.col("rest") - F.col("size_through") + F.col("size")).alias("part"))).alias("cut")))
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "passes", "cut").checkpoint())


def apply_plan(docs: DataFrame, plan: DataFrame, doc_id: Column, source: Column, size: Column, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes, repeats counted.

    Columns of these names in ``docs`` are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source.alias("_source"),
                       size.cast("long").alias("size"), doc_id.alias("_id"))
    place = _place(F.col("_id"), F.col("size"), seed)
    last = (F.when(F.col("cut").isNull() | (place > F.col("cut.place")), 0)
            .when(place < F.col("cut.place"), F.col("size")).otherwise(F.least("size", "cut.part")))
    mixed = (rows.join(plan, F.col("_source").eqNullSafe(F.col("source")), "left")
             .withColumn("taken", (F.col("passes") * F.col("size") + last).cast("long")))
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: its id and what the mix takes of it."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    plan = mix_plan(sizes, weights, max_repeats)
    return (apply_plan(sizes.select(F.col("id").alias(id_col), F.col("source").alias("_from"), F.col("size").alias("_words")),
                       plan, F.col(id_col), F.col("_from"), F.col("_words")).drop("_from", "_words"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    word_ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return F.array_join(F.slice(F.split(text, word_ends), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    length_col: str | None = None, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The texts of the mix: a row for each time a document is taken, numbered by ``epoch`` from 1.

    ``taken`` is the row's number of words. The last document of a source is cut after the words still missing;
    ``length_col``, if given, is then set to the new length.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    plan = mix_plan(sizes, weights, max_repeats)
    mixed = apply_plan(docs, plan, F.col(id_col), F.col(source_col), word_count(F.col(text_col))).where("taken > 0")
    rows = (mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
            .withColumn("taken", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))))
    cut = F.col("taken") < F.col("size")
    rows = rows.withColumn(text_col, F.when(cut, first_words(F.col(text_col), F.col("taken"))).otherwise(F.col(text_col)))
    if length_col:
        kind = docs.schema[length_col].dataType
        rows = rows.withColumn(length_col, F.when(cut, F.length(text_col).cast(kind)).otherwise(F.col(length_col)))
    return rows
