"""Numbering rows within groups in a given order, without putting a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to
a single task, so one export holding a large share of all lines would be ranked
by one core. Here the rows are range-partitioned on ``(g, k)`` instead: a large
group is cut into consecutive pieces on several partitions. Inside a partition
the rows are sorted and take consecutive ids; a small table of per-piece counts
then gives each piece its offset within the group.

The order columns must make the order total within a group (end them with a
unique column). The range boundaries come from a sample, so the tagged rows
are checkpointed once to the session's checkpoint folder: the per-piece counts
and the rows they are joined back to then come from the same files, also when
a task is retried after a lost executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import ensure_checkpoint_dir

_COMBINE = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}
_PARTIAL = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                         name: str = "position", base: int = 1,
                         extents: Mapping[str, tuple[str, str]] | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's rank within its group, starting at ``base``.

    ``order`` holds sort expressions such as ``F.col("value").desc()``.
    ``extents`` maps new column names to ``(function, column)`` with function
    one of min, max, sum or count; each is computed over the whole group and
    attached to every row, using the same per-piece table.
    """
    extents = dict(extents or {})
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ensure_checkpoint_dir(spark)
    tagged = (ranged.withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_piece", F.shiftrightunsigned(F.col("_rid"), 33))
              .checkpoint(eager=True))
    pieces = tagged.groupBy("_piece", *groups).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[_PARTIAL[fn](col).alias(f"_p_{out}") for out, (fn, col) in extents.items()])
    in_group = Window.partitionBy(*groups)
    before = in_group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.select(
        F.col("_piece").alias("_k_piece"),
        *[F.col(g).alias(f"_k_{g}") for g in groups],
        "_first",
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        *[_COMBINE[fn](f"_p_{out}").over(in_group).alias(out) for out, (fn, _) in extents.items()])
    match = reduce(lambda a, b: a & b,
                   [F.col("_piece") == F.col("_k_piece")]
                   + [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in groups])
    joined = tagged.join(pieces, match)
    rank = F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(base)
    return (joined.withColumn(name, rank.cast("int"))
            .drop("_rid", "_piece", "_first", "_before", "_k_piece", *[f"_k_{g}" for g in groups]))
