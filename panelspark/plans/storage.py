"""Stored tables: partitioned Parquet folders updated in place, partition by partition.

The first run writes its rows straight into the table. Later updates write their rows once to a
staging folder, so that the plan behind them runs once; which partitions they touch is then read from
there. Only touched partitions are read back and rewritten, with Spark's dynamic partition overwrite. What stays in
them goes through the staging folder too, since it is read from the files being
replaced. A partition that loses its last row gets a file without rows, since
an overwrite leaves partitions alone that it has nothing for.

Lost executors do no harm: partitions change only when all rows are written. Then Spark's driver swaps them one after the
other. If it dies in that moment, load the exports concerned again.

Partition columns are whole numbers. The list of touched partitions is small and is held by the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.session import ensure_checkpoint_dir

EXPORT_BUCKET = "export_bucket"


def with_export_bucket(rows: DataFrame, buckets: int = 8) -> DataFrame:
    """``rows`` with the partition that their export belongs to, so that an update of one export leaves most files alone."""
    return rows.withColumn(EXPORT_BUCKET, F.pmod("export_id", F.lit(buckets)).cast("int"))


def _stored_or_none(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path`` with its declared schema; no rows when nothing has been written there yet."""
    stored = _stored_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


class Staging:
    """A folder of this process's own for the rows of one update, removed after it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{ensure_checkpoint_dir(spark)}/staged-{uuid4().hex}"

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_: object) -> None:
        remove_own_folder(self.spark, self.path)

    def add(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the folder; the folder's rows so far."""
        rows.write.mode("append").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _write(rows: DataFrame, path: str, by: Sequence[str], dealt: bool = False) -> None:
    ((rows if dealt else rows.hint("rebalance", *by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def _partitions(rows: DataFrame, by: Sequence[str]) -> set[tuple]:
    return {tuple(row) for row in rows.select(*by).distinct().collect()}


def _within(partitions: set[tuple], by: Sequence[str]) -> Column:
    """A filter on partition columns alone, which keeps other partitions' files unread."""
    kept = F.lit(bool(partitions))
    for name, values in zip(by, zip(*partitions)):
        kept &= F.col(name).isin(*set(values))
    return kept


def same_partitions(stored: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows of ``stored`` in partitions that ``keys`` name, or near them; other files stay unread."""
    return stored.where(_within(_partitions(keys, by), by))


def _empty(spark: SparkSession, path: str, schema: StructType, by: Sequence[str], partitions: set[tuple]) -> None:
    nothing = spark.createDataFrame([], StructType([f for f in schema if f.name not in by]))
    for values in partitions:
        folder = "/".join(f"{name}={value}" for name, value in zip(by, values))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_groups(new_rows: DataFrame, path: str, groups: DataFrame, partition_by: Sequence[str], dealt: bool = False) -> None:
    """Store ``new_rows`` in place of every stored row of ``groups``.

    ``groups`` lists the keys (for instance export ids) that the update is about,
    also those that now have no rows; partition columns among them limit what is read. Other groups keep theirs. Rerunning
    the same update leaves the table unchanged, never duplicated. ``dealt`` rows have been shuffled by ``partition_by`` already.
    """
    spark, by = new_rows.sparkSession, list(partition_by)
    stored = _stored_or_none(spark, path, new_rows.schema)
    if stored is None:
        _write(new_rows, path, by, dealt)
        return
    groups, keys = groups.distinct(), groups.columns
    with Staging(spark) as staging:
        touched = _partitions(staging.add(new_rows), by)
        stale = _partitions(stored.join(groups, keys, "left_semi"), by)
        kept = stored.where(_within(touched | stale, by)).join(groups, keys, "left_anti")
        rows = staging.add(kept.select(*new_rows.columns))
        emptied = stale - _partitions(rows, by)
        _write(rows, path, by)
    _empty(spark, path, new_rows.schema, by, emptied)


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def upsert_resolved(candidates: DataFrame, path: str, partition_by: Sequence[str],
                    resolve: Callable[[DataFrame], DataFrame], replaced: DataFrame | None = None,
                    unpack: Callable[[DataFrame], DataFrame] = _as_is, pack: Callable[[DataFrame], DataFrame] = _as_is) -> None:
    """Merge ``candidates`` into the table at ``path`` with ``resolve`` (rows -> winning rows).

    Only partitions that receive candidates are read back, resolved together
    with the candidates, and rewritten. ``resolve`` must be idempotent and
    order-free, like a maximum, so replaying an update changes nothing.
    ``replaced`` lists keys whose stored rows give way to the candidates whatever they hold. If a stored row packs many that have
    such a key, ``unpack`` gives these and ``pack`` turns them back.
    """
    spark, by, columns = candidates.sparkSession, list(partition_by), candidates.columns
    stored = _stored_or_none(spark, path, candidates.schema)
    if stored is None:
        _write(resolve(candidates).select(*columns), path, by)
        return
    with Staging(spark) as arrived, Staging(spark) as merged:
        new = arrived.add(candidates)
        touched, stale = _partitions(new, by), set()
        if replaced is not None:
            stale = _partitions(unpack(stored).join(replaced, replaced.columns, "left_semi"), by)
        base = stored.where(_within(touched | stale, by))
        if replaced is not None:
            base = pack(unpack(base).join(replaced, replaced.columns, "left_anti"))
        rows = merged.add(resolve(base.select(*columns).unionByName(new)).select(*columns))
        emptied = stale - _partitions(rows, by)
        _write(rows, path, by)
    _empty(spark, path, candidates.schema, by, emptied)
