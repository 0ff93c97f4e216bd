"""Spark session settings and the folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every panel job relies on. Adaptive execution re-plans joins from
# measured shuffle sizes (a broadcast only when the materialized side is small)
# and splits skewed join partitions, which is how one nationwide export with a
# large share of all lines stays spread over many tasks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lines are small on disk but each expands into dozens of value cells after
    # the unpivot, so post-shuffle partitions are sized smaller than the default.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # What a stream remembers lies on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Spark's launcher passes on only settings that begin with "spark.".
OUTPUT_DIR_CONF = "spark.panelspark.output.dir"

_RUN_TOKEN = uuid.uuid4().hex[:12]


def build_session(app_name: str = "panelspark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder named by ``spark.checkpoint.dir`` (a shared file
    system) is used as it is. Only a local-mode session without one gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables.

    ``spark.panelspark.output.dir`` wins when set; otherwise a folder inside the
    checkpoint folder, private to this process.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/panelspark-{_RUN_TOKEN}"


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable folder for one job over one input folder, within this process.

    Running a job twice over the same input writes to the same place, so a
    rerun exercises the upsert and resume paths rather than starting afresh.
    """
    where = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{key}/{name}"
