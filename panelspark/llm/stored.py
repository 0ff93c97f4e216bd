"""Intermediate tables written once to the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from panelspark.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet and read back: later steps survive lost executors and don't compute it again."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
