"""Broadcasting a join side only when its measured size is below a limit.

The per-export header table grows with the number of exports, so it cannot be
broadcast unconditionally. Its size is measured first with a small aggregate
(one row per export, its label count); below the limit it is broadcast, so the
lines are joined where they are read and no shuffle is spent on them. Above
the limit the join is left to the planner: a shuffled join whose skewed
partitions (one export holding a large share of all lines) adaptive execution
splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT_BYTES = 128 * 1024 * 1024
DEFAULT_LIMIT_ROWS = 2_000_000

# Bytes per row and per array element of a header row: the row's fixed fields,
# then one year, one category label of some ten letters and array overhead.
_ROW_BYTES = 256
_ELEMENT_BYTES = 48


def estimated_bytes(df: DataFrame, array_col: str) -> int:
    """Upper estimate of the size of ``df`` from its row count and total array length."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(F.size(array_col)), F.lit(0)).alias("k")).first()
    return int(row["n"]) * _ROW_BYTES + int(row["k"]) * _ELEMENT_BYTES


def broadcast_if_small(df: DataFrame, array_col: str, limit_bytes: int = DEFAULT_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is under ``limit_bytes``."""
    return F.broadcast(df) if estimated_bytes(df, array_col) <= limit_bytes else df


def broadcast_if_few(df: DataFrame, limit_rows: int = DEFAULT_LIMIT_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit_rows`` rows; for narrow rows that are cheap to count."""
    return F.broadcast(df) if df.count() <= limit_rows else df


def finely_dealt(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` with those that agree in ``by`` together, in smaller partitions than others: for packed rows, each of which grows to dozens."""
    return rows.repartition(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
