"""Broadcasting a list of ids only where it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def few(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast where they are at most ``BROADCAST_ROWS``; the planner joins more by shuffling.

    For narrow rows (an id or two) that are cheap to count, such as checkpointed ones.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
