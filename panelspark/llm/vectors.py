"""Embedding columns: which rows hold a usable vector, and their components as one matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column, dims: int, limit: float = float("inf")) -> Column:
    """Whether ``vector`` has ``dims`` components, none of them null, NaN, or ``limit`` or more in size."""
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, lambda x: F.abs(x) < limit), F.lit(False))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of usable vectors, one per row."""
    return column.flatten().to_numpy().reshape(-1, dims)
