"""Boundary lines thinned out to what a map can show.

Each ring is thinned by the method of Douglas and Peucker: between two kept points, the one farthest from the segment
joining them is kept too if it is farther away than the tolerance. Features are independent of each other, so tasks thin
batches of them; numbers keep the spelling that they have in the input.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDING = 1e-12  # distances in degrees that differ by less are equal


def _farthest(distances: np.ndarray) -> int:
    """The earliest of the farthest points."""
    return int(np.argmax(distances >= distances.max() - ROUNDING))


def _to_segment(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    along, length = end - start, ((end - start) ** 2).sum()
    share = np.clip((points - start) @ along / length, 0, 1) if length else np.zeros(len(points))
    return np.hypot(*(points - start - share[:, None] * along).T)


def kept_points(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a closed ring stay, in order; all of them if fewer than four would."""
    last = len(ring) - 1
    middle = 1 + _farthest(_to_segment(ring[1:last], ring[0], ring[last]))
    kept, open_ends = {0, middle, last}, [(0, middle), (middle, last)]
    while open_ends:
        start, end = open_ends.pop()
        if end - start > 1:
            distances = _to_segment(ring[start + 1:end], ring[start], ring[end])
            at = _farthest(distances)
            if distances[at] > tolerance + ROUNDING:
                at += start + 1
                kept.add(at)
                open_ends += [(start, at), (at, end)]
    return np.array(sorted(kept)) if len(kept) >= 4 else np.arange(len(ring))


class _Spelled(str):
    """A JSON number as it was written."""


def _thinned_ring(ring: list, tolerance: float) -> tuple[str, int, int]:
    if not (isinstance(ring, list) and len(ring) >= 4
            and all(isinstance(p, list) and len(p) == 2 and all(isinstance(x, _Spelled) for x in p) for p in ring)):
        raise ValueError("not a ring of number pairs")
    points = np.array([[float(x) for x in p] for p in ring])
    if not np.isfinite(points).all() or (points[0] != points[-1]).any():
        raise ValueError("not a closed ring")
    kept = kept_points(points, tolerance)
    return "[" + ",".join(f"[{ring[i][0]},{ring[i][1]}]" for i in kept) + "]", len(ring), len(kept)


def _thinned(shape: list, depth: int, tolerance: float) -> tuple[str, int, int]:
    """The text of rings nested ``depth`` lists deep, and their points before and after."""
    if depth == 0:
        return _thinned_ring(shape, tolerance)
    if not isinstance(shape, list) or not shape:
        raise ValueError("no rings")
    texts, before, after = zip(*(_thinned(part, depth - 1, tolerance) for part in shape))
    return "[" + ",".join(texts) + "]", sum(before), sum(after)


def thinned_layer(layer: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """A map layer with thinned ``coordinates``, and ``n_points`` and ``n_kept`` of all rings of a feature.

    No dropped point lies farther than ``tolerance`` degrees from its thinned ring. Shapes other than polygons of closed rings
    stay as they are, with null counts.
    """

    def thin(kind: str | None, text: str | None) -> tuple[str | None, int | None, int | None]:
        depth = {"Polygon": 1, "MultiPolygon": 2}.get(kind)
        if depth is None or text is None:
            return text, None, None
        try:
            return _thinned(json.loads(text, parse_float=_Spelled, parse_int=_Spelled), depth, tolerance)
        except ValueError:
            return text, None, None

    @F.pandas_udf("coordinates string, n_points long, n_kept long")
    def thin_all(kinds: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [thin(*x) for x in zip(kinds, texts)]
        return pd.DataFrame(rows, columns=["coordinates", "n_points", "n_kept"]).astype({"n_points": "Int64", "n_kept": "Int64"})

    return (layer.withColumn("thin", thin_all("geometry_type", "coordinates"))
            .select("feature_id", "set_id", "code", "region_name", "geometry_type", "thin.coordinates", "thin.n_points", "thin.n_kept"))
