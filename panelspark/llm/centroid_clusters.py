"""Clustering around centroids, exact in whole numbers, that rarely measures a distance.

Components become whole numbers, so sums, centroids and distances are exact and reruns agree
whatever the order of the rows. A vector remembers its distances to all centroids and the round in which
they were measured. All earlier centroids are kept. In a later round the remembered distances are loosened by
how far each centroid lies from where it was in that round, one straight line and not the length of its path.
Only where the loosened distances leave the nearest centroid open are they measured again.

Vectors travel in blocks, one row for each batch read. The blocks of a round stay on the
executors' disks until the next round has them. They depend on nothing but the
input and the centroids so far, so those of a lost executor are made again. The driver receives
one sum per centroid and component.

Defined cases: vectors with another number of components, or with a null, non-finite or huge one
(``LIMIT`` or more, beyond exact 64-bit distances), take no part; repeated rows count each; with fewer
vectors than centroids, each is one; a centroid that loses all vectors stays where it is; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.stored import stored
from panelspark.llm.vectors import matrix, usable

SCALE = 1024
LIMIT = 2.0 ** 17
ROUNDING = 1e-6  # remembered distances are rounded to 32 bits

Batches = Iterator[pa.RecordBatch]


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([np.square(points - c).sum(axis=1) for c in centroids], axis=1)


def reassign(points: np.ndarray, nearest: np.ndarray, distances: np.ndarray, measured: np.ndarray, history: np.ndarray) -> None:
    """Bring the three states of ``points`` up to the last centroids of ``history`` (round, centroid, component)."""
    moved = np.sqrt(np.square((history[-1] - history).astype(np.float64)).sum(axis=2))[measured]
    rows = np.arange(len(points))
    farthest = distances[rows, nearest] * (1 + ROUNDING) + moved[rows, nearest]
    closest = distances * (1 - ROUNDING) - moved
    closest[rows, nearest] = np.inf
    unsure = ~(farthest * (1 + ROUNDING) < closest.min(axis=1))
    exact = squared_distances(points[unsure], history[-1])
    nearest[unsure] = exact.argmin(axis=1)  # the first of equals
    distances[unsure] = np.sqrt(exact)
    measured[unsure] = len(history) - 1


def _block(ids: pa.Array, points: np.ndarray, nearest: np.ndarray, distances: np.ndarray, measured: np.ndarray, k: int) -> pa.RecordBatch:
    """One row: the vectors of a batch, their states, and per centroid how many it has and their sum."""
    sums = [[int((nearest == j).sum()), *points[nearest == j].sum(axis=0).tolist()] for j in range(k)]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
    columns += [pa.array([x.tobytes()], pa.binary()) for x in (points.astype(np.int32), nearest, distances, measured)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([sum(sums, [])], pa.list_(pa.int64()))],
                                      ["ids", "points", "nearest", "distances", "measured", "sums"])


def _unpacked(row: dict, dims: int, k: int) -> tuple[np.ndarray, ...]:
    return (np.frombuffer(row["points"], np.int32).reshape(-1, dims).astype(np.int64), np.frombuffer(row["nearest"], np.int32).copy(),
            np.frombuffer(row["distances"], np.float32).reshape(-1, k).copy(), np.frombuffer(row["measured"], np.int32).copy())


def _first_round(history: np.ndarray) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            points, k = whole(matrix(batch.column(1), history.shape[2])), history.shape[1]
            exact = squared_distances(points, history[0])
            yield _block(batch.column(0), points, exact.argmin(axis=1).astype(np.int32), np.sqrt(exact).astype(np.float32),
                         np.zeros(len(points), np.int32), k)
    return assign


def _next_round(history: np.ndarray) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        _, k, dims = history.shape
        for batch in batches:
            for i in range(batch.num_rows):
                states = _unpacked({name: batch.column(name)[i].as_py() for name in ("points", "nearest", "distances", "measured")}, dims, k)
                reassign(*states, history)
                yield _block(batch.column("ids")[i].values, *states, k)
    return assign


def _moved(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors, summed over all blocks."""
    _, dims = centroids.shape
    sums = np.zeros(centroids.size + len(centroids), dtype=object)
    total = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    for row in total.collect():
        sums[row["pos"]] = int(row["total"])
    sums = sums.reshape(-1, dims + 1)
    return np.array([old if not n else [x // n for x in total] for old, (n, *total) in zip(centroids, sums)], dtype=np.int64)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Per vector its id, ``cluster``, squared ``distance`` and the figures of its cluster.

    The first centroids are the ``k`` vectors whose ids have the smallest digests with ``seed``. After
    ``rounds`` rounds of assigning vectors and moving centroids, vectors are assigned once more.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector"), dims, LIMIT))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seeds = kept.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    centroids = whole(np.array([row["vector"] for row in seeds], dtype=np.float64).reshape(-1, dims))
    k = len(seeds)
    layout = f"ids array<{kind}>, points binary, nearest binary, distances binary, measured binary, sums array<long>"
    history = centroids[None]
    blocks = kept.mapInArrow(_first_round(history), layout).persist(StorageLevel.DISK_ONLY)
    earlier = None
    for _ in range(rounds if seeds else 0):
        history = np.concatenate([history, _moved(history[-1], blocks)[None]])
        if earlier:
            earlier.unpersist()
        earlier, blocks = blocks, blocks.mapInArrow(_next_round(history), layout).persist(StorageLevel.DISK_ONLY)

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                points = np.frombuffer(batch.column("points")[i].as_py(), np.int32).reshape(-1, dims).astype(np.int64)
                nearest = np.frombuffer(batch.column("nearest")[i].as_py(), np.int32)
                distance = np.square(points - history[-1][nearest]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(nearest), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    found = stored(blocks.select("ids", "points", "nearest").mapInArrow(rows, f"id {kind}, cluster int, distance long"))
    for done in filter(None, (earlier, blocks)):
        done.unpersist()
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    figures = found.sparkSession.createDataFrame([(j, inertia.get(j, 0), sum(inertia.values()), digests[j]) for j in range(k)],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
                                                              "inertia", "centroid_sha256")
