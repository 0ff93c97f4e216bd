"""Filter audits and embedding operators against brute force. All texts and vectors are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import centroid_clusters, filter_interactions, hash_forest
from panelspark.shipping import ship_package

VECTORS = "vec_id long, embedding array<float>, cluster string"


@pytest.fixture(scope="module")
def workers(spark):
    ship_package(spark)
    return spark


def _audited(rows):
    """Every order and step by running the chain; ``rows`` are (failures, good, toxic)."""
    out, anywhere = {}, dict.fromkeys("ABCDE", 0)
    for order in permutations("ABCDE"):
        left = rows
        for step, name in enumerate(order, 1):
            removed, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
            anywhere[name] += len(removed)
            out["".join(order), step] = (len(left), len(removed), sum(name in r[0] for r in rows) - len(removed),
                                         sum(r[0] == {name} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed))
    return {key: (*figures, anywhere[key[0][key[1] - 1]]) for key, figures in out.items()}


def test_filter_audit_equals_running_every_chain(workers):
    pick = random.Random(4)
    long = " ".join(f"w{i}" for i in range(60))
    texts = [(None, "short"), ("", "short"), (long, ""), (long, ""), ("a b " * 40, "repeats"), (long.upper(), "capitals"),
             (long + " #", "markup"), ("A# " * 30, "all"), (long + " é" * 3, "")]
    fails = {"short": "A", "repeats": "B", "capitals": "C", "markup": "D", "all": "ABCD", "": ""}
    rows, expected, seen = [], {}, set()
    for i in range(120):
        text, kind = pick.choice(texts)
        source, good, toxic = pick.choice([None, "", "x", "y"]), pick.random() < 0.4, pick.random() < 0.2
        rows.append((i, text, source, "clash", good, toxic))
        failed = set(fails[kind]) | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        expected.setdefault(source or "", []).append((failed, good, toxic))
    docs = workers.createDataFrame(rows, "doc_id long, text string, source string, part string, g boolean, t boolean").repartition(5)
    labels = docs.select("doc_id", F.col("g").cast("int").alias("quality"), F.when(F.col("t"), 1).alias("toxic"))
    masks = filter_interactions.failure_masks(docs, labels.unionByName(labels))
    got = {}
    for part, order, step, *figures in filter_interactions.interactions(masks).collect():
        got.setdefault(part, {})[order, step] = tuple(figures)
    assert got == {part: _audited(found) for part, found in expected.items()}


def test_a_row_repeated_with_its_id_is_no_copy(workers):
    docs = workers.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x")], "doc_id long, text string, source string")
    labels = workers.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = [row["mask"] for row in filter_interactions.failure_masks(docs, labels).collect()]
    assert sum(mask & filter_interactions.COPY > 0 for mask in masks) == 1


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_interactions.neighbour_swaps(n):
            order[place:place + 2] = order[place + 1], order[place]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))


def _vectors(spark, count, dims, seed=1):
    """Clustered vectors with copies, ties, and rows that hold no usable vector."""
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((5, dims))
    found = (centres[pick.integers(0, 5, count)] + 0.4 * pick.standard_normal((count, dims))).astype(np.float32)
    found[count // 2:count // 2 + 40] = found[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(found)]
    odd = [(count, None, "x"), (count + 1, [], "x"), (count + 2, [1.0], "x"), (count + 3, [float("nan")] * dims, "x"),
           (count + 4, [None] * dims, "x"), (count + 5, [float("inf")] * dims, "x")]
    return found, spark.createDataFrame(rows + odd, VECTORS).repartition(4)


def test_clusters_equal_measuring_every_distance(workers):
    found, vectors = _vectors(workers, 300, 6)
    points = np.floor(1024 * found.astype(np.float64)).astype(np.int64)
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = points[order[:5]]
    for _ in range(7):
        nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[nearest == j].sum(axis=0) // max((nearest == j).sum(), 1) if (nearest == j).any() else c
                              for j, c in enumerate(centroids)])
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    nearest, distance = distances.argmin(axis=1), distances.min(axis=1)
    expected = [(i, j, d, distance[nearest == j].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                for i, (j, d) in enumerate(zip(nearest, distance))]
    assert sorted(map(tuple, centroid_clusters.cluster(vectors, k=5, rounds=7, dims=6).collect())) == expected


def test_loosened_distances_spare_most_measurements():
    pick = np.random.default_rng(2)
    history = np.cumsum(np.concatenate([pick.integers(-9000, 9000, (1, 8, 16)), pick.integers(-30, 30, (6, 8, 16))]), axis=0)
    points = history[0][pick.integers(0, 8, 2000)] + pick.integers(-2000, 2000, (2000, 16))
    exact = centroid_clusters.squared_distances(points, history[0])
    states = exact.argmin(axis=1).astype(np.int32), np.sqrt(exact).astype(np.float32), np.zeros(2000, np.int32)
    centroid_clusters.reassign(points, *states, history)
    assert (states[0] == centroid_clusters.squared_distances(points, history[-1]).argmin(axis=1)).all()
    assert (states[2] == 0).mean() > 0.9


def test_fewer_vectors_than_centroids_and_none(workers):
    _, vectors = _vectors(workers, 300, 6)
    few = centroid_clusters.cluster(vectors.where("vec_id in (1, 2, 300)"), k=5, dims=6).collect()
    assert sorted((row["vec_id"], row["distance"]) for row in few) == [(1, 0), (2, 0)]
    none = vectors.where("vec_id < 0")
    assert centroid_clusters.cluster(none, dims=6).count() == 0
    assert hash_forest.nearest(none, F.lit(True), dims=6).count() == 0


@pytest.mark.parametrize("copies", [1, 3])
def test_nearest_vectors_reach_the_recall_asked_for(workers, copies):
    found, vectors = _vectors(workers, 1200, 12)
    for _ in range(copies - 1):  # rows repeated with their id
        vectors = vectors.unionByName(vectors.where("vec_id % 7 = 0"))
    rows = hash_forest.nearest(vectors, F.col("vec_id") % 10 == 0, k=10, dims=12).collect()
    lists = {}
    for query, rank, other, score in sorted(map(tuple, rows)):
        lists.setdefault(query, []).append((-score, other))
        assert rank == len(lists[query]) and other != query
        assert score == pytest.approx(float(found[query].astype(float) @ found[other].astype(float)), abs=1e-9)
    hits = 0
    for query in range(0, 1200, 10):
        assert lists[query] == sorted(lists[query]) and len(lists[query]) == 10
        scores = (found.astype(float) * found[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        hits += len({other for _, other in lists[query]} & set(np.lexsort((np.arange(1200), -scores))[:10].tolist()))
    assert hits / 1200 >= 0.9


def test_few_vectors_are_all_returned(workers):
    _, vectors = _vectors(workers, 300, 6)
    rows = hash_forest.nearest(vectors.where("vec_id < 5"), F.col("vec_id") == 0, dims=6).collect()
    assert sorted(row["vec_id"] for row in rows) == [1, 2, 3, 4]
