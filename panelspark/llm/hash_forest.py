"""Nearest vectors by a forest of sorted hash strings.

Every tree writes a vector as a long string of bits, each telling on which side of a random plane it lies,
and keeps all vectors sorted by that string: those with a common prefix stand side by side. A query starts
at its longest prefixes, of whatever length they are, and gives up one bit after the other in all trees at once,
until the runs of vectors that share what is left add up to the candidates wanted. All of
these runs are searched, however long they are.

How many candidates are wanted is measured: for up to ``TRIALS`` queries the true neighbours are found among
all vectors, and the smallest number that reaches the recall asked for is taken. Where vectors have
no structure, that can be most of the table; a query whose runs add up to the table's size is
compared with all vectors once, instead of once per tree. The lengths of runs are estimated from a sample of about
``SAMPLE`` hash strings, which also cuts each sorted tree into pieces of similar size. One piece with the queries that reach
into it is the unit of work; queries stream past it, so memory depends on the piece alone.

Copies: of equal vectors only the smallest ids can be among the nearest, so no more than those enter the trees,
and equal queries are searched once.

Defined cases: rows with a null id, or a vector that is null, all zero, of another length, or that holds a null or non-finite
component, take no part; rows repeated with their id count once; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.sizing import few
from panelspark.llm.stored import stored
from panelspark.llm.vectors import matrix, usable
from panelspark.llm.words import mix

TREES = 4
BITS = 48           # of a hash string; the other 16 of its 64 bits spread equal strings over pieces
SAMPLE = 16_384
RESOLUTION = 8      # sampled strings that a run needs to be estimated by them
TRIALS = 200
PIECE_ROWS = 200_000
CELLS = 1 << 22     # scores held at once

Batches = Iterator[pa.RecordBatch]


def hash_strings(vectors: np.ndarray, planes: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
    """One row per tree with the strings of all vectors, as numbers that sort like them."""
    trees = len(planes)
    sides = np.einsum("nd,tdb->tnb", vectors, planes, optimize=True) > 0
    padded = np.zeros((trees, len(vectors), 8), dtype=np.uint8)
    padded[:, :, :BITS // 8] = np.packbits(sides, axis=2)
    strings = padded.view(">u8")[:, :, 0].astype(np.uint64)
    return strings if ids is None else strings | (mix(ids.astype(np.uint64)) >> np.uint64(BITS))


def prefix_range(strings: np.ndarray, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last string that share a prefix of this length."""
    rest = np.where(np.asarray(lengths) == 0, np.uint64(2 ** 64 - 1), (np.uint64(1) << np.uint64(64) - np.maximum(lengths, 1).astype(np.uint64)) - np.uint64(1))
    return strings & ~rest, strings | rest


class Forest:
    """What all tasks know of the trees: the planes, sampled strings of each tree in order, and where it is cut."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, rows: int, pieces: int, seed: int):
        dims = sample.shape[1]
        self.planes = np.random.default_rng(seed).standard_normal((TREES, dims, BITS))
        self.sampled = np.sort(hash_strings(sample, self.planes, ids), axis=1)
        self.rows = rows
        pieces = max(min(pieces, len(ids) // RESOLUTION), 1)
        self.cuts = self.sampled[:, [len(ids) * i // pieces for i in range(1, pieces)]]

    def run_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Per query and prefix length (0 to BITS), about how many vectors share the prefix, over all trees."""
        total = np.full((strings.shape[1], BITS + 1), float(self.rows * TREES))
        for tree, own in zip(self.sampled, strings):
            length = np.full(len(own), float(self.rows))
            total[:, 1:] -= self.rows
            for bits in range(1, BITS + 1):
                first, last = prefix_range(own, bits)
                seen = np.searchsorted(tree, last, "right") - np.searchsorted(tree, first)
                length = np.where(seen >= RESOLUTION, seen * (self.rows / len(tree)), length / 2)
                total[:, bits] += length
        return total

    def prefix_lengths(self, run_lengths: np.ndarray, wanted: float) -> np.ndarray:
        """Where each query stops: the longest prefix with enough candidates, none if these add up to all vectors."""
        bits = np.maximum((run_lengths >= wanted).sum(axis=1) - 1, 0)
        return np.where(run_lengths[np.arange(len(bits)), bits] >= self.rows, 0, bits)


def _blocks(pieces: np.ndarray, is_query: bool, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per piece with the bytes of its rows."""
    order = np.argsort(pieces, kind="stable")
    found, starts = np.unique(pieces[order], return_index=True)
    groups = np.split(order, starts[1:])
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([is_query] * len(found), pa.bool_()),
         *(pa.array([c[g].tobytes() for g in groups], pa.binary()) for c in columns)], ["piece", "is_query", "ids", "strings", "bits", "vectors"])


BLOCKS = "piece int, is_query boolean, ids binary, strings binary, bits binary, vectors binary"


def _planted(forest: Forest, dims: int):
    """Vectors to the piece of each tree where they stand."""
    def plant(batches: Batches) -> Batches:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), dims).astype(np.float64)
            exact = matrix(batch.column(1), dims)
            for tree, (strings, cuts) in enumerate(zip(hash_strings(vectors, forest.planes, ids), forest.cuts)):
                pieces = tree * (len(cuts) + 1) + np.searchsorted(cuts, strings, "right")
                yield _blocks(pieces, False, ids, strings, np.empty((len(ids), 0), np.uint8), exact)
    return plant


def _sent(forest: Forest, dims: int, wanted: float):
    """Queries to all pieces that hold a part of their runs."""
    def send(batches: Batches) -> Batches:
        for batch in batches:
            keys, exact = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1), matrix(batch.column(2), dims)
            strings = hash_strings(exact.astype(np.float64), forest.planes)
            bits = forest.prefix_lengths(forest.run_lengths(strings), wanted)
            for tree, (own, cuts) in enumerate(zip(strings, forest.cuts)):
                rows = np.arange(len(own)) if tree == 0 else np.flatnonzero(bits)
                first, last = (np.searchsorted(cuts, x, "right") for x in prefix_range(own[rows], bits[rows]))
                rows = np.repeat(rows, last - first + 1)
                if len(rows):
                    within = np.arange(len(rows)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
                    pieces = tree * (len(cuts) + 1) + np.repeat(first, last - first + 1) + within
                    yield _blocks(pieces, True, keys[rows], own[rows], bits[rows].astype(np.uint8), exact[rows])
    return send


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query the ids and scores of its ``k`` best among ``vectors[start:end]``, ties to smaller ids."""
    order = np.argsort(starts, kind="stable")
    step = max(CELLS // max(len(vectors), 1), 1)
    for rows in (order[i:i + step] for i in range(0, len(order), step)):
        low, high = starts[rows].min(), ends[rows].max()
        if low >= high:
            continue
        scores = queries[rows] @ vectors[low:high].T
        places = np.arange(low, high)
        scores[(places < starts[rows, None]) | (places >= ends[rows, None])] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(rows), -np.inf)
        slack = 1e-9 * np.abs(scores).max(axis=1, initial=0, where=np.isfinite(scores))
        row, column = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = (queries[rows[row]] * vectors[low + column]).sum(axis=1)  # the same for equal vectors, wherever they stand
        found = ids[low + column]
        ranked = np.lexsort((found, -exact, row))
        for part in np.split(ranked, np.flatnonzero(np.diff(row[ranked])) + 1):
            if len(part):
                yield rows[row[part[0]]], found[part[:k]], exact[part[:k]]


def _searched(dims: int, width: int, k: int):
    """The best of every piece for the queries sent to it; a piece's vectors come before its queries."""
    def search(batches: Batches) -> Batches:
        piece, parts, index = None, [], None
        for batch in batches:
            for number, is_query, ids, strings, bits, raw in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = np.frombuffer(raw, f"f{width}").reshape(-1, dims)
                if number != piece:
                    piece, parts, index = number, [], None
                if not is_query:
                    parts.append((np.frombuffer(strings, np.uint64), np.frombuffer(ids, np.int64), vectors))
                    continue
                if not parts:
                    continue
                if index is None:
                    joined = [np.concatenate(x) for x in zip(*parts)]
                    order = np.lexsort(joined[1::-1])
                    once = np.ones(len(order), dtype=bool)  # rows repeated with their id
                    once[1:] = (np.diff(joined[0][order]) != 0) | (np.diff(joined[1][order]) != 0)
                    index = [x[order[once]] for x in joined]
                    index[2] = index[2].astype(np.float64)
                first, last = prefix_range(np.frombuffer(strings, np.uint64), np.frombuffer(bits, np.uint8))
                starts, ends = np.searchsorted(index[0], first), np.searchsorted(index[0], last, "right")
                keys = np.frombuffer(ids, np.int64).reshape(-1, 2)
                found = list(best(vectors.astype(np.float64), index[2], index[1], starts, ends, k))
                if found:
                    rows = [row for row, _, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[rows, 0]), pa.array(keys[rows, 1]), pa.array([x.tolist() for _, x, _ in found], pa.list_(pa.int64())),
                         pa.array([x.tolist() for _, _, x in found], pa.list_(pa.float64()))], ["a", "b", "ids", "scores"])
    return search


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query over all pieces, best first, from one shuffle by query."""
    rows = (found.repartition("a", "b").select("a", "b", F.inline(F.arrays_zip("ids", "scores")))
            .groupBy("a", "b", F.col("ids").alias("id")).agg(F.max("scores").alias("score")))
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("score"), "id"))
    return (rows.withColumn("place", place).where(F.col("place") <= k)
            .groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("nearest")))


def _without_crowds(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` with no more than the ``k`` smallest ids of each vector."""
    crowds = stored(rows.groupBy("a", "b").count().where(F.col("count") > k).select("a", "b"))
    if crowds.isEmpty():
        return rows
    place = F.dense_rank().over(Window.partitionBy("a", "b").orderBy("id"))
    last = (rows.select("a", "b", "id").join(few(crowds), ["a", "b"]).withColumn("place", place).where(F.col("place") <= k)
            .groupBy("a", "b").agg(F.max("id").alias("last")))
    return (rows.join(few(stored(last)), ["a", "b"], "left").where(F.col("last").isNull() | (F.col("id") <= F.col("last")))
            .select(*rows.columns))


def _wanted(forest: Forest, candidates: DataFrame, trials: pa.Table, k: int, recall: float, dims: int) -> float:
    """The fewest candidates with which the trial queries find ``recall`` of their true neighbours."""
    queries = matrix(trials["vector"].combine_chunks(), dims).astype(np.float64)
    own_ids, strings = trials["id"].to_numpy(), hash_strings(queries, forest.planes)

    def shared_bits(batches: Batches) -> Batches:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), dims).astype(np.float64)
            others = hash_strings(vectors, forest.planes)
            place = {x: i for i, x in enumerate(ids.tolist())}
            everything = np.zeros(len(queries), int), np.full(len(queries), len(ids))
            for row, found, scores in best(queries, vectors, ids, *everything, k + 1):
                differ = (others[:, [place[x] for x in found.tolist()]] ^ strings[:, row, None]).astype(np.float64)
                bits = np.where(differ == 0, BITS, 63 - np.floor(np.log2(np.maximum(differ, 1)))).max(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(found), pa.int32()), pa.array(found), pa.array(scores), pa.array(bits.astype(np.int32))],
                                                 ["trial", "id", "score", "bits"])

    pairs = candidates.select("id", "vector").mapInArrow(shared_bits, "trial int, id long, score double, bits int")
    place = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "id"))
    true = pairs.withColumn("place", place).where(F.col("place") <= k + 1).select("trial", "id", "bits").toArrow()
    trial, bits = true["trial"].to_numpy(), true["bits"].to_numpy()
    others = true["id"].to_numpy() != own_ids[trial]
    lengths = forest.run_lengths(strings)
    wanted = float(k)
    while wanted < forest.rows and (bits >= forest.prefix_lengths(lengths, wanted)[trial])[others].mean() < recall:
        wanted *= 1.1
    return wanted


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, dims: int = 64, seed: int = 11,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product found for every row where ``is_query``."""
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    rows = (vectors.where(usable(vector, dims) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.xxhash64(vector).alias("a"),
                    F.xxhash64(F.lit(seed), vector).alias("b"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    queries, candidates = rows.where("is_query"), _without_crowds(rows, k + 1)
    n = candidates.count()
    shuffled = F.xxhash64("id", F.lit(seed))
    sample = candidates.where(F.pmod(shuffled, F.lit(1 << 30)) < F.lit(int((1 << 30) * min(SAMPLE / max(n, 1), 1)))).select("id", "vector").toArrow()
    trials = queries.orderBy(shuffled).limit(TRIALS).select("id", "vector").toArrow()
    if not (len(sample) and len(trials)):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pieces = max(-(-n // PIECE_ROWS), spark.sparkContext.defaultParallelism)
    forest = Forest(matrix(sample["vector"].combine_chunks(), dims).astype(np.float64), sample["id"].to_numpy(), n, pieces, seed)
    wanted = _wanted(forest, candidates, trials, k, recall, dims)
    width = 8 if "double" in vectors.schema[vector_col].dataType.simpleString() else 4
    planted = candidates.select("id", "vector").mapInArrow(_planted(forest, dims), BLOCKS)

    def search(left: DataFrame, wanted: float) -> DataFrame:
        sent = left.select("a", "b", "vector").distinct().mapInArrow(_sent(forest, dims, wanted), BLOCKS)
        blocks = planted.unionByName(sent).repartition("piece").sortWithinPartitions("piece", "is_query")
        return stored(_merged(blocks.mapInArrow(_searched(dims, width, k + 1), "a long, b long, ids array<long>, scores array<double>"), k + 1))

    found = search(queries, wanted)
    while wanted < n:  # queries that found too few give up more of their prefixes
        full = found.where(F.size("nearest") >= min(k + 1, n)).select("a", "b")
        left = queries.join(full, ["a", "b"], "left_anti")
        if left.isEmpty():
            break
        wanted *= 16
        found = stored(found.join(full, ["a", "b"], "left_semi").unionByName(search(left, wanted)))
    others = F.slice(F.filter("nearest", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("id").alias("query_id"), "a", "b").distinct().join(found, ["a", "b"])
            .select("query_id", F.posexplode(others).alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.score").alias("score")))
