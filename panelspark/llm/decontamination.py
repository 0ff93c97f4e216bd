"""Finding and removing passages of benchmark items in training documents.

The windows of consecutive benchmark words form a hash set that is broadcast to
every task. A task hashes the word windows of each document as arrays, looks
them up, and compares the words of every hit with the benchmark's own, so a
chance hash match never counts. An item shorter than a window is one window.

The set is broadcast only up to ``block_windows`` entries. A larger benchmark is
split into blocks of that size by window hash, and the documents are scanned once for each block.

Defined cases: null and empty texts have no words and are never contaminated;
items without words match nothing; items without an id mark words as hit but are
not named; repeated rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.stored import stored
from panelspark.llm.words import ALPHANUMERIC, LOWER, hashed_words, utf8, windows
from panelspark.session import ensure_checkpoint_dir

WIDTH = 10
BLOCK_WINDOWS = 1_000_000


def _plain(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    lowered = LOWER[np.frombuffer(text, dtype=np.uint8)].tobytes()
    return b" ".join(lowered[a:b] for a, b in zip(starts, ends))


class WindowIndex:
    """Benchmark windows by length, hash and exact words, with the items they come from."""

    def __init__(self, rows: list[tuple[int, bytes, list[str]]]):
        self.items = {words: ids for _, words, ids in rows}
        self.hashes: dict[int, np.ndarray] = {}
        self.seen: dict[int, np.ndarray] = {}
        by_length: dict[int, list[int]] = {}
        for length, words, _ in rows:
            by_length.setdefault(length, []).append(int(windows(hashed_words(words, ALPHANUMERIC).hashes, length)[0]))
        for length, hashes in by_length.items():
            self.hashes[length] = np.unique(np.array(hashes, dtype=np.uint64))
            self.seen[length] = np.zeros(1 << 20, dtype=bool)
            self.seen[length][self.hashes[length] >> np.uint64(44)] = True

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, set[str]]:
        """Word starts and ends, a mark for each word inside a benchmark window, and the items hit."""
        found = hashed_words(text, ALPHANUMERIC)
        hit, items = np.zeros(len(found.hashes), dtype=bool), set()
        for length, known in self.hashes.items():
            runs = windows(found.hashes, length)
            maybe = np.flatnonzero(self.seen[length][runs >> np.uint64(44)])
            if not len(maybe):
                continue
            at = np.minimum(np.searchsorted(known, runs[maybe]), len(known) - 1)
            for i in maybe[known[at] == runs[maybe]]:
                words = _plain(text[found.starts[i]:found.ends[i + length - 1]],
                               found.starts[i:i + length] - found.starts[i], found.ends[i:i + length] - found.starts[i])
                if words in self.items:
                    hit[i:i + length] = True
                    items.update(self.items[words])
        return found.starts, found.ends, hit, items


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """Distinct windows with their length and the ids (as text) of the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch, "text")):
                words = _plain(text, *hashed_words(text, ALPHANUMERIC)[1:]).split(b" ") if text else []
                words = [] if words == [b""] else words
                size = min(width, len(words))
                rows += [(item, size, b" ".join(words[i:i + size])) for i in range(len(words) - size + 1) if size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([r[2] for r in rows], pa.binary())], ["item", "length", "words"])

    texts = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(cut, "item string, length int, words binary")
            .groupBy("length", "words").agg(F.collect_set("item").alias("items")))


def benchmark_index(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                    width: int = WIDTH, block_windows: int = BLOCK_WINDOWS) -> list[Broadcast]:
    """The benchmark's windows as broadcast blocks of about ``block_windows`` entries; none for no words."""
    spark = benchmark.sparkSession
    found = _benchmark_windows(benchmark, item_col, text_col, width)
    total = found.count()
    blocks = -(-total // block_windows)
    out = []
    for k in range(blocks):
        part = found if blocks == 1 else found.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k)
        rows = [(r["length"], bytes(r["words"]), r["items"]) for r in part.toLocalIterator()]
        if rows:
            out.append(spark.sparkContext.broadcast(WindowIndex(rows)))
    return out


def _scan(docs: DataFrame, index: Broadcast | None) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value if index else WindowIndex([])
        for batch in batches:
            rows = []
            for text in utf8(batch, "text"):
                starts, ends, hit, items = known.find(text)
                rows.append((len(hit), int(hit.sum()), sorted(items), starts[hit], ends[hit]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.list_(pa.string())),
                 pa.array([r[3].astype(np.int64) for r in rows], pa.list_(pa.int64())),
                 pa.array([r[4].astype(np.int64) for r in rows], pa.list_(pa.int64()))],
                ["id", "n_words", "n_hit", "items", "hit_starts", "hit_ends"])

    return docs.mapInArrow(scan, f"id {kind}, n_words long, n_hit long, items array<string>, "
                                 "hit_starts array<long>, hit_ends array<long>")


def report(docs: DataFrame, index: list[Broadcast], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, its words, the words inside benchmark passages with their byte offsets, and the item ids.

    ``items`` is sorted as strings.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if len(index) <= 1:
        return _scan(texts, index[0] if index else None)
    # rows are numbered once for all scans, since ids may be null or repeat
    texts = stored(texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"))
    scans = _scan(texts, index[0])
    for block in index[1:]:
        scans = scans.unionByName(_scan(texts, block))

    def joined(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    return (scans.groupBy("id").agg(F.max("n_words").alias("n_words"), joined("items"), joined("hit_starts"),
                                    joined("hit_ends"))
            .select("id.id", "n_words", F.size("hit_starts").cast("long").alias("n_hit"), "items", "hit_starts", "hit_ends"))


def items_digest(items: Column) -> Column:
    """Hex SHA-256 of the sorted item ids, joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)


def without_spans(text: bytes, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> bytes:
    """``text`` with every run of hit words cut out, from the run's first letter to its last."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    kept, at = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]])


def remove(docs: DataFrame, index: list[Broadcast], text_col: str = "text", unit: str = "document") -> DataFrame:
    """``docs`` without its contaminated documents, or (``unit="span"``) with the passages cut out of them."""
    if unit not in ("document", "span"):
        raise ValueError(f"unit must be document or span, not {unit!r}")
    at = docs.columns.index(text_col)

    def cleaned(block: Broadcast):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = batch.column(at).cast(pa.binary()).to_pylist()
                found = [block.value.find(x or b"") for x in raw]
                if unit == "document":
                    yield batch.filter(pa.array([not hit.any() for _, _, hit, _ in found], pa.bool_()))
                    continue
                texts = [without_spans(x, *f[:3]) if x and f[2].any() else x for x, f in zip(raw, found)]
                columns = list(batch.columns)
                columns[at] = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        return clean

    for k, block in enumerate(index):
        if k:  # one block in a worker's memory at a time
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.mapInArrow(cleaned(block), docs.schema)
    return docs
