"""Passages that occur in several documents, found by content-defined chunks.

A gear hash rolls over the bytes of each text; where it falls below a limit, a chunk
ends. Cuts depend on the few bytes before them only, so text inserted further up moves them
along and the same passage gives the same chunks wherever it stands. Chunks are
deduplicated by digest: the document of smallest id owns a chunk, and every other
occurrence points to it. Chunks of one document that point to the same owner at the same
shift belong together; both texts are then compared along that shift, which gives the
passages to the word and drops chance matches.

Runs of neighbouring chunks, most of a passage long, are deduplicated in the same way. Where
many documents hold single lines of a passage, those that hold all of it still meet.

The occurrences of a digest are read as a stream of sorted rows, so a passage that a
third of all documents share takes constant memory and one row per document.

Defined cases: null and empty texts have no passages; repeats inside one document are
left alone; rows of one id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.sizing import few
from panelspark.llm.words import hashed_runs, mix, utf8
from panelspark.session import ensure_checkpoint_dir

MIN_WORDS = 50
CUT_EVERY = 12  # a cut is proposed after this many bytes on average, and taken
CUT_APART = 10  # where none was proposed this many bytes before
LEAST_CHUNK = 20
LEAST_MATCH = 36
SIZE_BITS = 12  # a chunk's start and size travel as one number; a size only has to tell if it reaches LEAST_MATCH
MOST_SIZE = (1 << SIZE_BITS) - 1

# A pseudo-random number for each byte value.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def cuts(raw: np.ndarray) -> np.ndarray:
    """Where chunks of ``raw`` end, the end of the text included."""
    rolled = GEAR[raw]
    for width in (1, 2, 4, 8):  # h = 2 h + GEAR[byte] over the last 16 bytes, summed by doubling
        rolled[width:] += rolled[:-width] << np.uint16(width)
    proposed = np.flatnonzero(rolled < 65536 // CUT_EVERY) + 1
    apart = np.diff(proposed, prepend=-CUT_APART) >= CUT_APART
    found = proposed[apart]
    return found if len(found) and found[-1] == len(raw) else np.append(found, len(raw))


def chunks(text: bytes, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and length of the chunks of ``text`` that are long enough to tell something, and of runs of chunks.

    A run starts at each chunk and takes all that end within ``run_words`` words.
    """
    if not text:
        return (np.empty(0, dtype=np.int64),) * 3
    raw = np.frombuffer(text, dtype=np.uint8)
    ends = cuts(raw)
    starts = np.concatenate(([0], ends[:-1]))
    spaces = np.searchsorted(np.flatnonzero(raw == 32), np.append(starts, len(raw)))
    last = np.searchsorted(spaces[1:], spaces[:-1] + run_words, "right") - 1
    told = ends - starts >= LEAST_CHUNK
    run = (spaces[:-1] + run_words <= spaces[-1]) & (last > np.arange(len(ends)))
    starts, ends = np.concatenate((starts[told], starts[run])), np.concatenate((ends[told], ends[last[run]]))
    return hashed_runs(raw, starts, ends).view(np.int64), starts, ends - starts


def plain(text: bytes) -> bytes:
    """The lower-cased words of ``text``, a space between them: copies are often reflowed."""
    return b" ".join(text.lower().split())


def _compressed(texts: DataFrame) -> DataFrame:
    """``id`` and the plain text of each row, compressed once for all the shuffles that it goes through."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([zlib.compress(plain(t)) for t in utf8(batch, "text")], pa.binary())],
                                             ["id", "text"])

    return texts.select("id", "text").mapInArrow(pack, "id long, text binary")


def common_passages(text: bytes, other: bytes, shift: int, min_words: int) -> list[tuple[int, int, int]]:
    """The passages of plain ``text`` that plain ``other`` holds ``shift`` bytes earlier.

    Each is its first word in ``text``, in ``other``, and its number of words, all of them whole in both.
    """
    low, high = max(shift, 0), min(len(text), len(other) + shift)
    if high - low < 2 * min_words - 1:
        return []
    a = np.frombuffer(text, dtype=np.uint8)
    b = np.frombuffer(other, dtype=np.uint8)
    same = np.concatenate(([False], a[low:high] == b[low - shift:high - shift], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1]) + low

    def edge(raw: np.ndarray, at: int) -> bool:  # no word goes on across ``at``
        return at in (0, len(raw)) or raw[at - 1] == 32 or raw[at] == 32

    found = []
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start < 2 * min_words - 1:
            continue
        spaces = np.flatnonzero(a[start:end] == 32) + start
        begins = np.concatenate(([start] if edge(a, start) and edge(b, start - shift) and a[start] != 32 else [], spaces + 1))
        begins = begins[begins < end].astype(np.int64)
        cut_off = not (edge(a, end) and edge(b, end - shift)) and a[end - 1] != 32
        words = len(begins) - int(cut_off)
        if words >= min_words:
            found.append((int((a[:begins[0]] == 32).sum()), int((b[:begins[0] - shift] == 32).sum()), words))
    return found


def passages(text: bytes, other: bytes, shifts: list[dict], min_words: int) -> list[tuple[int, int, int]]:
    """The passages along all ``shifts``, each stretch of ``text`` once.

    The shifts with most in common come first. One whose matched chunks, from ``first`` to ``last``, all lie inside a passage
    already found is not compared: in a text of equal lines every line matches every other.
    """
    found: list[tuple[int, int, int]] = []
    covered: list[tuple[int, int]] = []
    spaces = np.flatnonzero(np.frombuffer(b" " + text, dtype=np.uint8) == 32)
    for shift in sorted(shifts, key=lambda x: (-x["size"], abs(x["shift"]), x["shift"])):
        if any(start <= shift["first"] and shift["last"] < end for start, end in covered):
            continue
        for start, at, words in common_passages(text, other, shift["shift"], min_words):
            found.append((start, at, words))
            covered.append((int(spaces[start]), int(spaces[start + words]) if start + words < len(spaces) else len(text)))
    return found


def _chunk_rows(docs: DataFrame, run_words: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks(plain(t), run_words) for t in utf8(batch, "text")]
            if found:
                ids = np.repeat(np.array(batch.column(0).to_pylist(), dtype=np.int64), [len(f[0]) for f in found])
                digests, starts, sizes = (np.concatenate([f[i] for f in found]) for i in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (digests, ids, starts << SIZE_BITS | np.minimum(sizes, MOST_SIZE))],
                                                 ["digest", "id", "place"])

    return docs.mapInArrow(cut, "digest long, id long, place long")


def _later_occurrences(rows: DataFrame) -> DataFrame:
    """Chunks that a document of smaller id holds too: ``id, owner, shift, size`` and ``start``.

    Each one is paired with the first holder and with the one just before it, since
    the first may hold an edited form of the passage.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, owner, place, before, before_place = None, 0, 0, 0, 0
        for batch in batches:
            digest, ids, packed = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            start, size = packed >> SIZE_BITS, packed & MOST_SIZE
            if not len(digest):
                continue
            fresh = np.concatenate(([digest[0] != last], digest[1:] != digest[:-1]))
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(digest)), -1))
            first, first_at = np.where(at >= 0, ids[at], owner), np.where(at >= 0, start[at], place)
            near, near_at = np.concatenate(([before], ids[:-1])), np.concatenate(([before_place], start[:-1]))
            last, owner, place, before, before_place = digest[-1], first[-1], first_at[-1], ids[-1], start[-1]
            from_first = first != ids
            from_near = ~fresh & (near != ids) & (near != first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((x[from_first], y[from_near]))) for x, y in
                 ((ids, ids), (first, near), (start - first_at, start - near_at), (size, size), (start, start))],
                ["id", "owner", "shift", "size", "start"])

    return (rows.repartition("digest").sortWithinPartitions("digest", "id", "place")
            .mapInArrow(match, "id long, owner long, shift long, size long, start long"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that a document of smaller id holds too.

    Gives the document's id, ``other_<id>`` (the one that holds it too), ``start`` and ``other_start`` (the passage's first
    word in each, from 0) and ``n_words``. Case of ASCII letters and the kind of blanks don't matter.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shifts = (_later_occurrences(_chunk_rows(texts, min_words * 3 // 4)).groupBy("id", "owner", "shift")
              .agg(F.sum("size").alias("size"), F.min("start").alias("first"), F.max("start").alias("last"))
              .where(F.col("size") >= LEAST_MATCH).groupBy("id", "owner")
              .agg(F.collect_list(F.struct("size", "shift", "first", "last")).alias("shifts")).checkpoint())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, owner, moved, text, other in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                                         utf8(batch, "text"), utf8(batch, "owner_text")):
                text, other = zlib.decompress(text), zlib.decompress(other)
                rows += [(doc_id, owner, *passage) for passage in passages(text, other, moved, min_words)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)

    names = [id_col, f"other_{id_col}", "start", "other_start", "n_words"]
    later = _compressed(texts.join(few(shifts.select("id").distinct()), "id", "left_semi"))
    owners = (_compressed(texts.join(few(shifts.select(F.col("owner").alias("id")).distinct()), "id", "left_semi"))
              .select(F.col("id").alias("owner"), F.col("text").alias("owner_text")))
    return (shifts.join(later, "id").join(owners, "owner").select("id", "owner", "shifts", "text", "owner_text")
            .mapInArrow(compare, ", ".join(f"`{n}` long" for n in names)).distinct())
