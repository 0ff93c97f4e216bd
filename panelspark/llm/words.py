"""Words of a UTF-8 text as arrays: where each starts and ends, and a 64-bit hash of it.

Texts are handled as bytes. Lower-casing touches A-Z only, and both word classes
below are stated over ASCII, so no byte of a longer character is ever split off.
All work on one text is a fixed number of array passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Everything but the blanks U+0020 and U+0009 to U+000D.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[32, 9, 10, 11, 12, 13]] = False

# Digits, lower-case ASCII letters, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_EMPTY = np.empty(0, dtype=np.uint64)
_KEPT = 1 << 17
_powers = {base: np.cumprod(np.full(_KEPT, base)) for base in (_BASE, _INVERSE)}


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(base: np.uint64, n: int) -> np.ndarray:
    return _powers[base][:n] if n <= _KEPT else np.cumprod(np.full(n, base))


def hashed_runs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each run, wherever in ``raw`` it stands.

    A running total of bytes times powers of an odd base gives every run's total as one
    difference; the inverse power of its start then takes its place out of it.
    """
    totals = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers_to(_BASE, len(raw)), out=totals[1:])
    return mix((totals[ends] - totals[starts]) * _powers_to(_INVERSE, len(raw))[starts])


def hashed_words(text: bytes, letters: np.ndarray = VISIBLE) -> Words:
    """The lower-cased words of ``text``: maximal runs of the bytes marked in ``letters``."""
    if not text:
        return Words(_EMPTY, _EMPTY, _EMPTY)
    raw = np.frombuffer(text.translate(LOWER.tobytes()), dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = letters[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(_EMPTY, _EMPTY, _EMPTY)
    return Words(hashed_runs(raw, starts, ends), starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; empty when there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return _EMPTY
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return _EMPTY
    found = np.sort(windows(hashes, min(width, len(hashes))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as bytes, null as empty."""
    return [x or b"" for x in batch.column(batch.schema.get_field_index(name)).cast(pa.binary()).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of at most ``rows``, so that what a task derives from long texts at once stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
