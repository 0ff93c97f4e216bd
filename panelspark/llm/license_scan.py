"""Licences stated in documents, by comparing passages with licence templates.

A passage is any run of words, wherever it starts and ends. It is compared with a template by the Dice coefficient
over distinct pairs of neighbouring words, in lower case and without punctuation. A passage
that reaches the threshold holds a least number of the template's pairs, so only templates of which a text has
that many are tried, and only where they are dense enough. There the best passage is the
stretch of greatest sum, where known pairs count for it and others against it.

Where passages of several licences overlap, the one that explains most of the words counts.

Documents are judged where they are read; nothing is shuffled.

Defined cases: null and empty texts state no licence; a text of one word has no word pairs
and matches nothing; a licence stated several times counts once, with its best score.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.license_texts import TEMPLATES
from panelspark.llm.words import ALPHANUMERIC, hashed_words, utf8, windows

THRESHOLD = 0.8


def word_pairs(text: bytes) -> np.ndarray:
    return np.unique(windows(hashed_words(text, ALPHANUMERIC).hashes, 2))


class Matcher:
    """Licence templates, ready to be compared with passages."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        found = [(name, word_pairs(text.encode())) for name, texts in templates.items() for text in texts]
        self.names = [name for name, _ in found]
        self.sizes = np.array([len(pairs) for _, pairs in found])
        self.known = np.unique(np.concatenate([pairs for _, pairs in found]))
        self.holds = np.stack([np.isin(self.known, pairs) for _, pairs in found])
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.known >> np.uint64(48)] = True
        self.least_shared = self.sizes * threshold / (2 - threshold) - 1e-9  # where a passage holds nothing else

    def _passage(self, pairs: np.ndarray, hit: np.ndarray, size: int) -> tuple[float, int, int, int]:
        """Score, shared pairs, start and end of the passage of ``pairs`` most like a template of ``size`` pairs."""
        weight = np.zeros(len(pairs))
        first = np.unique(pairs, return_index=True)[1]
        weight[first] = 2.0 * hit[first] - self.threshold
        sums = np.concatenate(([0.0], np.cumsum(weight)))
        end = int(np.argmax(sums - np.minimum.accumulate(sums)))
        start = int(np.argmin(sums[:end + 1]))
        own, at = np.unique(pairs[start:end], return_index=True)
        shared = int(hit[start:end][at].sum())
        return 2 * shared / (len(own) + size), shared, start, end

    def _passages(self, pairs: np.ndarray, at: np.ndarray, which: np.ndarray, template: int) -> Iterator[tuple[float, int, int, int]]:
        """The passages like ``template``, given where ``pairs`` are known ones, and which."""
        size, least = int(self.sizes[template]), self.least_shared[template]
        width = int(size * (2 / self.threshold - 1)) + 1  # no longer passage reaches the threshold
        mine = self.holds[template][which]
        at, which = at[mine], which[mine]
        order = np.argsort(which, kind="stable")
        before = np.full(len(at), -1)
        again = which[order[1:]] == which[order[:-1]]
        before[order[1:][again]] = at[order[:-1][again]]
        # distinct pairs of the template within ``width`` from each place on
        n = len(pairs) + 1
        shared = np.cumsum(np.bincount(np.maximum(before + 1, np.maximum(at - width + 1, 0)), minlength=n) - np.bincount(at + 1, minlength=n))
        hit = np.zeros(len(pairs), dtype=bool)
        hit[at] = True
        dense, place = np.flatnonzero(shared >= least), 0
        while (k := np.searchsorted(dense, place)) < len(dense):
            start = int(dense[k])
            start += int(np.argmax(shared[start:start + width]))
            score, common, first, last = self._passage(pairs[start:start + width], hit[start:start + width], size)
            if score >= self.threshold:
                yield score, common, start + first, start + last
            place = start + (last if score >= self.threshold else max(1, width // 4))

    def licences(self, text: bytes) -> dict[str, float]:
        """Each licence that ``text`` states, with its best score."""
        pairs = windows(hashed_words(text, ALPHANUMERIC).hashes, 2)
        at = np.flatnonzero(self.seen[pairs >> np.uint64(48)])
        which = np.minimum(np.searchsorted(self.known, pairs[at]), len(self.known) - 1)
        real = self.known[which] == pairs[at]
        at, which = at[real], which[real]
        if len(at) < self.least_shared.min():
            return {}
        enough = np.flatnonzero(self.holds[:, np.unique(which)].sum(1) >= self.least_shared)
        found = [(score * shared, score, self.names[t], first, last) for t in enough
                 for score, shared, first, last in self._passages(pairs, at, which, t)]
        kept: list[tuple[float, float, str, int, int]] = []
        for x in sorted(found, key=lambda x: (-x[0], x[2])):
            if all(x[2] == y[2] or x[4] <= y[3] or y[4] <= x[3] for y in kept):
                kept.append(x)
        best: dict[str, float] = {}
        for _, score, name, _, _ in kept:
            best[name] = max(score, best.get(name, 0.0))
        return best


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Per document its id and ``licences``: name and score of each licence found, best first."""
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, threshold)
        for batch in batches:
            found = [[{"licence": name, "score": score} for name, score in sorted(best.items(), key=lambda x: (-x[1], x[0]))]
                     for best in map(matcher.licences, utf8(batch, "text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())])))],
                ["id", "licences"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, licences array<struct<licence:string,score:double>>").withColumnRenamed("id", id_col))
