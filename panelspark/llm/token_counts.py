"""Token counts of whole texts, with huge documents encoded in overlapping pieces by many tasks.

A text up to ``piece_chars`` is encoded at once. A longer one is cut into pieces that
overlap. Two neighbouring pieces are spliced inside their overlap, at a place where the
tokens of both are proven to be those of the whole text: no piece of the vocabulary
holds the two characters around the place side by side, so no merge ever crosses
it. Each piece counts its tokens between its two splices. Where an overlap has no such place, it is widened
until it has one, if need be to the end of the text.

The proof holds for byte-pair vocabularies whose normalizer leaves the text as it is;
for any other one the texts are encoded whole.

Defined cases: null and empty texts have no bytes and no tokens; repeated rows are
each counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.words import utf8

PIECE_CHARS = 65_536
OVERLAP_CHARS = 256
BLANK = "▁"  # how the vocabulary writes a space


class Encoder:
    """A sentencepiece model with the character pairs that its pieces hold side by side."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        probe = "Ａ  éé "  # forms that a normalizer would fold, and blanks that it would squeeze
        self.plain = self.model.normalize(probe) == BLANK + probe.replace(" ", BLANK)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def splice(self, text: str, start: int, end: int) -> int | None:
        """The first place in ``start..end`` that no token can cross."""
        spelled = text[start - 1:end + 1].replace(" ", BLANK)
        return next((start + i for i in range(len(spelled) - 1) if spelled[i:i + 2] not in self.joined), None)

    def pieces(self, text: str, size: int, overlap: int) -> Iterator[tuple[str, int, int]]:
        """Overlapping pieces of ``text``, each with the part (start, end) of it whose tokens it counts."""
        start = splice = 0
        while splice < len(text):
            place, width, end = None, overlap, min(splice + size, len(text))
            while place is None and end < len(text):
                width *= 2
                place = self.splice(text, end, min(end + width, len(text) - 1))
                if end + width >= len(text):
                    break
            stop = len(text) if place is None else place
            yield text[start:min(stop + overlap, len(text))], splice - start, stop - start
            # the next piece starts at an earlier proven place, so that its first tokens settle before the splice
            start, splice = max(stop - overlap, 0), stop

    def count_between(self, piece: str, start: int, end: int) -> int:
        """Tokens of ``piece`` from character ``start`` to ``end``, both proven splices or ends of the text."""
        encoded = self.model.encode(piece, return_type="proto")
        low, high = len(piece[:start].encode()), len(piece[:end].encode())
        begins = np.fromiter((p.begin for p in encoded.pieces), dtype=np.int64, count=len(encoded.pieces))
        return int(((begins >= low) & (begins < high)).sum())


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 piece_chars: int = PIECE_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8) and ``n_tokens``, without special tokens.

    ``model_file`` is read by the workers; it defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoder() -> Encoder:
        return Encoder(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            raw = utf8(batch, "text")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in raw], pa.int64()),
                 pa.array(own.count([x.decode("utf-8", "replace") for x in raw]), pa.int64())], ["id", "n_bytes", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            for row, doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch, "text")):
                text = raw.decode("utf-8", "replace")
                found = own.pieces(text, piece_chars, overlap_chars) if own.plain else [(text, 0, len(text))]
                for number, (piece, start, end) in enumerate(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row], pa.int64()), pa.array([doc_id], batch.column(1).type),
                         pa.array([0 if number else len(raw)], pa.int64()), pa.array([piece], pa.string()),
                         pa.array([start], pa.int64()), pa.array([end], pa.int64())],
                        ["row", "id", "n_bytes", "piece", "start", "end"])

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            tokens = [own.count_between(*x) for x in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             ["row", "id", "n_bytes", "n_tokens"])

    long = F.char_length("text") > piece_chars
    short = texts.where(~long).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    pieces = (texts.where(long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
              .mapInArrow(cut, f"row long, id {kind}, n_bytes long, piece string, start long, end long")
              .repartition(F.xxhash64("row", "start", "piece")))
    spliced = (pieces.mapInArrow(count_pieces, f"row long, id {kind}, n_bytes long, n_tokens long")
               .groupBy("row", "id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")).drop("row"))
    return short.unionByName(spliced).withColumnRenamed("id", id_col)
