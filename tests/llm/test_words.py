"""Cutting batches of texts into pieces."""

from __future__ import annotations

import pyarrow as pa

from panelspark.llm.words import pieces, utf8


def test_pieces_hold_few_rows_and_all_of_them():
    texts = [f"text {i}" if i % 7 else None for i in range(1203)]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.string())], ["text"]) for part in (texts[:1101], texts[1101:], [])]
    got = list(pieces(batches))
    assert max(p.num_rows for p in got) <= 500
    assert [t for p in got for t in utf8(p, "text")] == [(t or "").encode() for t in texts]
