"""The corpus pipeline as a whole, and the digests of benchmark leaks and secrets, against plain code.

All texts, credentials included, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from panelspark.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"question{i}" for i in range(12))
SECRET = "password = hunter2hunter2"


def _words(pick, n):
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """30 clean documents, then a copy, a near copy, a short text, a leak, a secret, a null and an empty text."""
    pick = random.Random(6)
    texts = [_words(pick, 200) for _ in range(30)]
    texts += [texts[3], " ".join("other" if i == 90 else w for i, w in enumerate(texts[4].split())), "too short", f"{_words(pick, 80)} {PASSAGE.upper()} {_words(pick, 80)}",
              f"{_words(pick, 90)} {SECRET} {_words(pick, 90)}", None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "a", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = [("q2", PASSAGE), ("q10", PASSAGE), ("short", "question3 question4"), ("none", None), ("other", "never seen here")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_leaks_name_their_items(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert set(found) == set(range(len(texts)))
    leak = found[33]
    assert (leak.n_words, leak.n_hit, leak.n_items, leak.contaminated) == (172, 12, 3, True)
    assert leak.items_sha256 == hashlib.sha256(b"q10,q2,short").hexdigest()
    assert not any(r.contaminated or r.n_hit or r.n_items for i, r in found.items() if i != 33)
    assert found[35].n_words == 0 and found[0].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_secrets_are_listed_by_place(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    match = re.search(re.escape(SECRET), texts[34])
    span = f"assign:{match.start()}:{match.end()}"
    assert (found[34].n_assign, found[34].n_access, found[34].n_hex, found[34].spans) == (1, 0, 0, span)
    assert found[34].base_sha256 == hashlib.sha256(span.encode()).hexdigest()
    assert all(r.spans == "" and r.n_assign == 0 for i, r in found.items() if i != 34) and len(found) == len(texts)
