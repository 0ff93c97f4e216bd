"""Finding and masking secrets in documents through a trigram inverted index.

Each rule is a regular expression with a length test. From the expression comes a
Boolean query over trigrams that any match must contain. A task indexes each batch
of documents it reads: for every trigram that some query names, the sorted list of
the documents holding it. Lists are intersected and united as the query says,
and only the remaining candidates are searched with the expression. Rules without a
mandatory trigram search every document. Indexes stay in their task, so nothing is
shuffled and a lost task is simply run again.

Defined cases: null and empty texts hold no secret; repeated rows are each
reported; matches of one rule never overlap, those of different rules may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.trigram_query import Query, trigram_query, trigrams
from panelspark.llm.words import LOWER, utf8


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int  # the part whose length is tested
    least: int


# A key goes from BEGIN to END whatever lies between, but not past the next BEGIN. Where END is missing, it goes on through
# header lines ("Proc-Type: ...") and base64; its line breaks may be escaped, as in JSON and source code.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?:[^-]++|-(?!----(?:BEGIN |END [A-Z ]*PRIVATE KEY-----)))*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s*\n|(?:\\+[rn])+)[A-Za-z][A-Za-z0-9-]*:[^\r\n\\]*)*[A-Za-z0-9+/=\s\\]*)")
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", PRIVATE_KEY, 0, 27),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
SPAN = "struct<kind:string,start:long,end:long>"


def _searchable(rule: Rule) -> re.Pattern:
    """The compiled expression; a bare repeated class takes its least length into the repeat, as runs are maximal."""
    bare = rule.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", rule.pattern)
    return re.compile(f"{rule.pattern[:-1]}{{{rule.least},}}" if bare else rule.pattern, re.ASCII)


class TrigramIndex:
    """Sorted positions of the texts that hold each of the given trigrams."""

    def __init__(self, texts: list[bytes], wanted: list[str], slot: np.ndarray):
        """``slot`` gives each three bytes their place in ``wanted``, from 1, or 0."""
        self.size = len(texts)
        lists: list[list[int]] = [[] for _ in wanted]
        for at, text in enumerate(texts):
            if len(text) > 2:
                raw = LOWER[np.frombuffer(text, dtype=np.uint8)].astype(np.uint32)
                found = slot[(raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]]
                for k in np.flatnonzero(np.bincount(found, minlength=1)[1:]):
                    lists[k].append(at)
        self.postings = {t: np.array(x, dtype=np.int64) for t, x in zip(wanted, lists)}

    def candidates(self, query: Query) -> np.ndarray:
        """Positions of the texts that satisfy ``query``; all of them for an empty one."""
        clauses = [reduce(np.union1d, [reduce(np.intersect1d, [self.postings[t] for t in trigrams(literal)])
                                       for literal in clause]) for clause in query]
        return reduce(np.intersect1d, clauses) if clauses else np.arange(self.size)


class Scanner:
    """All rules, ready to search batches of texts."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = [(order, rule, _searchable(rule), trigram_query(rule.pattern)) for order, rule in enumerate(rules)]
        self.wanted = sorted({t for *_, query in self.rules for clause in query for s in clause for t in trigrams(s)})
        self.slot = np.zeros(1 << 24, dtype=np.int32)
        self.slot[[int.from_bytes(t.encode(), "big") for t in self.wanted]] = np.arange(1, len(self.wanted) + 1)

    def spans(self, texts: list[bytes]) -> list[list[tuple[int, int, int, str]]]:
        """Per text its secrets as (start, rule order, end, kind), sorted; offsets count code points."""
        index = TrigramIndex(texts, self.wanted, self.slot)
        found: list[list[tuple[int, int, int, str]]] = [[] for _ in texts]
        decoded: dict[int, str] = {}
        for order, rule, search, query in self.rules:
            for at in index.candidates(query):
                text = decoded.get(at)
                if text is None:
                    text = decoded[at] = texts[at].decode("utf-8", "replace")
                for m in search.finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[at].append((m.start(), order, m.end(), rule.kind))
        return [sorted(x) for x in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document its id and ``secrets``: kind, start and end (exclusive) in code points, by start, then rule order."""
    kind = docs.schema[id_col].dataType.simpleString()
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, _, b, k in spans] for spans in scanner.spans(utf8(batch, "text"))]
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["id", "secrets"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, secrets array<{SPAN}>").withColumnRenamed("id", id_col))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: list[tuple[int, int, int, str]]) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, _, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by its kind; ``length_col``, if given, is set to the new length where text changed."""
    rules, at = tuple(rules), docs.columns.index(text_col)
    length_at = docs.columns.index(length_col) if length_col else None

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            raw = batch.column(at).cast(pa.binary()).to_pylist()
            changed = {i: masked(raw[i].decode("utf-8", "replace"), s)
                       for i, s in enumerate(scanner.spans([x or b"" for x in raw])) if s}
            columns = list(batch.columns)
            if changed:
                columns[at] = pa.array([changed[i].encode() if i in changed else x for i, x in enumerate(raw)],
                                       pa.binary()).cast(batch.schema.field(at).type)
                if length_at is not None:
                    old = columns[length_at]
                    columns[length_at] = pa.array([len(changed[i]) if i in changed else n
                                                   for i, n in enumerate(old.to_pylist())], old.type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
