"""Boolean trigram queries: what any text matching a regular expression must contain.

A query is an AND of clauses. A clause is an OR of literals, and a literal stands
for all its trigrams. Clauses come from the stretches of a pattern that can only
spell a few strings; anything else (classes, repeats, anchors) says nothing and
ends a stretch. An empty query means that the pattern has no mandatory trigram.
Everything is lower-cased, so queries hold for either case.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

MAX_STRINGS = 64

Query = list[frozenset[str]]


def _clause(strings: set[str]) -> Query:
    return [frozenset(strings)] if strings and min(map(len, strings)) >= 3 else []


def _spelled(items) -> set[str] | None:
    """All strings that a pattern part can match, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            part = _spelled(value[3])
        elif kind is op.BRANCH:
            parts = [_spelled(branch) for branch in value[1]]
            part = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 4:
            once = _spelled(value[2])
            part = None
            if once is not None and len(once) == 1:
                part = {s * n for s in once for n in range(value[0], value[1] + 1)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
            part = {chr(v).lower() for _, v in value}
        else:
            part = None
        if part is None or len(found) * len(part) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def _walk(items) -> Query:
    clauses: Query = []
    stretch = {""}
    for item in items:
        part = _spelled([item])
        if part is not None and len(stretch) * len(part) <= MAX_STRINGS:
            stretch = {a + b for a in stretch for b in part}
            continue
        clauses += _clause(stretch)
        stretch = part if part is not None else {""}
        if part is None and item[0] is op.SUBPATTERN:
            clauses += _walk(item[1][3])
        elif part is None and item[0] is op.MAX_REPEAT and item[1][0] > 0:
            clauses += _walk(item[1][2])
    return clauses + _clause(stretch)


def trigram_query(pattern: str) -> Query:
    """The clauses that every match of ``pattern`` satisfies."""
    return [clause for clause in _walk(_parser.parse(pattern)) if all(map(trigrams, clause))]


def trigrams(literal: str) -> list[str]:
    """Three characters each; those beyond ASCII are left out, since their other case has other bytes."""
    return [t for t in (literal[i:i + 3] for i in range(len(literal) - 2)) if t.isascii()]
