"""How filters overlap, and what each one removes wherever it stands in a chain.

Every document has a mask of the filters that it fails. Per part of the corpus the masks
are counted, at most one count for each combination, and the counts are put into a
decision diagram: one level per filter, each node leading to the documents that pass
and to those that fail, equal subtrees stored once. A chain of filters is the path on which all
pass, and what it leaves to a side is what that filter removes there. Another order needs no
new diagram: swapping two neighbouring levels rebuilds only the lower one, and a sequence of
such swaps leads through all orders.

The texts are read once. Copies are found by grouping digests, and joined back by digest and id
together, so that neither a text with countless copies nor a part with most documents is one task.

Defined cases: a null text is empty; a null part is the part named by the empty text;
a document with several labels counts as good, or toxic, if one of them says so; a null id is
nobody's copy and has no labels; rows repeated with their id are not copies of each other; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.stored import stored

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = r"[#$%&*|]"

# The filters in the order of their bits in a mask.
FILTERS = "ABCDE"  # short, repetitive, shouting, markup, copy
COPY = 1 << FILTERS.index("E")

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def _text_failures(text: Column) -> Column:
    """The mask of the filters that look at one text alone."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))

    def mask(found: Column) -> Column:
        fails = [F.size(found) < MIN_WORDS,
                 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found),
                 100 * capitals > MAX_CAPITAL_PERCENT * F.char_length(text),
                 text.rlike(MARKUP)]
        return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))

    return F.transform(F.array(words), mask)[0]  # the words are split once


def failure_masks(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``part, mask, good, toxic`` for every document: the filters that it fails, and its labels."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                                _text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")))
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("id")).select("digest", "id", F.lit(True).alias("first"))
    judged = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    return (narrow.join(firsts, ["digest", "id"], "left").join(judged, "id", "left")
            .select("part", (F.col("mask") + F.when(copy, COPY).otherwise(0)).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


class Diagram:
    """Counts of failure masks, one level per filter; ``levels[i]`` leads from each node to its (pass, fail) nodes."""

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int):
        self.totals: list[tuple[int, ...]] = []
        self.levels: list[dict[int, tuple[int, int]]] = [{} for _ in range(n_filters)]
        self.order = list(range(n_filters))
        nothing = (0,) * len(next(iter(counts.values())))
        leaves: dict[tuple[int, ...], int] = {}
        joined: list[dict[tuple[int, int], int]] = [{} for _ in range(n_filters)]

        def build(level: int, mask: int) -> int:
            if level == n_filters:
                count = counts.get(mask, nothing)
                if count not in leaves:
                    leaves[count] = self._new(count)
                return leaves[count]
            return self._node(level, build(level + 1, mask), build(level + 1, mask | 1 << level), joined[level])

        self.root = build(0, 0)

    def _new(self, total: tuple[int, ...]) -> int:
        self.totals.append(total)
        return len(self.totals) - 1

    def _node(self, level: int, passed: int, failed: int, joined: dict[tuple[int, int], int]) -> int:
        """The level's node with these two branches, made where there is none yet."""
        if (passed, failed) not in joined:
            node = self._new(tuple(map(sum, zip(self.totals[passed], self.totals[failed]))))
            joined[passed, failed] = node
            self.levels[level][node] = passed, failed
        return joined[passed, failed]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next. Nodes above and below stay, and so do the upper level's totals."""
        upper, lower, joined = self.levels[level], self.levels[level + 1], {}
        self.levels[level + 1] = {}
        for node, (passed, failed) in upper.items():
            (both_pass, second_fails), (first_fails, both_fail) = lower[passed], lower[failed]
            upper[node] = (self._node(level + 1, both_pass, first_fails, joined),
                           self._node(level + 1, second_fails, both_fail, joined))
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all filters pass: the filter, what it keeps, and what it removes."""
        node = self.root
        for name, level in zip(self.order, self.levels):
            node, removed = level[node]
            yield name, self.totals[node], self.totals[removed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, which lead through all orders of ``n`` items, each once."""
    if n < 2:
        return
    forward = False
    for place in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 1) if forward else reversed(range(n - 1))
        if place is not None:
            yield place if forward else place + 1  # the travelling item now stands last, or first
        forward = not forward


def chain_steps(counts: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """Every order of ``filters`` with its steps, from the (documents, good, toxic) of each mask."""
    diagram = Diagram(counts, len(filters))
    chains = [(tuple(diagram.order), list(diagram.steps()))]
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        chains.append((tuple(diagram.order), list(diagram.steps())))
    fails, unique, anywhere = ([0] * len(filters) for _ in range(3))
    for _, steps in chains:
        fails[steps[0][0]] = steps[0][2][0]      # the first filter removes all that fail it
        unique[steps[-1][0]] = steps[-1][2][0]   # the last one those that fail no other
        for name, _, removed in steps:
            anywhere[name] += removed[0]
    return [("".join(filters[i] for i in order), number, kept[0], removed[0], fails[name] - removed[0], unique[name],
             removed[1], removed[2], anywhere[name])
            for order, steps in sorted(chains) for number, (name, kept, removed) in enumerate(steps, 1)]


def interactions(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of ``filters`` and step, what the step's filter keeps, removes and repeats.

    ``masks`` has the columns of ``failure_masks``. A part has at most one count per combination of filters.
    """
    counted = masks.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"),
                                                F.count_if("toxic").alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))
    columns = [field.split()[0] for field in STEPS.split(", ")]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                steps = chain_steps({c["mask"]: (c["n"], c["good"], c["toxic"]) for c in counts}, filters)
                order, number, *figures = zip(*steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), pa.array(order), pa.array(number, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in figures)], columns)

    return parts.mapInArrow(audit, STEPS)
