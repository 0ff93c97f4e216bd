"""A hierarchical Pitman-Yor language model, trained and applied as Spark jobs.

A word's context is the word before it. Every context is a restaurant whose customers are the words
that follow it; all share one parent restaurant, whose customers are the tables of the contexts; below
it lies a uniform distribution over the vocabulary and one unknown word.

Who sits where is sampled by Gibbs. Given the contexts' tables and the words' parent probabilities, pairs of
neighbouring words don't depend on each other, so a sweep draws the tables of any number of pairs in parallel and then
sums them up per context and per word. The first customers of a pair are seated singly, later ones in
groups of up to a sixteenth of those before them. Every draw depends on the pair and the sweep alone, so that reruns agree
however the rows are dealt.

A text is scored with probabilities averaged over the seatings of the last sweeps: a pair's own share, its context's
weight for the parent and the word's probability there are each averaged.

Most pairs occur once and always have one table. They are only counted, per context and per word; what a
training text holds and no table names is known to have occurred once. Only those that a held-out text
holds too are kept by name. The same goes for words.

Texts are scored with the commonest words and pairs at hand in every task (tables of fixed size); all others are looked
up by joins.

Defined cases: null and empty texts are one end token; a text belongs to the training or the held-out part by its id, a null
id trains; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.stored import stored
from panelspark.llm.words import hashed_words, mix, utf8, windows

DISCOUNT, STRENGTH = 0.75, 1.0
BURN_IN, SAMPLES = 3, 4
HEAD_WORDS, HEAD_PAIRS = 1 << 20, 1 << 23
TABLE_BYTES = 64 << 20  # of the words' state that tasks get whole; a larger one is joined
FLUSH_TOKENS = 2_000_000
FLUSH_PAIRS = 1 << 19
END = 1
RARE = ["n", "word", "context", "pair", "count", "p", "customers", "backoff", "own"]


def word_ids(text: bytes) -> np.ndarray:
    """The words of ``text``, then one end."""
    return np.append(hashed_words(text).hashes, np.uint64(END)).view(np.int64)


def before(words: np.ndarray) -> np.ndarray:
    """The word before each; a text follows the end of another."""
    return np.concatenate(([END], words[:-1]))


def pair_ids(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the one before it."""
    return windows(np.concatenate(([END], words)).view(np.uint64), 2).view(np.int64)


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for each key and step."""
    return (mix(keys ^ mix(np.array([step], dtype=np.uint64))) >> np.uint64(11)) * 2.0 ** -53


def binomial(trials: np.ndarray, chance: np.ndarray, keys: np.ndarray, step: int) -> np.ndarray:
    """Successes among ``trials``, by inverting the distribution; by a rounded normal one where over 30 are expected."""
    u, mean = uniform(keys, step), trials * chance
    z = np.sqrt(-2 * np.log1p(-u)) * np.cos(2 * np.pi * uniform(~keys, step))
    found = np.where(mean > 30, np.clip(np.rint(mean + z * np.sqrt(mean * (1 - chance))), 0, trials), 0)
    left, k = np.flatnonzero(mean <= 30), 0
    odds = chance / (1 - chance)
    part = (1 - chance) ** trials
    below = part.copy()
    while len(left := left[(u[left] >= below[left]) & (trials[left] > k)]):
        part[left] *= (trials[left] - k) / (k + 1) * odds[left]
        below[left] += part[left]
        k += 1
        found[left] = k
    return found


def seat(customers: np.ndarray, new: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Tables taken by each dish's customers, where a new table weighs ``new``; ``keys`` decide the draws."""
    tables = np.ones(len(customers))
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = max(1, seated // 16)
        chance = new[left] / (seated - DISCOUNT * tables[left] + new[left])
        if group == 1:
            tables[left] += uniform(keys[left], seated) < chance
        else:
            tables[left] += binomial(np.minimum(customers[left] - seated, group), chance, keys[left], seated)
        seated += group
        left = left[customers[left] > seated]
    return tables


def draw_keys(ids: np.ndarray, sweep: int) -> np.ndarray:
    return mix(ids.view(np.uint64) ^ mix(np.array([sweep + 1], dtype=np.uint64)))


def _counted(texts: DataFrame) -> DataFrame:
    """Pairs of neighbouring words: ``context, word, n`` (in training texts) and whether a held-out text has it.

    Each task counts its own texts first. Pairs of one context leave it side by side, which compresses best.
    """

    def summed(texts: list[np.ndarray], held_out: list[bool]) -> pa.RecordBatch:
        words = np.concatenate(texts)
        pairs = pair_ids(words)
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        held = np.add.reduceat(np.repeat(held_out, [len(t) for t in texts])[order].astype(np.int64), starts)
        first = order[starts]
        context = before(words)[first]
        near = np.argsort(context)
        return pa.RecordBatch.from_arrays(
            [pa.array(x[near]) for x in (context, words[first], np.diff(starts, append=len(pairs)) - held, held > 0)],
            ["context", "word", "n", "held"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = [], [], 0
        for batch in batches:
            for text, out in zip(utf8(batch, "text"), batch.column(0).to_pylist()):
                words.append(word_ids(text))
                held.append(out)
                size += len(words[-1])
                if size >= FLUSH_TOKENS:
                    yield summed(words, held)
                    words, held, size = [], [], 0
        if words:
            yield summed(words, held)

    counted = texts.select("held_out", "text").mapInArrow(count, "context long, word long, n long, held boolean")
    return counted.repartition("context", "word").groupBy("context", "word").agg(F.sum("n").alias("n"), F.max("held").alias("held"))


def _split(counted: DataFrame) -> DataFrame:
    """The pairs to keep by name, and (``context`` null) sums per word over all pairs.

    ``served`` and ``tables`` count the pairs not kept that have the word as their second and as their first.
    """

    def summed(held: list[tuple]) -> pa.RecordBatch:
        context, word, n, out = (np.concatenate(x) for x in zip(*held))
        once = (n == 1) & ~out
        ids, at = np.unique(np.concatenate((word, context[once])), return_inverse=True)
        own, other = at[:len(word)], at[len(word):]
        sums = [np.bincount(own, n, len(ids)), np.bincount(own, once, len(ids)), np.bincount(other, minlength=len(ids))]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(ids), pa.int64()), pa.array(ids), *(pa.array(x.astype(np.int64)) for x in sums),
             pa.array(np.bincount(own, out, len(ids)) > 0)], names)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            context, word, n, out = rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            kept = (n > 1) | ((n == 1) & out)
            none = pa.nulls(int(kept.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(x[kept]) for x in (context, word, n)), none, none, pa.array(out[kept])], names)
            held.append(rows)
            size += len(n)
            if size >= FLUSH_TOKENS:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    names = ["context", "word", "n", "served", "tables", "held"]
    return counted.mapInArrow(split, "context long, word long, n long, served long, tables long, held boolean")


class Model(NamedTuple):
    """A trained model: ``words`` (``word, n, p, backoff``) and ``pairs`` (``context, word, n, own``) kept by name.

    A word's probability after a context is the pair's ``own`` plus the context's ``backoff`` times the word's ``p``.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    vocabulary: int
    once_p: float  # of a word that occurred once
    unknown_p: float


def _backoff(tables, customers):
    return (STRENGTH + DISCOUNT * tables) / (STRENGTH + customers)


class Known(NamedTuple):
    """The words' state as arrays sorted by id; ``new`` and ``p`` have a row for each of some sweeps."""

    ids: np.ndarray
    customers: np.ndarray
    new: np.ndarray
    p: np.ndarray


def _drawn(pairs: DataFrame, words: DataFrame, sweeps: list[int], small: bool, last: bool) -> DataFrame:
    """Seat the customers of ``pairs`` in each of ``sweeps``, from the states that ``words`` has for them.

    The ``last`` time this gives the pairs with ``own``, their mean share; else each word's tables ``t`` as a context and ``s``
    as the word served.
    """
    states = range(1, len(sweeps) + 1) if last else [-1]
    state = words.select(F.col("word").alias("id"), F.col("n").alias("customers"),
                         *[(STRENGTH + DISCOUNT * F.element_at("tables", i)).cast("float").alias(f"new{k}") for k, i in enumerate(states)],
                         *[F.element_at("p", i).alias(f"p{k}") for k, i in enumerate(states)])
    table = None
    if small:
        ids, customers, *rest = _sorted(state)
        table = pairs.sparkSession.sparkContext.broadcast(Known(ids, customers, np.stack(rest[:len(sweeps)]), np.stack(rest[len(sweeps):])))
    else:
        of, after = state.alias("of"), state.alias("after")
        pairs = (pairs.join(of, F.col("word") == F.col("of.id")).join(after, F.col("context") == F.col("after.id"))
                 .select("context", "word", "n", "after.customers", *[F.col(f"after.new{k}").cast("double") * F.col(f"of.p{k}") for k in range(len(sweeps))]))

    def seated(held: list[tuple]) -> pa.RecordBatch:
        context, word, n, *joined = (np.concatenate(x) for x in zip(*held))
        if table is None:
            customers, *new = joined
            ids, at = np.unique(np.concatenate((context, word)), return_inverse=True)
        else:
            known = table.value
            ids, at = known.ids, find(known.ids, np.concatenate((context, word)))[0]
            customers = known.customers[at[:len(n)]]
            new = [a[at[:len(n)]].astype(float) * b[at[len(n):]] for a, b in zip(known.new, known.p)]
        keys = windows(np.stack((context, word), 1).reshape(-1).view(np.uint64), 2)[::2]
        tables = [seat(n, x, draw_keys(keys, sweep)) for x, sweep in zip(new, sweeps)]
        if last:
            own = (n - DISCOUNT * sum(tables) / len(tables)) / (STRENGTH + customers)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (context, word, n, own.astype(np.float32))], ["context", "word", "n", "own"])
        sums = [np.bincount(x, tables[0], len(ids)) for x in (at[:len(n)], at[len(n):])]
        some = (sums[0] > 0) | (sums[1] > 0)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, *sums)], ["id", "t", "s"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(tuple(c.to_numpy() for c in batch.columns))
            size += batch.num_rows
            if size >= FLUSH_PAIRS:
                yield seated(held)
                held, size = [], 0
        if size:
            yield seated(held)

    drawn = stored(pairs.mapInArrow(draw, "context long, word long, n long, own float" if last else "id long, t double, s double"))
    if table is not None:
        table.destroy()
    return drawn


def train(texts: DataFrame) -> Model:
    """Train on those ``texts`` (``held_out, text``) that aren't held out; the model is for scoring these texts."""
    split = stored(_split(_counted(texts)))
    pairs = split.where("context is not null").select("context", "word", "n")
    sums = (split.where("context is null").groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "served", "tables")], F.max("held").alias("held"))
            .where("n > 0"))
    known = sums.agg(F.count(F.lit(1)).alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, vocabulary = known["n"], known["types"]
    customers = float(max(tokens, 1))
    # tables and p: the state after each sweep from the last of the burn-in on
    words = stored(sums.where("n > 1 or held").select(
        "word", "n", F.col("served").alias("served_once"), F.col("tables").alias("tables_once"),
        F.array(((F.col("n") + F.col("tables")) / 2).cast("float")).alias("tables"), F.array((F.col("n") / customers).cast("float")).alias("p")))
    kept = words.count()
    once = vocabulary - kept  # a word that occurred once has one table everywhere
    small = kept * (16 + 8 * SAMPLES) <= TABLE_BYTES
    new = (STRENGTH + DISCOUNT * vocabulary) / (vocabulary + 1)
    once_p, unknown_p = [], []
    for sweep in range(BURN_IN + SAMPLES):

        def parent(batches: Iterator[pa.RecordBatch], new: float = new, sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                served = np.rint(batch.column(1).to_numpy()).astype(np.int64)
                tables = seat(served, np.full(len(served), new), draw_keys(batch.column(0).to_numpy(), sweep))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], ["word", "served", "taken", "was", "parent_tables"])

        drawn = _drawn(pairs, words, [sweep], small, False).groupBy("id").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
        was = F.struct("n", "served_once", "tables_once", "tables", "p")
        state = stored(words.join(drawn, F.col("word") == F.col("id"), "left")
                       .select("word", (F.col("served_once") + F.coalesce("s", F.lit(0.0))).alias("served"),
                               (F.col("tables_once") + F.coalesce("t", F.lit(0.0))).alias("taken"), was.alias("was"))
                       .mapInArrow(parent, "word long, served double, taken double, was struct<n:long,served_once:long,tables_once:long,"
                                           "tables:array<float>,p:array<float>>, parent_tables double"))
        total = state.agg(F.coalesce(F.sum("served"), F.lit(0.0)).alias("served"), F.coalesce(F.sum("parent_tables"), F.lit(0.0)).alias("tables")).first()
        customers = STRENGTH + total["served"] + once
        new = (STRENGTH + DISCOUNT * (total["tables"] + once)) / (vocabulary + 1)
        p = (F.col("served") - DISCOUNT * F.col("parent_tables") + new) / customers
        now = {"tables": F.array(F.col("taken").cast("float")), "p": F.array(p.cast("float"))}
        words = state.select("word", "was.n", "was.served_once", "was.tables_once",
                             *[(F.concat(f"was.{c}", x) if sweep >= BURN_IN else x).alias(c) for c, x in now.items()])
        if sweep >= BURN_IN:
            once_p.append((1 - DISCOUNT + new) / customers)
            unknown_p.append(new / customers)
    seated = _drawn(pairs, words, list(range(BURN_IN, BURN_IN + SAMPLES)), small, True)
    mean = {c: sum(F.element_at(c, i + 2).cast("double") for i in range(SAMPLES)) / SAMPLES for c in ("tables", "p")}
    return Model(words.select("word", "n", mean["p"].alias("p"), _backoff(mean["tables"], F.col("n")).alias("backoff")), seated,
                 tokens, vocabulary, sum(once_p) / SAMPLES, sum(unknown_p) / SAMPLES)


def _keyed(pairs: DataFrame) -> DataFrame:
    """``pair, own`` of named pairs."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1).reshape(-1).view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(windows(both, 2)[::2].view(np.int64)), batch.column(2)], ["pair", "own"])

    return pairs.select("context", "word", "own").mapInArrow(key, "pair long, own float")


def _least_count(table: DataFrame, rows: int) -> int:
    """The least ``n`` such that at most ``rows`` rows have as much; 0 if all rows fit."""
    sizes = sorted(((r["n"], r["count"]) for r in table.groupBy("n").count().collect()), reverse=True)
    for n, count in sizes:
        rows -= count
        if rows < 0:
            return n + 1
    return 0


class Head(NamedTuple):
    """The commonest words and pairs, each sorted by id."""

    words: np.ndarray
    counts: np.ndarray
    p: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    own: np.ndarray


def _sorted(table: DataFrame) -> list[np.ndarray]:
    rows = table.toArrow()
    columns = [rows.column(i).to_numpy() for i in range(rows.num_columns)]
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def find(known: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``ids`` is in sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=bool)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return at, known[at] == ids


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score ``id, held_out, text``: adds ``n_tokens, n_known, train_tokens, base_score, score`` and ``perplexity``."""
    kind = docs.schema["id"].dataType.simpleString()
    least_word, least_pair = _least_count(model.words, HEAD_WORDS), _least_count(model.pairs, HEAD_PAIRS)
    words = model.words.where(F.col("n") >= least_word).select("word", "n", F.col("p").cast("float"), F.col("backoff").cast("float"))
    head = docs.sparkSession.sparkContext.broadcast(Head(*_sorted(words), *_sorted(_keyed(model.pairs.where(F.col("n") >= least_pair)))))
    low = float(np.log10(model.tokens + 0.1 * (model.vocabulary + 1)))
    once_p, unknown_p, once_backoff = model.once_p, model.unknown_p, _backoff(1, 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, known = TaskContext.get().partitionId() << 36, head.value
        padded = [np.append(x, x.dtype.type(0)) for x in (known.counts, known.p, known.backoff, known.own)]
        for batch in batches:
            sums, rare = [], []
            for text, held in zip(utf8(batch, "text"), batch.column(1).to_pylist()):
                row += 1
                ids = word_ids(text)
                pairs = pair_ids(ids)
                at, hit = find(known.words, np.concatenate(([END], ids)))
                pair_at, pair_hit = find(known.pairs, pairs)
                count = np.where(hit, padded[0][at], 0 if held else 1)
                p = np.where(hit, padded[1][at].astype(float), unknown_p if held else once_p)[1:]
                backoff = np.where(hit, padded[2][at].astype(float), 1.0 if held else once_backoff)[:-1]
                own = np.where(pair_hit, padded[3][pair_at].astype(float), 0.0 if held else (1 - DISCOUNT) / (STRENGTH + count[:-1]))
                far = np.zeros(len(ids), dtype=bool)
                if least_word:
                    far |= ~hit[1:] | ~hit[:-1]
                if least_pair:
                    far |= ~pair_hit
                near = ~far
                sums.append((row, len(ids), int((count[1:][near] > 0).sum()), float((np.log10(count[1:][near] + 0.1) - low).sum()),
                             float(np.log10(own[near] + backoff[near] * p[near]).sum())))
                first, n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
                if far.any():
                    _, first, n = np.unique(pairs[far], return_index=True, return_counts=True)
                    first = np.flatnonzero(far)[first]
                # what is at hand looks up an id that doesn't exist, another one for each text
                missing = [np.where(there[first], -row, x[first]) for there, x in ((hit[1:], ids), (hit[:-1], before(ids)), (pair_hit, pairs))]
                rare.append((n, *missing, count[1:][first], p[first], count[:-1][first], backoff[first],
                             np.where(pair_hit[first] | held, own[first], np.nan)))
            if sums:
                offsets = np.concatenate(([0], np.cumsum([len(r[0]) for r in rare]))).astype(np.int32)
                tokens = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rare)], RARE)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(x) for x in zip(*sums)), pa.ListArray.from_arrays(offsets, tokens)],
                                                 ["id", "held_out", "row", "n_tokens", "n_known", "base", "score", "rare"])

    rows = docs.select("id", "held_out", "text").mapInArrow(
        look_up, f"id {kind}, held_out boolean, row long, n_tokens long, n_known long, base double, score double, rare array<struct<"
                 "n:long,word:long,context:long,pair:long,count:long,p:double,customers:long,backoff:double,own:double>>")
    if least_word or least_pair:
        rows = _with_rare(rows, model, low)
    return rows.select("id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def _with_rare(rows: DataFrame, model: Model, low: float) -> DataFrame:
    """``rows`` with the scores of their ``rare`` tokens added, after looking up what those miss."""
    sums = ["id", "held_out", "n_tokens", "n_known", "base", "score"]
    rare = rows.select("row", *sums, F.posexplode_outer("rare").alias("at", "x")).select(
        "row", *[F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c) for c in sums],
        *[F.coalesce(f"x.{c}", -F.col("row")).alias(c) for c in ("word", "context", "pair")], "x")
    word = model.words.select("word", F.col("n").alias("found_count"), F.col("p").alias("found_p"))
    context = model.words.select(F.col("word").alias("context"), F.col("n").alias("found_customers"), F.col("backoff").alias("found_backoff"))
    found = rare.join(_keyed(model.pairs), "pair", "left").join(word, "word", "left").join(context, "context", "left")
    count, n = F.coalesce("found_count", "x.count"), F.col("x.n")
    once = (1 - DISCOUNT) / (STRENGTH + F.coalesce("found_customers", "x.customers"))
    own = F.coalesce("own", F.when(~F.isnan("x.own"), F.col("x.own")), once)
    p = own + F.coalesce("found_backoff", "x.backoff") * F.coalesce("found_p", "x.p")

    def total(name: str, more: Column) -> Column:
        return (F.max(name) + F.coalesce(F.sum(more), F.lit(0))).alias(name)

    return found.groupBy("row").agg(
        F.max("id").alias("id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        total("n_known", F.when(count > 0, n)), total("base", n * (F.log10(count + 0.1) - low)), total("score", n * F.log10(p)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ten, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def score_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on nine tenths of the documents and score all of them."""
    texts = docs.select(F.col(id_col).alias("id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("text"))
    return score(texts, train(texts)).withColumnRenamed("id", id_col)
