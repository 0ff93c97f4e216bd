"""Quality rules judged per document and per host, in built-in Spark SQL functions only.

Each document is measured against text rules. The failures of each rule are then counted per host (a
document's source) and their rates are shrunk towards the rule's overall rate with a
beta prior. Its strength comes from how much the hosts differ beyond what chance alone does to hosts of their size, so a host
with three documents is not condemned for two bad ones. A document is kept when it
passes the rules itself and its host is not one where most documents fail.

Hosts are counted with partial sums, so one host may hold any share of the rows.

Defined cases: null and empty texts have no words and fail; a null host is a host
of its own; repeated rows are each judged; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_SHARE = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_HOST_RATE = 0.5

RULES = ["too_short", "repetitive", "symbols", "duplicate_lines", "failed"]  # the last one: any of them
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def split_words(text: Column) -> Column:
    """The maximal runs of non-blank characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the optimizer copies the columns around it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie inside a run of eight that ``words`` holds twice or more.

    Runs are compared by 64-bit hashes. Only texts with a repeated run are sorted
    to find where the repeats lie; a repeated run adds the words up to the next one.
    """
    def runs(hashes: Column) -> Column:
        whole = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(whole, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))

    def repeats(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (x["run"] == F.get(ordered, i + 1)["run"])
                         | ((i > 0) & (x["run"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["run"])))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        added = F.transform(places, lambda at, i: F.coalesce(F.least(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def counted(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(ordered, lambda x: _let(repeats(x), covered))).otherwise(F.lit(0).cast("long"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(runs(hashes), counted))


def _measures(text: Column) -> Column:
    """All rule counts of ``text`` and their outcome, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return _let(lines, lambda x: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"), F.size(x).alias("n_lines")))

    def judged(m: Column) -> Column:
        fails = [m["n_words"] < MIN_WORDS, 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
                 m["n_symbols"] > MAX_SYMBOL_SHARE * m["word_chars"], m["n_dup_lines"] > MAX_DUPLICATE_LINE_SHARE * m["n_lines"]]
        return F.struct(*[m[c].alias(c) for c in COUNTS], (fails[0] | fails[1]).alias("base_failed"),
                        *[fail.alias(rule) for rule, fail in zip(RULES, [*fails, fails[0] | fails[1] | fails[2] | fails[3]])])

    return _let(_let(split_words(text), counts), judged)


def measured(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``row`` (the document's columns), ``host``, the rule counts, ``base_failed`` and whether each of ``RULES`` fails."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(host_col).alias("host"),
                       _measures(F.coalesce(F.col(text_col), F.lit(""))).alias("m")).select("row", "host", "m.*")


def prior_strength(documents: int, hosts: int, failures: int, squares: float) -> float:
    """How many documents the overall rate weighs in a host's own; ``squares`` sums failures² / documents over hosts.

    Hosts of equal quality still differ by chance: their squared distances from the mean, each weighing
    its documents, add up to one binomial variance per host. What exceeds that is the share of variance between hosts.
    """
    if not 0 < failures < documents or documents <= hosts:
        return float(max(documents, 1))
    mean = failures / documents
    variances = (squares - documents * mean * mean) / (mean * (1 - mean))
    between = (variances - (hosts - 1)) / (documents - hosts)
    return min(max(1 / between - 1, 1.0), float(documents)) if between > 0 else float(documents)


def host_verdicts(scores: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host: its documents, each rule's failures and shrunk rate (``host_rate`` for any rule), and whether the host is kept.

    ``scores`` needs ``host``, ``failed``, and those other ``RULES`` that are to be reported. A host is dropped if a shrunk rate is
    above ``max_rate``.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    rules = [rule for rule in RULES if rule in scores.columns]
    hosts = scores.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"), *[F.count_if(r).alias(f"host_{r}") for r in rules]).checkpoint()
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.coalesce(F.sum("host_docs"), F.lit(0)).alias("docs"),
                      *[F.coalesce(F.sum(f"host_{r}"), F.lit(0)).alias(r) for r in rules],
                      *[F.coalesce(F.sum(F.col(f"host_{r}") * F.col(f"host_{r}") / F.col("host_docs")), F.lit(0.0)).alias(f"squares_{r}")
                        for r in rules]).first()
    rates = {}
    for rule in rules:
        strength = prior_strength(total["docs"], total["hosts"], total[rule], total[f"squares_{rule}"])
        mean = total[rule] / max(total["docs"], 1)
        rates["host_rate" if rule == "failed" else f"{rule}_rate"] = (F.col(f"host_{rule}") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumns(rates).withColumn("host_kept", F.array_max(F.array(*rates)) <= max_rate)


def with_verdict(scores: DataFrame, hosts: DataFrame) -> DataFrame:
    """``scores`` with the host's figures and ``kept``."""
    verdicts = hosts.select(F.col("host").alias("_host"), "host_rate", "host_kept")
    return (scores.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("kept", ~F.col("failed") & F.col("host_kept")))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its id, rule counts, its host's shrunk failure rate, and whether it is kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("source"))
    scores = (measured(narrow).select(F.col("row.id").alias(id_col), "host", *COUNTS, "base_failed", *RULES)
              .checkpoint())  # read twice, and a small part of the texts' size
    return with_verdict(scores, host_verdicts(scores)).select(
        id_col, *COUNTS, "base_failed", "kept", "host", "failed", "host_rate")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without the documents that the rules or their host's verdict reject."""
    scores = measured(docs, text_col, host_col)
    return with_verdict(scores, host_verdicts(scores)).where("kept").select("row.*")
