"""Grouping documents whose sets of word shingles are similar, exactly, through partition signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage. For sets of known sizes this bounds by how many shingles they may differ.

* **Signatures.** Sets are sorted into bands of size. In a band that allows ``k``
  differing shingles, the shingle domain is split into more than ``k`` parts, so two
  linked sets agree on at least one whole part, and that part's content is
  their common signature. For small ``k`` all parts but ``k`` of them are taken
  together, in every combination; where many may differ, two parts of each group of three are. Parts with few shingles are left out
  where a set has more others than it may have differences; linked sets then still share one.
* **Buckets.** Documents with a common signature are compared with the bucket's
  smallest id only, its hub: never all with all. Documents close to the hub are linked through it.
* **Families.** Everything compared with one hub is a family, described by its few differences from
  the hub. A family of bounded size is settled in one task, which counts the differences that members share.
* **Larger families.** Two members of which one is far from the hub can only link if both
  differ from the hub in the same shingles. A few of those shingles
  therefore serve as signatures of a next turn, which splits the family up.

Equal sets are one document throughout, so thousands of copies cost one.

Defined cases: null and empty texts have no shingles and link with nothing; a text
shorter than a shingle is one shingle; rows of one id count as versions of one
document; rows without an id get no group; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.components import components
from panelspark.llm.sizing import few
from panelspark.llm.stored import stored
from panelspark.llm.words import hashed_words, mix, pieces, shingles, utf8
from panelspark.session import ensure_checkpoint_dir

BAND_RATIO = 1.5
FAMILY_MEMBERS = 5_000
FAMILY_DIFFERENCES = 4_000_000
HASTY_TURNS = 12


def differing(total: int, percent: int) -> int:
    """By how many shingles two linked sets of ``total`` shingles together may differ."""
    return (100 - percent) * total // (100 + percent)


@lru_cache(maxsize=64)
def bands(percent: int) -> list[tuple[int, int, int]]:
    """Size bands as (lowest, highest, differing shingles allowed); linked sets always share one."""
    out, low = [], 1
    while low < 1 << 40:
        top = max(low, int(low * BAND_RATIO))  # smaller sets up to this size; their partners may be larger
        high = top * 100 // percent
        out.append((low, high, differing(top + high, percent)))
        low = top + 1
    return out


def _pair_signatures(spread: np.ndarray, k: int, own: int, seed: np.ndarray) -> np.ndarray:
    """Signatures for sets that may differ in so many shingles that single parts would hold too few to tell texts apart.

    Of more than ``k / 2`` groups of three parts, one has at most one difference, so two of its parts agree.
    Pairs of parts with fewer than two shingles are left out if the set's ``own`` differences can't then hide the rest:
    that takes two in a group without such pairs, and one in a group with some.
    """
    n = k // 2 + 2 + k // 12
    parts = (spread % np.uint64(3 * n)).astype(np.int64)
    sums = np.zeros(3 * n, dtype=np.uint64)
    np.add.at(sums, parts, spread)
    sums, size = sums.reshape(n, 3), np.bincount(parts, minlength=3 * n).reshape(n, 3)
    left_out = np.arange(3 * n, dtype=np.uint64).reshape(n, 3)
    signs = mix(sums[:, [1, 2, 0]] + mix(sums[:, [2, 0, 1]] + mix(left_out + mix(seed))))
    rich = size.sum(axis=1, keepdims=True) - size >= 2
    return signs[rich] if rich.all(axis=1).sum() + rich.any(axis=1).sum() > own else signs.ravel()


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set; two different linked sets have one in common."""
    out = []
    for band, (low, high, k) in enumerate(bands(percent)):
        if low > len(found):
            break
        if len(found) > high or not k:  # with no difference allowed only equal sets link
            continue
        seed = np.array([band * 0x1000003 + 1], dtype=np.uint64)
        spread = mix(found + seed)
        if k <= 2:
            parts = spread % np.uint64(k + 2)
            sums = [int(spread[parts == i].sum()) & (1 << 64) - 1 for i in range(k + 2)]
            out.append(np.array([hash((band, pair, sums[pair[0]], sums[pair[1]])) & (1 << 64) - 1
                                 for pair in combinations(range(k + 2), 2)], dtype=np.uint64))
            continue
        own = min(k, differing(len(found) + len(found) * 100 // percent, percent))  # from any set it links with
        if low < 4 * k:
            out.append(_pair_signatures(spread, k, own, seed))
            continue
        n = k + 3 + k // 12
        parts = (spread % np.uint64(n)).astype(np.int64)
        sums = np.zeros(n, dtype=np.uint64)
        np.add.at(sums, parts, spread)
        size = np.bincount(parts, minlength=n)
        rich = size >= 2
        chosen = np.flatnonzero(rich) if rich.sum() > own else np.arange(n)
        out.append(mix(sums[chosen] + mix(chosen.astype(np.uint64) + mix(seed))))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def differences(hub: np.ndarray, other: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int]:
    """Whether the two sets link, their differences, and how many of these to look for in other members.

    Let ``other`` differ from the hub in ``a`` shingles. A member that links with it, while not
    both are linked to the hub, shares at least ``common`` of these; so of the differences, in an order
    that all members use, the first ``a - common + 1`` hold a shared one.
    """
    gained, lost = np.setdiff1d(other, hub, True), np.setdiff1d(hub, other, True)
    a = len(gained) + len(lost)
    linked = (100 + percent) * a <= (100 - percent) * (len(hub) + len(other))
    if linked:
        common = percent * a // (100 + percent) + 1
    else:
        common = max(1, a - differing(len(other) + len(other) * 100 // percent, percent))
    return linked, np.concatenate((mix(gained), ~lost)), max(a - common + 1, 0)


def family_links(sizes: np.ndarray, near: np.ndarray, owner: np.ndarray, told: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join a family's members into their groups; those ``near`` the hub are one group already.

    ``told`` lists all members' differences from the hub, ``owner`` whose each one is.
    """
    _, told = np.unique(told, return_inverse=True)
    order = np.argsort(told, kind="stable")
    holders, begins = owner[order], np.searchsorted(told[order], np.arange(told.max() + 2 if len(told) else 1))
    differ = np.bincount(owner, minlength=len(sizes))
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    group, links = np.where(near, -1, np.arange(len(sizes))), []
    for x in np.flatnonzero(~near):
        own = told[bounds[x]:bounds[x + 1]]
        shared = np.bincount(np.concatenate([holders[begins[t]:begins[t + 1]] for t in own]), minlength=len(sizes))
        apart = differ[x] + differ - 2 * shared
        partners = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[x] + sizes))
        joined, first = np.unique(group[partners], return_index=True)
        links += [(int(x), int(y)) for g, y in zip(joined, partners[first]) if g != group[x]]
        group[np.isin(group, joined)] = joined.min()
    return links


def _set_table(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, digest`` of each document's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shingles(hashed_words(t).hashes, width) for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary())],
                ["id", "n_shingles", "digest"])

    return docs.mapInArrow(measure, "id long, n_shingles long, digest binary")


def _signature_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [signatures(shingles(hashed_words(t).hashes, width), percent) for t in utf8(batch, "text")]
            ids = np.repeat(np.array(batch.column(0).to_pylist(), dtype=np.int64), [len(s) for s in found])
            signs = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signs), pa.array(ids)], ["sign", "id"])

    return docs.where("id is not null").mapInArrow(sign, "sign long, id long")


def _hub_pairs(rows: DataFrame) -> DataFrame:
    """``hub, id``: every member of a bucket with the bucket's first one, by ``near`` and id.

    A bucket whose members are all ``near`` (linked through an earlier hub) has nothing left to find.
    Buckets are runs of sorted rows read as a stream, so a bucket of any length takes constant memory.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sign, last_hub, last_open = None, 0, False
        for batch in batches:
            sign, near, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(sign):
                continue
            fresh = np.concatenate(([sign[0] != last_sign], sign[1:] != sign[:-1]))
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(sign)), -1))
            hubs = np.where(at >= 0, ids[at], last_hub)
            unsettled = np.where(at >= 0, ~near[at], last_open)
            last_sign, last_hub, last_open = sign[-1], hubs[-1], unsettled[-1]
            other = (hubs != ids) & unsettled
            yield pa.RecordBatch.from_arrays([pa.array(hubs[other]), pa.array(ids[other])], ["hub", "id"])

    return (rows.repartition("sign").sortWithinPartitions("sign", "near", "id")
            .mapInArrow(pair, "hub long, id long").distinct())


def _compare(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``hub, id, linked, size, told, n_signs``: each pair compared, with the differences of ``id`` from its hub."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_text, hub_set = None, None
        for batch in pieces(batches):
            rows = []
            for hub, text, other in zip(batch.column(0).to_pylist(), utf8(batch, "hub_text"), utf8(batch, "text")):
                if text != hub_text:
                    hub_text, hub_set = text, shingles(hashed_words(text).hashes, width)
                found = shingles(hashed_words(other).hashes, width)
                linked, told, n = differences(hub_set, found, percent)
                rows.append((linked, len(found), mix(told + mix(np.array([hub], dtype=np.int64).view(np.uint64))).view(np.int64), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64())), pa.array([r[3] for r in rows], pa.int32())],
                ["hub", "id", "linked", "size", "told", "n_signs"])

    hubs = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    return (pairs.join(texts, "id").join(hubs, "hub").select("hub", "id", "hub_text", "text")
            .mapInArrow(compare, "hub long, id long, linked boolean, size long, told array<long>, n_signs int"))


def _settled(families: DataFrame, percent: int) -> DataFrame:
    """``u, v``: the links inside whole families."""

    def settle(family: pa.Table) -> pa.Table:
        family = family.combine_chunks()
        ids, near, sizes = (family.column(c).to_numpy() for c in ("id", "linked", "size"))
        told = family.column("told").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), told.value_lengths().to_numpy(zero_copy_only=False))
        links = np.array(family_links(sizes, near, owner, told.flatten().to_numpy(), percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"u": ids[links[:, 0]], "v": ids[links[:, 1]]})

    return families.groupBy("hub").applyInArrow(settle, "u long, v long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                   percent: int = 90) -> DataFrame:
    """Per row its id, ``n_shingles``, and ``component_id``: the smallest id that links lead to."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _set_table(docs, width).checkpoint()
    classes = (sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    copies = sets.join(classes, "digest").where("id <> first").select("id", F.col("first")).distinct().checkpoint()
    single = docs.join(few(copies.select("id")), "id", "left_anti")

    pairs = _hub_pairs(_signature_rows(single, width, percent).select("sign", F.lit(False).alias("near"), "id")).checkpoint()
    members = pairs.select("id").union(pairs.select("hub")).distinct().checkpoint()
    texts = stored(single.join(few(members), "id", "left_semi"))
    edges = copies.select(F.col("id").alias("u"), F.col("first").alias("v"))
    for turn in count():
        if pairs.isEmpty():
            break
        compared = stored(_compare(pairs, texts, width, percent))
        edges = edges.unionByName(compared.where("linked").select(F.col("id").alias("u"), F.col("hub").alias("v")))
        families = (compared.groupBy("hub").agg(F.count(F.lit(1)).alias("members"), F.sum(F.size("told")).alias("told"),
                                                F.bool_and("linked").alias("done")).where("members > 1 and not done"))
        small = (F.col("members") <= FAMILY_MEMBERS) & (F.col("told") <= FAMILY_DIFFERENCES)
        edges = edges.unionByName(stored(_settled(compared.join(families.where(small).select("hub"), "hub", "left_semi"), percent)))
        large = compared.join(families.where(~small).select("hub"), "hub", "left_semi")
        # later turns take the smallest id as hub, which cannot become one again: there are finitely many
        near = F.col("linked") if turn < HASTY_TURNS else F.lit(False)
        signs = large.select(F.explode(F.slice("told", 1, F.col("n_signs"))).alias("sign"), near.alias("near"), "id").distinct()
        pairs = _hub_pairs(signs).checkpoint()

    groups = components(edges)
    return (sets.join(groups, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                        percent: int = 80) -> DataFrame:
    """``docs`` without those that are similar to a document of smaller id, directly or through others."""
    groups = similar_groups(docs, id_col, text_col, width, percent)
    later = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct().checkpoint()
    return docs.join(few(later), id_col, "left_anti").select(*docs.columns)
