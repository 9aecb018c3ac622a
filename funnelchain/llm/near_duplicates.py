"""Groups of texts whose word-shingle sets are nearly equal, found by banded MinHash and confirmed exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.components import components
from funnelchain.llm.scratch import Scratch
from funnelchain.llm.shingles import blocks, mix, shingle_set, shingle_sets, word_hashes
from funnelchain.llm.workers import python_ready

#: Shingles of a family that one task compares; larger families are compared block by block.
BLOCK_SHINGLES = 1_000_000
#: Shingles of the small families that are compared together.
SHARED_SHINGLES = 100_000


class CirculantMinHash:
    """Signatures of ``length`` coordinates from two permutations.

    The first scatters the hashed shingles over 2**20 places. Coordinate k is the
    least value of the second permutation, shifted by k places, over a set. A
    shingle's values for all coordinates so lie next to each other in one array.
    """

    def __init__(self, length: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        places = 1 << 20
        self.scatter = rng.permutation(places).astype(np.int32)
        ring = rng.permutation(places).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: length - 1]]), length)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = self.scatter[(shingles >> np.uint64(44)).astype(np.int64)]
        least = self.shifted[at[:2048]].min(axis=0)
        for k in range(2048, len(at), 2048):
            np.minimum(least, self.shifted[at[k : k + 2048]].min(axis=0), out=least)
        return least


@lru_cache(maxsize=1)
def circulant(length: int) -> CirculantMinHash:
    return CirculantMinHash(length)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Of each signature, one 64-bit key for each band of ``rows`` coordinates."""
    bands = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    key = np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(rows):
        key = mix(key + bands[:, :, k])
    return key.view(np.int64)


def prefix_lengths(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """How many of a set's rarest members must include one that any set as similar as ``threshold`` shares."""
    return sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1


def linked_groups(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set of its group: groups are joined by links of Jaccard similarity >= ``threshold``.

    A search spreads from set to set over those not yet reached. Members are
    numbered from rare to frequent; two similar sets must share one of the few
    rarest members of either, so only sets that do are compared, on all members.
    """
    n = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), n)
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    member = rank[member]
    order = np.lexsort((member, owner))
    member = member[order]  # each set's members, rare ones first
    begin = np.concatenate([[0], np.cumsum(n)])
    prefix = prefix_lengths(n, threshold)
    early = np.arange(len(member)) - np.repeat(begin[:-1], n) < np.repeat(prefix, n)
    by_member = np.flatnonzero(early)[np.argsort(member[early], kind="stable")]
    holders = owner[by_member]
    first = np.searchsorted(member[by_member], np.arange(len(count) + 1))
    group = np.full(len(sets), -1)
    marked = np.zeros(len(count), bool)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        reached = [seed]
        while reached:
            i = reached.pop()
            own = member[begin[i] : begin[i + 1]]
            rare = own[: prefix[i]]
            rare = rare[first[rare + 1] - first[rare] > 1]
            if not len(rare):
                continue
            near = np.unique(np.concatenate([holders[first[m] : first[m + 1]] for m in rare]))
            near = near[(group[near] < 0) & (n[near] >= threshold * n[i] - 1e-9) & (n[i] >= threshold * n[near] - 1e-9)]
            if not len(near):
                continue
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[member[begin[j] : begin[j + 1]]]) for j in near])
            marked[own] = False
            found = near[shared >= threshold * (n[i] + n[near] - shared) - 1e-9]
            group[found] = seed
            reached.extend(found.tolist())
    return group


def fingerprints(texts: DataFrame, size: int, bands: int, rows: int, signer: Callable) -> DataFrame:
    """Of each text: its set's size, two hashes that name the set, and its band keys (none for an empty set)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sign = signer(bands * rows)
        for batch in batches:
            out = []
            for block in blocks([text or "" for text in batch["text"]]):
                members, n = shingle_sets(block, size)
                ends = np.cumsum(n)
                begin = (ends - n)[n > 0]
                if len(begin):
                    names = [np.add.reduceat(m, begin).view(np.int64).tolist() for m in (members, mix(members + np.uint64(1)))]
                    signatures = np.stack([sign(members[a:b]) for a, b in zip(begin, ends[n > 0])])
                    filled = zip(n[n > 0].tolist(), *names, band_keys(signatures, rows))
                out += [next(filled) if k else (0, None, None, None) for k in n.tolist()]
            yield pd.DataFrame(out, columns=["n_shingles", "set_a", "set_b", "bands"]).assign(id=batch["id"])[
                ["id", "n_shingles", "set_a", "set_b", "bands"]
            ]

    return python_ready(texts).mapInPandas(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def confirmed_links(texts: DataFrame, families: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links ``a, b`` that join exactly those members of each family that similar sets connect.

    ``families`` has ``id, family, n_shingles``. A family too large for one task
    is dealt into blocks, and every two blocks are compared in a task of their own.
    The others are dealt to groups, as each group costs some time of its own.
    """
    total = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    all_shingles = families.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    shared_group = F.pmod(F.xxhash64("family"), F.lit(1 + all_shingles // SHARED_SHINGLES))
    alone = F.col("blocks") > 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block"))
    pair = F.transform(others, lambda x: F.least(x, "block") * F.lit(1 << 31) + F.greatest(x, "block"))
    tasks = (
        families.join(total, "family")
        .withColumn("block", block)
        .select(
            "id",
            "family",
            F.when(alone, F.col("family")).otherwise(shared_group).alias("group"),
            F.when(alone, pair).otherwise(F.array(F.lit(-1).cast("long"))).alias("tasks"),
        )
    )

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(word_hashes(t), size).view(np.int64) for t in batch["text"]]
            yield batch.drop(columns="text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        # shingles are told apart by family, so members of different ones share none
        family = mix(rows["family"].to_numpy(np.int64).view(np.uint64))
        group = linked_groups([s.view(np.uint64) ^ f for s, f in zip(rows["shingles"], family)], threshold)
        ids = rows["id"].to_numpy()
        linked = group != np.arange(len(ids))
        return pd.DataFrame({"a": ids[group[linked]], "b": ids[linked]})

    return (
        # families grow with the corpus, so they are never broadcast
        texts.join(tasks.hint("merge"), "id")
        .select("id", "family", "group", "tasks", "text")
        .mapInPandas(sets, "id long, family long, group long, tasks array<long>, shingles array<long>")
        .select("id", "family", "group", F.explode("tasks").alias("task"), "shingles")
        .groupBy("group", "task")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicate_groups(
    texts: DataFrame, threshold: float, bands: int, rows: int, size: int = 5, signer: Callable = circulant
) -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``texts`` (``id`` long, ``text`` string).

    Texts are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``threshold``; ``component_id`` is the least id that links
    reach. Equal sets are first reduced to one. MinHash bands then gather
    families of candidates, in which every link is confirmed on the full sets.
    """
    with Scratch(texts.sparkSession, "near-duplicates") as scratch:
        prints = scratch.table(fingerprints(texts, size, bands, rows, signer))
        filled = prints.where("n_shingles > 0")
        classes = scratch.table(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("id")).where("id is not null"))
        # rows of one id and set are equal, so one of them is enough
        chosen = filled.join(classes, ["id", "set_a", "set_b"], "left_semi")
        keys = chosen.select("id", F.explode("bands").alias("key"))
        hubs = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a <> z").select("key", "a")
        met = keys.join(hubs, "key").select("a", F.col("id").alias("b"))
        families = components(met, scratch).toDF("id", "family")
        families = scratch.table(families.join(chosen.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"))
        links = confirmed_links(texts, families, size, threshold)
        found = components(links, scratch).toDF("id", "component_id")
        classes = classes.join(found, "id", "left").select(
            "set_a", "set_b", F.coalesce("component_id", "id").alias("component_id")
        )
        grouped = filled.join(classes, ["set_a", "set_b"], "left").select("id", "n_shingles", "component_id")
        empty = prints.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
        return scratch.table(grouped.union(empty), keep=True)


def deduplicate_documents(docs: DataFrame, threshold: float = 0.85, bands: int = 32, rows: int = 8) -> DataFrame:
    """Near-duplicate groups of whole documents by circulant MinHash.

    Returns ``doc_id, n_shingles, component_id, kept``; the document with the
    least id of each group is kept. Null, empty and wordless texts have an empty
    set and are linked with nothing. Rows with a null doc_id are linked with
    nothing but equal texts and kept only where no other row has the text.
    Repeated rows are all returned; other columns are ignored.
    """
    groups = near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text"), threshold, bands, rows)
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )
