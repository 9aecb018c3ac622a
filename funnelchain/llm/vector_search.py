"""The vectors with the largest inner products, found exactly, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch
from funnelchain.llm.vectors import lists, matrix, whole_vectors
from funnelchain.llm.workers import python_ready

#: Vectors in a block, and queries and candidates that one task compares.
BLOCK, QUERIES, CANDIDATES = 64, 8192, 16384


def ranges(x: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of ``x`` in ranges of at most BLOCK, halved along the widest component so that each range is narrow."""
    parts = [np.arange(len(x))]
    while parts:
        rows = parts.pop()
        if len(rows) <= BLOCK:
            yield rows
            continue
        half = len(rows) // 2
        rows = rows[np.argpartition(x[rows, x[rows].var(0).argmax()], half)]
        parts += [rows[:half], rows[half:]]


def blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``ids, values`` of similar vectors, one row for each block; ``values`` has the vectors end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, x = batch["vec_id"].to_numpy(), matrix(batch["vector"], width)
                cut = list(ranges(x))
                values = [x[rows].ravel().astype(np.int32) for rows in cut]
                yield pa.RecordBatch.from_arrays([pa.array([ids[rows] for rows in cut]), pa.array(values)], ["ids", "values"])

    return python_ready(vectors).select("vec_id", "vector").mapInArrow(run, "ids array<long>, values array<int>")


def best_of(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """``query, id, score`` of each query's ``k`` best, in order."""
    query, ids, score = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    keep = np.ones(len(query), bool)
    keep[k:] = query[k:] != query[:-k]
    return query[keep], ids[keep], score[keep]


def search(ids: np.ndarray, q: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """``query, id, score`` of the ``k`` best candidates for each query.

    ``held`` has the ids and vectors of each block. No candidate of a block scores
    more than the sum of the block's extreme products, component by component. Each
    query takes blocks by falling bounds, in steps of 1, 2, 4 and so on, and stops
    when the next bound is below its k-th best score.
    """
    most, least = (np.array([pick(x, 0) for _, x in held]) for pick in (np.max, np.min))
    bound = np.maximum(q, 0) @ most.T + np.minimum(q, 0) @ least.T
    rank = np.empty(bound.shape, np.int32)
    np.put_along_axis(rank, np.argsort(-bound, axis=1), np.arange(len(held), dtype=np.int32)[None], axis=1)
    # the k-th best score and its id; without k candidates yet, any other is better
    kth, kth_id = np.full(len(q), -np.inf), np.full(len(q), -1)
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    start, step = 0, 1
    while start < len(held):
        wanted = (rank >= start) & (rank < start + step) & (bound >= kth[:, None])
        if not wanted.any():
            break
        found = [best]
        for b in np.flatnonzero(wanted.any(0)):
            who, (own, vectors) = np.flatnonzero(wanted[:, b]), held[b]
            score, last, last_id = q[who] @ vectors.T, kth[who, None], kth_id[who, None]
            i, j = np.nonzero(((score > last) | (score == last) & (own < last_id)) & (ids[who, None] != own))
            found.append((who[i], own[j], score[i, j]))
        best = best_of(found, k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(q)) == k)
        last = np.searchsorted(best[0], full, side="right") - 1
        kth[full], kth_id[full] = best[2][last], best[1][last]
        start, step = start + step, step * 2
    return best


def top_products(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``embeddings`` with the largest inner products.

    Both have ``vec_id`` and ``embedding``; components count as floor(256 * x). Returns
    ``query_id, rank`` (from 1), ``vec_id, score``. Of equal scores the smaller id comes
    first. A query never finds its own id; with fewer candidates than ``k``, it gets all.

    Rows without an id, and those whose vector is null or holds null, infinite or NaN
    components, take no part; shorter vectors are filled up with zeros. Repeated rows are
    found as often as they occur, and a repeated query counts once, with its least
    vector. Empty tables give no rows; other columns are ignored.
    """
    with Scratch(embeddings.sparkSession, "top-products") as scratch:
        named = lambda df: whole_vectors(df.where("vec_id is not null")).select(F.col("vec_id").cast("long"), "vector")
        candidates = scratch.table(named(embeddings))
        asked = scratch.table(named(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")))
        sizes = candidates.union(asked).agg(F.max(F.size("vector"))).first()[0]
        width = max(1, sizes or 0)
        groups, shares = -(-asked.count() // QUERIES) or 1, -(-candidates.count() // CANDIDATES) or 1
        deal = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = scratch.table(blocks(asked, width)).select(deal(groups).alias("queries"), each(shares).alias("share"), "ids", "values")
        right = scratch.table(blocks(candidates, width)).select(each(groups).alias("queries"), deal(shares).alias("share"), "ids", "values")

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            vectors = lambda values: values.reshape(-1, width).astype(float)
            if len(asked) == 0 or len(held) == 0:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            ids, q = np.concatenate(asked["ids"].tolist()), vectors(np.concatenate(asked["values"].tolist()))
            query, found, score = search(ids, q, [(i, vectors(v)) for i, v in zip(held["ids"], held["values"])], k)
            return pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": score.astype(np.int64)})

        key = ["queries", "share"]
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return scratch.table(ranked.select("query_id", "rank", "vec_id", "score"), keep=True)
