"""Vectors as short codes: each part of a vector is named by the nearest entry of that part's codebook."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch
from funnelchain.llm.vectors import lists, matrix, whole_vectors
from funnelchain.llm.workers import python_ready

#: Labels with at least this share of all rows get their total by broadcast, so there are at most 1000.
HOT_SHARE = 0.001


def all_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of points (n, d) to entries (k, d)."""
    x, book = x.astype(float), book.astype(float)
    return ((x**2).sum(1)[:, None] - 2 * x @ book.T + (book**2).sum(1)).astype(np.int64)


def floor_root(squares: np.ndarray) -> np.ndarray:
    """Whole numbers that are not above the square roots."""
    roots = np.sqrt(squares.astype(float)).astype(np.int64)
    return roots - (roots * roots > squares)


class Bounds:
    """What is known of one part of n vectors: their ``b`` closest entries and how far away all entries are at least.

    ``near`` (n, b) holds entries, first the nearest one, then by rising bounds.
    ``low`` (n, b + 1) has a lower bound of the distance to each of them, and last one of
    the distance to every other entry. Bounds are whole numbers; a distance that a
    bound can't decide is computed exactly.
    """

    def __init__(self, x: np.ndarray, book: np.ndarray, b: int):
        self.x, self.book, self.used = x, book, np.ones(len(x), np.int64)
        self.near = np.zeros((len(x), b), np.int64)
        self.low = np.zeros((len(x), b + 1), np.int64)
        self.error = np.zeros(len(x), np.int64)

    def search(self, rows: np.ndarray) -> None:
        """Compare the points ``rows`` with all entries."""
        b, k = self.near.shape[1], len(self.book)
        # distance and entry in one number: ties go to the lower entry
        keys = np.sort(all_distances(self.x[rows], self.book) * k + np.arange(k), axis=1)
        self.near[rows] = keys[:, :b] % k
        self.error[rows] = keys[:, 0] // k
        self.low[rows, :b] = floor_root(keys[:, :b] // k)
        self.low[rows, b] = floor_root(keys[:, b] // k) if b < k else np.iinfo(np.int32).max

    def move(self, near: np.ndarray, low: np.ndarray, drift: np.ndarray) -> None:
        """Take over what was known before the entries moved by at most ``drift``, and find the nearest entries again."""
        k, b = len(self.book), near.shape[1]
        low = np.maximum(low - np.column_stack([drift[near], np.full(len(near), drift.max())]), 0)
        own = ((self.x - self.book[near[:, 0]]) ** 2).sum(1)
        unsure = low[:, :b] ** 2 <= own[:, None]
        unsure[:, 0] = True
        row, place = np.nonzero(unsure)
        exact = ((self.x[row] - self.book[near[row, place]]) ** 2).sum(1)
        keys = np.full(near.shape, np.iinfo(np.int64).max)
        keys[row, place] = exact * k + near[row, place]
        low[row, place] = floor_root(exact)
        self.used = unsure.sum(1)
        best = keys.argmin(1)
        self.error = keys.min(1) // k
        order = low[:, :b].copy()
        order[np.arange(len(order)), best] = -1
        order = order.argsort(axis=1, kind="stable")
        self.near = np.take_along_axis(near, order, 1)
        self.low = np.column_stack([np.take_along_axis(low[:, :b], order, 1), low[:, b]])
        lost = np.flatnonzero(low[:, b] ** 2 <= self.error)
        self.used[lost] = b
        if len(lost):
            self.search(lost)

    def shrink(self, b: int) -> None:
        """Keep only ``b`` entries; the outer bound then holds for the others, too."""
        self.low = np.column_stack([self.low[:, :b], self.low[:, b:].min(1)])
        self.near = self.near[:, :b]


def assigned(state: DataFrame, books: np.ndarray, drift: np.ndarray | None) -> DataFrame:
    """``state`` with the nearest entry of each part and its bounds; ``drift`` is null where no bounds are known yet.

    Each batch of rows adapts how many entries it keeps: as many as 99 % of its
    parts needed, between an eighth of the entries (at first) and a sixteenth.
    """
    parts, k, width = books.shape
    least, most = max(1, k // 16), max(1, k // 8)

    def find(x: np.ndarray, near: np.ndarray | None, low: np.ndarray | None) -> tuple[np.ndarray, ...]:
        found = []
        for p in range(parts):
            of_part = Bounds(x[:, p], books[p], most)
            if near is None:
                of_part.search(np.arange(len(x)))
            else:
                of_part.move(near[:, p], low[:, p], drift[p])
            found.append(of_part)
        if near is not None:
            used = int(np.quantile([f.used for f in found], 0.99, method="higher"))
            for f in found:
                f.shrink(min(max(used, least), f.near.shape[1]))
        stack = lambda values: np.stack(values, 1).reshape(len(x), -1).astype(np.int32)
        return stack([f.near for f in found]), stack([f.low for f in found]), np.sum([f.error for f in found], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # rows of one batch may come from batches that kept different numbers of entries
            kept = whole["near"].value_lengths().fill_null(0).to_numpy() if drift is not None else np.zeros(len(whole), int)
            for size in np.unique(kept):
                batch = whole.filter(pa.array(kept == size))
                x = matrix(batch["vector"], parts * width).reshape(-1, parts, width)
                near = low = None
                if drift is not None:
                    near = matrix(batch["near"], size).reshape(len(x), parts, -1)
                    low = matrix(batch["low"], size + parts).reshape(len(x), parts, -1)
                near, low, error = find(x, near, low)
                columns = [batch["vec_id"], batch["label"], batch["vector"], lists(near), lists(low), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "near", "low", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in state.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>, near array<int>, low array<int>, error long"
    return python_ready(state).mapInArrow(run, schema)


def moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of the parts it is nearest to, rounded down; unused entries stay.

    Tasks send one row of sums for each used entry, whatever the number of vectors.
    """
    parts, k, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * k, width + 1), np.int64)
        for batch in batches:
            x = matrix(batch["vector"], parts * width).reshape(-1, width)
            x = np.column_stack([x, np.ones(len(x), np.int64)])
            entry = (matrix(batch["code"], parts) + np.arange(parts) * k).ravel()
            for c in range(width + 1):
                sums[:, c] += np.bincount(entry, x[:, c], parts * k).astype(np.int64)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), lists(sums[used])], ["entry", "sums"])

    code = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", (p * F.size("near") / parts).cast("int")))
    sums = state.select("vector", code.alias("code")).mapInArrow(add, "entry long, sums array<long>")
    total = sums.groupBy("entry").agg(F.array(*(F.sum(F.get("sums", F.lit(c))) for c in range(width + 1))).alias("sums"))
    out = books.reshape(-1, width).copy()
    for row in total.collect():  # at most one row for each entry
        out[row.entry] = [s // row.sums[-1] for s in row.sums[:-1]]
    return out.reshape(books.shape)


def with_label_errors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``: the sum of ``error`` over all rows of the same label, nulls together."""
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    hot = F.broadcast(labels.where((F.col("n") >= HOT_SHARE * rows.count()) | F.col("label").isNull()).toDF("_label", "label_error", "_n"))
    same = F.col("label").eqNullSafe(F.col("_label"))
    rare = rows.join(hot, same, "left_anti").join(labels, "label")
    return rows.join(hot, same).select(*rows.columns, "label_error").union(rare.select(*rows.columns, "label_error"))


def vector_codes(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Product codes of all vectors, with codebooks learned from all of them.

    Components count as floor(256 * x). Vectors are cut into ``parts`` equal parts. Each
    part's codebook starts as that part of the vectors with the ``entries`` (at most
    256) least ids. In each round every part goes to its nearest entry, and every entry
    moves to the mean of its parts, rounded down. Bounds on distances are kept
    between rounds, so that most distances are not computed again.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared distance
    of the vector to its code), ``label_error`` (sum over the rows with its ``label``) and
    ``codebooks_sha256``, a digest of all final entries.

    Rows whose vector is null or holds null, infinite or NaN components are left
    out; shorter vectors are filled up with zeros. Repeated rows and rows without an
    id count like all others; null ids come last. An empty table gives no rows; other
    columns are ignored.
    """
    with Scratch(embeddings.sparkSession, "vector-codes") as scratch:
        state = scratch.table(whole_vectors(embeddings).select("vec_id", "label", "vector"))
        longest = state.agg(F.max(F.size("vector"))).first()[0] or 0
        width = max(1, -(-longest // parts))
        first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
        books = np.zeros((len(first), parts * width), np.int64)
        for book, row in zip(books, first):
            book[: len(row.vector)] = row.vector
        books, drift = books.reshape(-1, parts, width).swapaxes(0, 1), None
        for _ in range(rounds):
            state = scratch.table(assigned(state, books, drift))
            scratch.drop(len(scratch.made) - 1)
            moved = moved_books(state, books)
            drift = np.ceil(np.sqrt(((moved - books) ** 2).sum(2))).astype(np.int64)
            books = moved
        code = F.transform(
            F.sequence(F.lit(0), F.lit(parts - 1)),
            lambda p: F.lpad(F.lower(F.hex(F.get("near", (p * F.size("near") / parts).cast("int")))), 2, "0"),
        )
        coded = scratch.table(assigned(state, books, drift).select("vec_id", "label", F.array_join(code, "").alias("code"), "error"))
        digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
        out = with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
        return scratch.table(out, keep=True)
