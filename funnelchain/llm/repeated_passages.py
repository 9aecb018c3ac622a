"""Passages that repeat word by word across a corpus, wherever they begin and end in a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch
from funnelchain.llm.shingles import blocks, mix, shingles, words_of_block
from funnelchain.llm.workers import python_ready


def sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


class AnchoredRuns:
    """The runs of ``min_words`` words in a block of texts, each with its anchor.

    The anchor of a run is the least hash among its shorter runs of half the
    words, so equal runs have equal anchors, and neighbouring runs mostly share one.
    """

    def __init__(self, texts: list[str], min_words: int):
        words, self.ends = words_of_block(texts)
        half = min_words // 2
        self.width = min_words - half + 1
        self.parts = shingles(words, half)
        self.least = sliding(np.minimum, self.parts, self.width) if len(self.parts) >= self.width else self.parts[:0]
        left = np.repeat(self.ends, np.diff(self.ends, prepend=0))[: len(self.least)] - np.arange(len(self.least))
        self.least[left < min_words] = 0  # would go on in the next text

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The number of the text in which each word stands."""
        return np.searchsorted(self.ends, at, "right")

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor at each place that is one, and its text."""
        if not len(self.least):
            return self.least, self.text_of(self.least)
        at = np.flatnonzero(self.parts == sliding(np.maximum, np.pad(self.least, self.width - 1), self.width))
        return self.parts[at], self.text_of(at)

    def with_anchors(self, anchors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs with one of their text's ``anchors``: a hash, the text, and the first word's number there."""
        # neighbours mostly share an anchor, so each stretch of equal ones is looked up once
        begins = np.flatnonzero(np.diff(self.least, prepend=~self.least[:1]))
        wanted = own(np.concatenate(anchors), np.repeat(np.arange(len(anchors)), [len(a) for a in anchors]))
        found = np.isin(own(self.least[begins], self.text_of(begins)), wanted) & (self.least[begins] > 0)
        at = np.flatnonzero(np.repeat(found, np.diff(begins, append=len(self.least))))
        text = self.text_of(at)
        return mix(self.parts[at] * np.uint64(3) + self.parts[at + self.width - 1]), text, at - np.append(0, self.ends)[text]


def own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(1))


def seen_before(values: np.ndarray) -> np.ndarray:
    """Whether each value already stands further ahead."""
    again = np.ones(len(values), bool)
    again[np.unique(values, return_index=True)[1]] = False
    return again


def numbered_blocks(batch: pd.DataFrame) -> Iterator[tuple[slice, list[str]]]:
    """Blocks of the batch's texts, each with its rows."""
    first = 0
    for texts in blocks(batch["text"]):
        yield slice(first, first + len(texts)), texts
        first += len(texts)


def repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """Passages of at least ``min_words`` words that occur more than once, in one document or several.

    Words are compared without the case of A-Z; line breaks count as blanks.
    Returns ``doc_id``, ``first_word`` (from 0), ``n_words``, ``first_doc_id``
    (the least id of a document with the passage) and ``removed``, which is false
    for the first occurrence in that document only. Where the first document
    changes along a longer repeat, its parts are rows of their own and overlap.

    Null and short texts have no passages; documents without an id are left out.
    Rows that repeat a document's id and text count as one document. An empty
    table gives no rows; other columns are ignored.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, texts in numbered_blocks(batch):
                anchor, text = AnchoredRuns(texts, min_words).anchors()
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"].to_numpy()[rows][text], "anchor": anchor.view(np.int64), "again": seen_before(own(anchor, text))}
                )

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, texts in numbered_blocks(batch):
                shared = [a.view(np.uint64) for a in batch["anchors"][rows]]
                key, text, at = AnchoredRuns(texts, min_words).with_anchors(shared)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].to_numpy()[rows][text],
                        "at": at.astype(np.int32),
                        "key": key.view(np.int64),
                        "again": seen_before(own(key, text)),
                    }
                )

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        of_key = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.max("again").alias("twice"))
        return of_key.where("first_doc_id < last or twice").select(key, "first_doc_id")

    with Scratch(docs.sparkSession, "repeated-passages") as scratch:
        texts = python_ready(docs).where("doc_id is not null and text is not null").select("doc_id", "text")
        places = scratch.table(texts.mapInPandas(anchors, "doc_id long, anchor long, again boolean"))
        shared = places.join(repeated(places, "anchor").select("anchor"), "anchor").groupBy("doc_id")
        # documents with repeats grow with the corpus, so they are never broadcast
        marked = texts.join(shared.agg(F.collect_set("anchor").alias("anchors")).hint("merge"), "doc_id")
        windows = scratch.table(marked.mapInPandas(candidates, "doc_id long, at int, key long, again boolean"))
        found = windows.join(repeated(windows, "key"), "key").select(
            "doc_id", "at", "first_doc_id", (F.col("again") | (F.col("doc_id") != F.col("first_doc_id"))).alias("removed")
        )
        # places that follow one another are as far from their ranks
        of_first = Window.partitionBy("doc_id", "first_doc_id", "removed").orderBy("at")
        runs = found.withColumn("run", F.col("at") - F.dense_rank().over(of_first))
        passages = runs.groupBy("doc_id", "first_doc_id", "removed", "run").agg(
            F.min("at").cast("long").alias("first_word"), (F.max("at") - F.min("at") + min_words).cast("long").alias("n_words")
        )
        return scratch.table(passages.select("doc_id", "first_word", "n_words", "first_doc_id", "removed"), keep=True)
