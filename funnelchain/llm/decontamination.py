"""Documents that hold copies of benchmark items, exact, edited or paraphrased."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.shingles import PUNCTUATION, shingles, word_hashes
from funnelchain.llm.workers import python_ready

#: Characters of benchmark items that are sent to every worker at a time.
BLOCK_CHARACTERS = 16_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words, whatever their case and punctuation."""
    return word_hashes(text.lower(), PUNCTUATION)


class Seeds:
    """N-grams of a block of items: where each occurs, found quickly in a text."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.ids = [i for i, _ in items]
        self.words = [plain_words(t) for _, t in items]
        grams = [shingles(w, size) for w in self.words]
        gram = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.size = size
        self.index()

    def index(self) -> None:
        self.near = np.zeros(1 << 22, bool)
        self.near[(self.gram >> np.uint64(42)).astype(np.int64)] = True

    def keep_rare(self, frequency: dict[int, int], share: float) -> None:
        """Keep each item's rarest n-grams: ``share`` of them, and all as rare as the last one."""
        count = np.array([frequency.get(g, 0) for g in self.gram.view(np.int64).tolist()], np.int64)
        order = np.lexsort((count, self.item))
        size = np.bincount(self.item, minlength=len(self.ids))
        first = np.cumsum(size) - size
        filled = size > 0
        most = np.zeros(len(size), np.int64)
        most[filled] = count[order][first[filled] + np.ceil(size[filled] * share).astype(np.int64) - 1]
        kept = count <= most[self.item]
        self.gram, self.item, self.at = self.gram[kept], self.item[kept], self.at[kept]
        self.index()

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that are seeds."""
        maybe = np.flatnonzero(self.near[(grams >> np.uint64(42)).astype(np.int64)])
        if not len(maybe) or not len(self.gram):
            return maybe[:0]
        found = np.minimum(np.searchsorted(self.gram, grams[maybe]), len(self.gram) - 1)
        return maybe[self.gram[found] == grams[maybe]]

    def places(self, grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each seed at ``at``, every item that has it and where in the text that item would begin."""
        low, high = np.searchsorted(self.gram, grams[at]), np.searchsorted(self.gram, grams[at], "right")
        n = high - low
        k = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self.item[k], np.repeat(at, n) - self.at[k]


def alignment_scores(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of ``item`` in each row of ``regions``, as a share of a perfect one."""
    slope = GAP * np.arange(regions.shape[1] + 1)
    last = np.zeros((len(regions), regions.shape[1] + 1), np.int64)
    best = np.zeros(len(regions), np.int64)
    for word in item:
        now = np.maximum(last + GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], last[:, :-1] + np.where(regions == word, MATCH, MISMATCH))
        # gaps along the text: the best earlier score, less a gap for each word since
        last = np.maximum.accumulate(now - slope, axis=1) + slope
        best = np.maximum(best, last.max(axis=1))
    return best / (MATCH * len(item))


def item_scores(seeds: Seeds, words: np.ndarray, grams: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, float]]:
    """``item, score`` of each item of which the text has a seed; every place is aligned, the best counts."""
    items, begins = seeds.places(grams, at)
    for item in np.unique(items):
        own = seeds.words[item]
        slack = len(own) // 4 + 2
        # places closer than the slack share a region
        begin = np.unique(begins[items == item] // slack) * slack - slack
        columns = begin[:, None] + np.arange(len(own) + 3 * slack)
        inside = (columns >= 0) & (columns < len(words))
        regions = np.where(inside, words[np.clip(columns, 0, len(words) - 1)], 0)
        step = max(1, 1_000_000 // regions.shape[1])
        yield int(item), max(alignment_scores(own, regions[k : k + step]).max() for k in range(0, len(regions), step))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that are small enough to send to every worker."""
    block, held = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        if block and held + len(row.text) > BLOCK_CHARACTERS:
            yield block
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += len(row.text)
    yield block


def benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, size: int = 3, rare: float = 0.5, least_score: float = 0.5
) -> DataFrame:
    """``doc_id, item_id, score`` for every document that holds something like a benchmark item.

    N-grams of ``size`` words join texts to items. Their frequency is counted over
    the whole corpus, and the ``rare`` share of each item's n-grams serve as seeds.
    Around each seed the item is aligned with the text, word by word; a score of 1
    is an exact copy, and copies of ``least_score`` or more are returned. Case and
    punctuation don't count. Seeds of three words also find copies in which every
    fourth word is changed.

    Items with under ``size`` words have no seeds and are never found. Null and
    empty texts match nothing. Repeated documents are all returned; repeated
    items give repeated matches. Empty tables give no rows; other columns are
    ignored. Items are sent to the workers in blocks, with one pass of the corpus
    for each.
    """
    texts = python_ready(docs).where("text is not null").select("doc_id", "text")
    context = docs.sparkSession.sparkContext

    def matches(block: list[tuple[int, str]]) -> DataFrame:
        seeds = Seeds(block, size)
        every = context.broadcast(seeds)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [np.empty(0, np.uint64)]
                for text in batch["text"]:
                    grams = shingles(plain_words(text), size)
                    found.append(grams[every.value.hits(grams)])
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"gram": gram.view(np.int64), "n": n})

        # at most one row for each n-gram of the block
        totals = texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        seeds.keep_rare({r.gram: r.n for r in totals.toLocalIterator()}, rare)
        chosen = context.broadcast(seeds)

        def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            s = chosen.value
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    words = plain_words(text)
                    grams = shingles(words, size)
                    at = s.hits(grams)
                    if len(at):
                        scores = item_scores(s, words, grams, at)
                        out += [(doc_id, s.ids[i], score) for i, score in scores if score >= least_score]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "score"])

        return texts.mapInPandas(align, "doc_id long, item_id long, score double")

    return reduce(DataFrame.union, map(matches, item_blocks(benchmark)))
