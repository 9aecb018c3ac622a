"""Packing documents into training sequences, in their order, with few cuts and little padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from funnelchain.llm.tokens import whole_tokens, worker_encoder
from funnelchain.llm.workers import python_ready

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, padding long"
)
#: Tokens of padding that a cut is worth: between documents, after a sentence, inside one.
CUT_COST = {"document": 0, "sentence": 8, "inside": 256}


def window_cuts(at: list[int], cost: list[int], size: int) -> tuple[list[float], list[int]]:
    """Cheapest windows that end at each allowed cut.

    ``at`` are increasing cut positions starting with 0, no two neighbours
    further apart than ``size``; ``cost`` is what a cut there costs. A window
    from cut i to cut j holds at most ``size`` tokens and costs its padding and
    ``cost[j]``. Returns each cut's least total cost and the previous cut on
    the way to it. The padding is linear in both ends, so the best start is the
    least of ``total + position`` over a sliding range, which a monotone queue
    yields in constant time.
    """
    total, before = [0.0] * len(at), [0] * len(at)
    queue = deque([(at[0], at[0], 0)])  # (total + position, position, index), increasing in both
    for j in range(1, len(at)):
        p = at[j]
        while queue[0][1] < p - size:
            queue.popleft()
        best, _, i = queue[0]
        t = best + size - p + cost[j]
        total[j], before[j] = t, i
        t += p
        while queue and queue[-1][0] >= t:
            queue.pop()
        queue.append((t, p, j))
    return total, before


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, and what each cut costs.

    Ends of documents and sentences, and inside sentences that leave a gap of
    more than an eighth of a window, every eighth of a window.
    """
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[1:][sentence_end[ids]] = CUT_COST["sentence"]
    cost[doc_ends] = CUT_COST["document"]
    cost[0] = 0
    at = np.flatnonzero(cost >= 0)
    if at[-1] != len(ids):
        at = np.append(at, len(ids))
    step = size // 8
    gaps = np.flatnonzero(np.diff(at) > step)
    inside = [np.arange(at[g] + step, at[g + 1], step) for g in gaps]
    at = np.unique(np.concatenate([at, *inside]))
    return at, np.where(cost[at] < 0, CUT_COST["inside"], cost[at])


class Stream:
    """Tokens of one task's documents in order; gives out finished sequences and holds back the open end."""

    def __init__(self, size: int, sentence_end: np.ndarray, first_sequence: int):
        self.size, self.sentence_end, self.sequence = size, sentence_end, first_sequence
        self.doc_id, self.start, self.length, self.doc_tokens = [np.empty(0, np.int64)] * 4
        self.ids = np.empty(0, np.uint32)

    def add(self, doc_ids: np.ndarray, ids: list[np.ndarray]) -> None:
        n = np.array([len(x) for x in ids], np.int64)
        self.ids = np.concatenate([self.ids, *ids])
        self.doc_id = np.concatenate([self.doc_id, doc_ids])
        self.start = np.concatenate([self.start, np.zeros(len(n), np.int64)])
        self.length, self.doc_tokens = np.concatenate([self.length, n]), np.concatenate([self.doc_tokens, n])

    def take(self, last: bool) -> pd.DataFrame:
        """Pieces of all sequences that are settled; with ``last``, of everything."""
        ends = np.cumsum(self.length)
        at, cost = allowed_cuts(self.ids, ends, self.sentence_end, self.size)
        total, before = window_cuts(at.tolist(), cost.tolist(), self.size)
        final = np.flatnonzero(at > at[-1] - self.size)
        j = int(final[np.argmin(np.asarray(total)[final])])
        cuts = [at[j]]
        while j:
            j = before[j]
            cuts.append(at[j])
        cuts.reverse()
        if last and cuts[-1] < len(self.ids):
            # the open end is under one window: powers of two need no padding
            rest = int(len(self.ids) - cuts[-1])
            for bit in range(rest.bit_length() - 1, -1, -1):
                if rest >> bit & 1:
                    cuts.append(cuts[-1] + (1 << bit))
        out = self.pieces(np.asarray(cuts, np.int64), ends)
        self.drop(int(cuts[-1]), ends)
        return out

    def pieces(self, cuts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        begins = ends - self.length
        starts = np.unique(np.concatenate([cuts[:-1], begins[begins < cuts[-1]]]))
        stops = np.append(starts[1:], cuts[-1])[: len(starts)]
        doc = np.searchsorted(ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right") - 1
        held = np.diff(cuts)
        padding = np.where(held & (held - 1), self.size - held, 0)
        out = pd.DataFrame({
            "doc_id": self.doc_id[doc],
            "start": self.start[doc] + starts - begins[doc],
            "length": stops - starts,
            "ids_crc32": [crc32(self.ids[a:b]) for a, b in zip(starts, stops)],
            "doc_tokens": self.doc_tokens[doc],
            "sequence_id": self.sequence + window,
            "offset": starts - cuts[window],
            "padding": padding[window],
        })
        self.sequence += len(held)
        return out

    def drop(self, taken: int, ends: np.ndarray) -> None:
        self.ids = self.ids[taken:].copy()
        keep = ends > taken
        cut = np.maximum(taken - (ends - self.length)[keep], 0)
        self.doc_id, self.doc_tokens = self.doc_id[keep], self.doc_tokens[keep]
        self.start, self.length = self.start[keep] + cut, self.length[keep] - cut


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the stream of documents into sequences of at most ``size`` tokens.

    A document's ids are those of the tokenizer file for its whole text and then
    ``end_id``. Documents keep the order of the input files; each task packs its
    own share as it streams by, so nothing is shuffled and only one batch of
    rows is held. Each row of the result is a piece of a document: where it
    starts there, its length and CRC-32, and its place in a sequence; ``padding``
    is what the sequence lacks to ``size`` (none at a power of two).

    A null or empty text is just ``end_id``. An empty table gives no rows. A
    text longer than a sequence is spread over several. Repeated rows are packed
    once each; other columns are ignored.
    """
    proven = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_path))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = worker_encoder(tokenizer_path, proven, False)
        stream = Stream(size, encode.sentence_ends(), TaskContext.get().partitionId() << 32)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            # long texts: a few million bytes at a time
            texts = batch["text"].fillna("")
            part = (texts.str.len().cumsum() // 4_000_000).to_numpy()
            for _, rows in batch.assign(text=texts).groupby(part):
                stream.add(rows["doc_id"].to_numpy("int64"), [np.frombuffer(encode(t) + end, "<u4") for t in rows["text"]])
                yield stream.take(last=False)
        if len(stream.ids):
            yield stream.take(last=True)

    return python_ready(docs).select("doc_id", "text").mapInPandas(pack, PIECES)
