"""Language of texts, word by word, with a linear-chain conditional random field.

Each word is scored for each language from its affixes and n-grams (two to four
bytes, blanks at its ends included) and from its place in a lexicon. Learned
transitions between neighbouring words then weigh the scores by forward-backward,
so that a few borrowed words do not change their surroundings, while a real
switch of language does.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.shingles import SPACE, word_hashes
from funnelchain.llm.workers import python_ready

#: Words in a chain; longer texts are labelled in several chains.
CHAIN = 64
GRAMS, LEXICON = 1 << 16, 1 << 18
#: Bytes with blanks as one byte and A-Z as a-z.
PLAIN = np.arange(256, dtype=np.uint32)
PLAIN[SPACE] = 32
PLAIN[65:91] += 32
LETTER = np.array([97 <= c < 123 or 65 <= c < 91 or c > 127 for c in range(256)])
TEXT_BLOCK = 1_000_000
RESULT = "lang_pred string, score double, second_lang string, second_share double, familiar double"


@dataclass
class Words:
    """Feature rows of the words of some texts; ``first`` is where each word's n-grams start."""

    grams: np.ndarray
    first: np.ndarray
    lexicon: np.ndarray
    text: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        encoded = [b" " + t.encode("utf-8", "replace") for t in texts]
        raw = np.frombuffer(b"".join(encoded) + b"   ", np.uint8)
        b = PLAIN[raw]
        blank = b == 32
        a, b1, b2, b3 = b[:-3], b[1:-2], b[2:-1], b[3:]
        mult, shift = np.uint32(2654435761), np.uint32(16)
        two = (a << np.uint32(8)) | b1
        three = (((two << np.uint32(8)) | b2) * mult) >> shift
        four = (((two << np.uint32(16)) | (b2 << np.uint32(8)) | b3) * mult) >> shift
        # an n-gram with a blank inside says nothing: row 0 of its table stays 0
        within = ~blank[1:-2]
        two = np.where(within | ~blank[:-3], two, 0)
        three = np.where(within, three, 0)
        four = np.where(within & ~blank[2:-1], four, 0)
        starts = np.flatnonzero(blank[:-3] & within)
        ends = np.cumsum([len(e) for e in encoded])
        hashes = word_hashes(b" ".join(encoded).decode("utf-8", "replace")) if len(starts) else np.empty(0, np.uint64)
        letters = np.logical_or.reduceat(LETTER[raw[:-3]], starts) if len(starts) else np.empty(0, bool)
        return cls(
            np.stack([two, three + GRAMS, four + 2 * GRAMS]).astype(np.int32),
            starts,
            (hashes >> np.uint64(46)).astype(np.int32) + 3 * GRAMS,
            np.searchsorted(ends, starts, "right"),
            letters,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each word for each language."""
        by_place = weights[self.grams[0]]
        by_place += weights[self.grams[1]]
        by_place += weights[self.grams[2]]
        return np.add.reduceat(by_place, self.first, axis=0) + weights[self.lexicon]


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray, count_moves: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Probabilities of each word's language and, if asked for, expected transitions.

    ``scores`` is chains x words x languages, ``real`` marks words that exist (a
    chain's first ones), and ``moves`` holds the transitions' scores.
    """
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, weight.shape[1]):
        now = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(weight.shape[1] - 2, -1, -1):
        now = (weight[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    found = ahead * back
    found /= found.sum(axis=2, keepdims=True)
    if not count_moves:
        return found, None
    arrive = weight[:, 1:] * back[:, 1:]
    pairs = np.einsum("ntx,nty->ntxy", ahead[:, :-1], arrive) * step
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return found, (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))


@dataclass
class LanguageModel:
    """Languages, the weight of each feature for each of them, and scores of transitions."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def __post_init__(self):
        self.learned = self.weights[GRAMS : 2 * GRAMS].any(axis=1)

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text, the expected share of its words (of those with letters) in each language.

        A last column has the share of its n-grams of three bytes that any of the languages has.
        """
        words = Words.of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if not len(words.first) or not self.languages:
            return np.pad(total, ((0, 0), (0, 1)))
        begin = np.searchsorted(words.text, np.arange(len(texts) + 1))
        n = np.diff(begin)
        chains = -(-n // CHAIN)
        rank = np.arange(len(words.text)) - begin[words.text]
        chain = (np.cumsum(chains) - chains)[words.text] + rank // CHAIN
        scores = np.zeros((chains.sum(), CHAIN, len(self.languages)), np.float32)
        real = np.zeros(scores.shape[:2], bool)
        scores[chain, rank % CHAIN] = words.scores(self.weights)
        real[chain, rank % CHAIN] = True
        found = forward_backward(scores, real, self.moves, False)[0][chain, rank % CHAIN]
        counted = found * words.has_letter[:, None]
        filled = n > 0
        total[filled] = np.add.reduceat(counted, begin[:-1][filled], axis=0)
        grams = words.grams[1] - GRAMS
        edges = np.append(words.first, len(grams))[begin]
        count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[edges])
        familiar = count(self.learned[grams]) / np.maximum(count(grams > 0), 1)
        return np.column_stack([total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9), familiar])


def code_switched(texts: list[np.ndarray], rng: np.random.Generator, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of ``count`` chains, each made of runs of 8 words or more from random texts.

    ``texts`` are the word numbers of each text. Also returns where each run's text stands in ``texts``.
    """
    chosen = rng.integers(len(texts), size=(count, 4))
    cuts = np.sort(rng.integers(1, 9, size=(count, 3)) * 8, axis=1)
    part = (np.arange(CHAIN)[None, :, None] >= cuts[:, None, :]).sum(axis=2)
    source = np.take_along_axis(chosen, part, axis=1)
    size = np.array([len(t) for t in texts])
    first = np.array([t[0] for t in texts])
    offset = rng.integers(1 << 30, size=(count, 4))
    place = (np.take_along_axis(offset, part, axis=1) + np.arange(CHAIN)) % size[source]
    return first[source] + place, source


def train(texts: list[str], langs: list[str], rounds: int = 150, seed: int = 5) -> LanguageModel:
    """Fit the field to labelled texts by stochastic gradients (AdaGrad) on code-switched chains made of them."""
    languages = sorted(set(langs))
    size = len(languages)
    weights = np.zeros((3 * GRAMS + LEXICON, size), np.float32)
    moves = np.zeros((size, size), np.float32)
    words = Words.of(texts)
    begin = np.searchsorted(words.text, np.arange(len(texts) + 1))
    used = [i for i in range(len(texts)) if begin[i + 1] > begin[i]]
    if size < 2 or not used:
        return LanguageModel(languages, weights, moves)
    spans = [np.arange(begin[i], begin[i + 1]) for i in used]
    label = np.array([languages.index(langs[i]) for i in used])
    last = np.append(words.first[1:], words.grams.shape[1])
    rng = np.random.default_rng(seed)
    squares, move_squares = np.full_like(weights, 1e-2), np.full_like(moves, 1.0)
    real = np.ones((128, CHAIN), bool)
    for _ in range(rounds):
        chosen, source = code_switched(spans, rng, len(real))
        truth = label[source]
        flat = chosen.ravel()
        n = last[flat] - words.first[flat]
        starts = np.cumsum(n) - n
        places = np.repeat(words.first[flat] - starts, n) + np.arange(n.sum())
        part = Words(words.grams[:, places], starts, words.lexicon[flat], flat, flat)
        found, pairs = forward_backward(part.scores(weights).reshape(*chosen.shape, size), real, moves, True)
        error = found.reshape(-1, size)
        error[np.arange(len(flat)), truth.ravel()] -= 1
        rows = np.concatenate([*part.grams, part.lexicon])
        errors = np.concatenate([np.repeat(error, n, axis=0)] * 3 + [error])
        seen, at = np.unique(rows, return_inverse=True)
        slope = np.stack([np.bincount(at, errors[:, k], len(seen)) for k in range(size)], axis=1) / len(real)
        squares[seen] += slope**2
        weights[seen] -= 0.1 * slope / np.sqrt(squares[seen])
        weights[[0, GRAMS, 2 * GRAMS]] = 0
        real_pairs = np.zeros_like(moves)
        np.add.at(real_pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        slope = (pairs - real_pairs) / len(real)
        move_squares += slope**2
        moves -= 0.5 * slope / np.sqrt(move_squares)
    return LanguageModel(languages, weights, moves)


def learn_languages(labelled: DataFrame, per_language: int = 400, characters: int = 2000) -> LanguageModel:
    """A model of every value of ``lang``, from about ``per_language`` texts of each.

    The texts are chosen by a hash of their id, so the sample is the same each
    time. Of a text longer than ``characters``, that many are learned from, beginning
    at a place that the hash picks. So the sample grows with the number of languages, not
    with the number of texts or their length. One task learns from it, and the driver gets
    the model only. Rows without text or lang are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count()
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    chosen = labelled.join(F.broadcast(counts), "lang").where(share * F.col("count") <= per_language)
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    sample = chosen.select("doc_id", F.substring("text", begin, F.lit(characters)).alias("text"), "lang")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["text", "lang"]), *batches])
        # most weights are 0, so a packed model is small
        yield pd.DataFrame({"model": [zlib.compress(pickle.dumps(train(rows["text"].tolist(), rows["lang"].tolist())), 1)]})

    in_order = python_ready(sample).repartition(1).sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    found = in_order.select("text", "lang").mapInPandas(fit, "model binary").first()
    return pickle.loads(zlib.decompress(found.model)) if found else train([], [])


def language_of(text: Column, model: Broadcast) -> Column:
    """RESULT of each whole text; ``model`` is a broadcast LanguageModel."""

    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        names = np.array([*model.value.languages, "und", "und"], object)
        texts = texts.fillna("")
        blocks = texts.groupby((texts.str.len().cumsum() // TEXT_BLOCK).to_numpy())
        shares = np.concatenate([np.zeros((0, len(names) - 1)), *(model.value.shares(b.tolist()) for _, b in blocks)])
        familiar = shares[:, -1]
        shares = np.pad(shares[:, :-1], ((0, 0), (0, 2)))
        order = np.argsort(-shares, axis=1, kind="stable")[:, :2]
        known = np.array([len(names) > 2 and any(map(str.isalpha, t)) for t in texts], bool)
        best, second = np.clip(np.take_along_axis(shares, order, axis=1), 0, 1).T
        return pd.DataFrame({
            "lang_pred": np.where(known, names[order[:, 0]], "und"),
            "score": np.where(known, best, 0),
            "second_lang": np.where(known & (second > 0), names[order[:, 1]], None),
            "second_share": np.where(known, second, 0),
            "familiar": familiar,
        })

    return label(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of each whole text, and the next one in code-switched texts.

    Returns ``doc_id, lang_pred, score, second_lang, second_share``; ``score`` is the
    expected share of words in the main language. A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model knows no language.
    Repeated rows give repeated results; an empty table gives no rows; other
    columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    found = python_ready(docs).select("doc_id", language_of(F.col("text"), held).alias("found"))
    return found.select("doc_id", "found.*").drop("familiar")


def with_known_language(docs: DataFrame, model: LanguageModel, least_familiar: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in languages of the model, one or several of them in a text.

    Texts without letters go, and those of whose n-grams of three bytes less than
    ``least_familiar`` occur in any text that the model has learned from. A model of one
    language can't tell others from it and keeps all texts with letters; one that
    knows no language keeps all rows.
    """
    if not model.languages:
        return docs
    held = docs.sparkSession.sparkContext.broadcast(model)
    found = language_of(F.col("text"), held)
    familiar = found["familiar"] >= (least_familiar if model.learned.any() else 0)
    return python_ready(docs).where((found["lang_pred"] != "und") & familiar)


def is_held_out() -> Column:
    """A third of the documents, by their id, that language models are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
