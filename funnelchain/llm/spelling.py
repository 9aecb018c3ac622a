"""Spelling variants: words one edit apart, and the frequent word that each one is a form of."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch
from funnelchain.llm.workers import python_ready

#: For each Latin-1 byte: letters as they are, A-Z as a-z, and a blank for everything else.
LETTERS = bytes(c if c >= 0xC0 or chr(c).isascii() and chr(c).isalpha() else 32 for c in range(256)).lower()
#: Distinct words that a task holds before it hands on their counts.
HELD_WORDS = 1_000_000


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters (A-Z, a-z and U+00C0 to U+00FF) of all texts, with A-Z as a-z.

    Words shorter than ``min_length`` or rarer than ``min_count`` are left out. Null
    and empty texts have no words, repeated rows count again, and other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table() -> pd.DataFrame:
            long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
            return pd.DataFrame(long, columns=["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                # one byte a character: those outside Latin-1 become "?", which ends a word as well
                counts.update(text.encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > HELD_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    counted = python_ready(docs).select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def around_edit(word: Column, size: Column, longer: Column | int) -> Column:
    """What one edit leaves of a word of ``size`` characters, for each place where the edit may be.

    The word has two halves, of which an edit spares one. The other half has two
    halves of its own, of which one is spared too. ``word`` may be the word itself or
    one that is ``longer`` by an edit, which moves all that follows the edit.
    """
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(size / 4), half, half + F.floor((size - half) / 2), size]

    def spared(i: int) -> Column:
        before = F.substring(word, 1, cuts[i].cast("int"))
        after = F.substring(word, (cuts[i + 1] + longer + 1).cast("int"), F.length(word))
        return F.concat_ws(" ", size, F.lit(i), before, after)

    return F.array(*map(spared, range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all ordered pairs of ``words`` (``word, n``) that differ by exactly one edit.

    An edit inserts, deletes or replaces one character. The method is asymmetric:
    one word gives the chunks that an edit can spare, the other gives its grams of
    the same lengths, at the places to which an edit can move those chunks.
    """
    size = F.length("word")
    chunks = words.select("word", F.explode(around_edit(F.col("word"), size, 0)).alias("key"))
    grams = F.concat(*(around_edit(F.col("word"), size - longer, longer) for longer in (-1, 0, 1)))
    met = chunks.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(grams).alias("key")), "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: where the links ``word, form`` lead to in the end. They must not run in circles."""
    steps = forms.toDF("word", "root")
    while True:
        ahead = steps.toDF("root", "next")
        moved = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = scratch.table(moved)
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words of a corpus and the more frequent spelling of each.

    Returns ``word, form, root, n, n_near, form_n`` for each word of ``word_counts``.
    ``n_near`` counts the words that differ by one edit. The most frequent of them
    (of several, the first in code-point order) is the word's ``form`` if it occurs
    at least ``ratio`` (over 1) times as often; else ``form`` is null. ``root`` is the
    last form of forms, or the word itself. An empty table gives no rows.
    """
    with Scratch(docs.sparkSession, "spelling") as scratch:
        words = scratch.table(word_counts(docs, min_length, min_count))
        first = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("first")
        near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
        better = F.col("first.near_n") >= ratio * F.col("n")
        found = scratch.table(
            words.join(near, "word", "left").select(
                "word",
                "n",
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(better, F.col("first.near")).alias("form"),
                F.when(better, F.col("first.near_n")).alias("form_n"),
            )
        )
        ends = roots(found.where("form is not null").select("word", "form"), scratch)
        out = found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
        return scratch.table(out.select("word", "form", "root", "n", "n_near", "form_n"), keep=True)
