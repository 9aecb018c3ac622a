import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from funnelchain.llm import language
from funnelchain.llm.language import forward_backward, identify_languages, is_held_out, learn_languages, with_known_language
from funnelchain.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    for length in (1, 3, 5):
        real = np.arange(5)[None] < length
        total, words, pairs = 0, np.zeros((length, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=length):
            p = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += p
            for t, y in enumerate(path):
                words[t, y] += p
            for a, b in itertools.pairwise(path):
                pairs[a, b] += p
        found, moved = forward_backward(np.where(real[..., None], scores, 0), real, moves, True)
        assert np.allclose(found[0, :length], words / total)
        assert np.allclose(moved, pairs / total)


def test_code_switched_and_odd_texts(spark):
    """Texts made up for the test, in two languages with their own letters."""
    rng = np.random.default_rng(2)
    word = lambda letters: "".join(rng.choice(list(letters), rng.integers(2, 8)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    rows = [(i, text("abcdef", 40) if i % 2 else text("uvwxyé", 40), "aa" if i % 2 else "uu") for i in range(200)]
    model = learn_languages(spark.createDataFrame([(*r, "") for r in rows] + [(None, None, "aa", ""), (7, "x", None, "")], SCHEMA))
    texts = [None, "", "12 -- 34", text("abcdef", 5000), text("abcdef", 30) + " " + text("uvwxyé", 60), "½"]
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], SCHEMA)
    out = [tuple(r) for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert [r[1] for r in out] == ["und", "und", "und", "aa", "uu", "und"]
    assert out[3][2] > 0.95 and 0.6 < out[4][2] < 0.75 and out[4][3] == "aa"
    assert identify_languages(docs.limit(0), model).collect() == []
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_texts_in_several_known_languages_stay_and_unknown_ones_go(spark):
    """Texts made up for the test, in three languages with their own letters and one never seen."""
    rng = np.random.default_rng(3)
    text = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    letters = ["abcde", "fghij", "uvwxy"]
    rows = [(i, text(letters[i % 3], 60), letters[i % 3], "") for i in range(90)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, count string")
    mixed = " ".join(text(x, 20) for x in letters)
    docs = spark.createDataFrame([(1, mixed), (2, text("мовна", 40)), (3, text("klmno", 40)), (4, "12"), (5, None), (6, text("fghij", 9))], "doc_id long, text string")
    kept = lambda labelled: sorted(r.doc_id for r in with_known_language(docs, learn_languages(labelled)).collect())
    assert kept(labelled) == [1, 6]
    assert kept(labelled.where("lang = 'abcde'")) == [1, 2, 3, 6]
    assert kept(labelled.limit(0)) == [1, 2, 3, 4, 5, 6]


def test_a_task_learns_and_not_the_driver(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, langs: (os.getpid(), texts, langs))
    rows = [(2, "two", "b", ""), (None, "none", "a", ""), (1, "one", "a", "")]
    process, texts, langs = learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert process != os.getpid() and (texts, langs) == (["one", "two", "none"], ["a", "b", "a"])


def test_large_and_rare_languages_are_learned(spark):
    many = spark.range(1 << 23).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("aa").alias("lang"))
    assert learn_languages(many, per_language=4).languages == ["aa"]
    rare = spark.createDataFrame([(i, " ", f"l{i:03}", "") for i in range(210)], SCHEMA)
    assert learn_languages(rare).languages == [f"l{i:03}" for i in range(210)]


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where(is_held_out()).select("doc_id", "lang")
    both = found.join(docs, "doc_id").where("lang is not null").select("lang", "lang_pred", "held_out").collect()
    assert len(both) > 200 and all(r.held_out for r in both)
    assert sum(r.lang == r.lang_pred for r in both) >= 0.98 * len(both)
