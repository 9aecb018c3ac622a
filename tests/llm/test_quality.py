import math
import random
from collections import Counter

from pyspark.sql import functions as F

from funnelchain.llm.quality import binomial_tail, judge_quality

BLANKS = " \t\n\x0b\f\r"


def expected(text):
    text = text or ""
    words = "".join(" " if c in BLANKS else c for c in text).split(" ")
    words = [w for w in words if w]
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = Counter(windows)
    covered = {j for i, w in enumerate(windows) if twice[w] > 1 for j in range(i, i + 5)}
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
        n < 10 or 100 * len(covered) > 20 * n,
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n\n", "a b c d e", "a b c d e a b c d e", "é|é #\x0b<x> y", "a " * 3000]
    for _ in range(60):
        words = [rng.choice(["a", "b", "ça", "$x", "the", "dog", "ran"]) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs, labels).collect()}
    assert got == {i: expected(t) for i, t in rows}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 5, 40, 700, 3000) for k in (0, 1, 3, 20) if k <= n]
    df = spark.createDataFrame(cases, "k long, n long")
    for k, n, tail in df.select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k <= 0.01 * n else 1.0
        assert math.isclose(tail, exact, rel_tol=1e-9)


def test_cutoffs_reject_few_good_documents(spark):
    """Documents made up for the test: good ones are clean but for 0.2 %, bad ones are half symbols."""
    rng = random.Random(9)
    clean = lambda i: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    noisy = lambda i: " ".join(f"#### w{rng.randrange(10**6)}" for _ in range(8))
    rows = [(i, noisy(i) if i % 500 == 0 else clean(i), "en") for i in range(3000)]
    rows += [(i, noisy(i), "en") for i in range(3000, 3200)] + [(i, noisy(i), "few") for i in range(3200, 3210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3100)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert len(kept & set(range(3000))) >= 0.99 * 3000
    assert not kept & set(range(3000, 3200))
    assert kept >= set(range(3200, 3210))  # nothing can be proven for this stratum
