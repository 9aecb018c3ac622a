"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Shares that are bad when high; each is cut at multiples of 1 / STEPS.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
STEPS = 200


def covered_by_repeats(hashes: Column) -> Column:
    """Words inside 5-word windows that occur more than once; ``hashes`` are the windows' in order."""
    ordered = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

    def repeated(s: Column) -> Column:
        same = lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])
        return F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    # a one-element array binds the sorted windows once for the whole expression
    starts = F.get(F.transform(F.array(ordered), repeated), F.lit(0))
    add = lambda acc, at: F.struct(
        (acc["n"] + at + 5 - F.greatest(at, acc["end"])).cast("long").alias("n"), (at + 5).cast("long").alias("end")
    )
    zero = F.lit(0).cast("long")
    total = F.aggregate(starts, F.struct(zero.alias("n"), zero.alias("end")), add, lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), zero).otherwise(total)


def text_measures(docs: DataFrame, stratum: Column) -> DataFrame:
    """Counts of each document that the rules are made of."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    removed = lambda chars: F.length(F.translate(text, chars, "")).cast("long")
    parts = docs.select(
        "doc_id",
        stratum.alias("stratum"),
        words.alias("words"),
        lines.alias("lines"),
        removed(BLANKS).alias("word_chars"),
        (F.length(text) - removed(SYMBOLS)).alias("n_symbols"),
    )
    window = lambda i: F.xxhash64(F.slice("words", i, 5))
    hashes = F.when(F.size("words") > 5, F.transform(F.sequence(F.lit(1), F.size("words") - 4), window))
    counted = parts.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(hashes, F.array().cast("array<bigint>")).alias("hashes"),
    )
    return counted.withColumn("n_repeat_words", covered_by_repeats(F.col("hashes"))).drop("hashes")


def log_factorial(x: Column) -> Column:
    """Exact up to 20, then Stirling's series (error under 1e-12)."""
    small = F.log(F.factorial(F.least(x, F.lit(20)).cast("int")).cast("double"))
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(x <= 20, small).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial count of ``n`` trials, for k below its mean; 1 above it.

    Summed from k downwards until further terms cannot matter.
    """
    x, m = k.cast("double"), n.cast("double")
    top = F.exp(log_factorial(m) - log_factorial(x) - log_factorial(m - x) + x * math.log(p) + (m - x) * math.log1p(-p))
    reach = F.least(k, F.ceil(40 * F.sqrt(m)) + 100)
    step = lambda acc, i: F.struct(
        (acc["term"] * (x - i) / (m - x + i + 1) * ((1 - p) / p)).alias("term"), (acc["sum"] + acc["term"]).alias("sum")
    )
    start = F.struct(top.alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), reach), start, step, lambda acc: acc["sum"])
    return F.when(k > n * p, F.lit(1.0)).otherwise(total)


def share_step(rule: str) -> Column:
    """A share as a number of steps, rounded up; 0 where it has no denominator."""
    over, under = map(F.col, RULES[rule])
    return F.coalesce(F.ceil(STEPS * F.try_divide(over, under)), F.lit(0)).cast("int")


def safe_cutoffs(good: DataFrame, limit: float, error: float) -> DataFrame:
    """For each stratum and rule, the last step that must be kept.

    ``good`` holds the steps of documents known to be good. Cutoffs are tested from
    the loosest on; a cutoff is safe if, were its true false-rejection rate above
    ``limit``, so few rejections would have probability ``error`` at most, divided
    by the number of rules and strata. Testing ends at the first unsafe one, so
    that the order needs no further correction. A stratum with too few good
    documents to prove anything gets no cutoff.
    """
    strata = good.select("stratum").distinct().count()
    level = error / (len(RULES) * max(strata, 1))
    steps = good.select("stratum", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "step"))
    counts = steps.groupBy("stratum", "rule", "step").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum", "rule")
    rejected = F.sum("n").over(whole.orderBy(F.desc("step")))
    tested = counts.select("stratum", "rule", "step", rejected.alias("k"), F.sum("n").over(whole).alias("n"))
    unsafe = F.max(F.when(binomial_tail(F.col("k"), F.col("n"), limit) > level, F.col("step")))
    provable = F.max("n") * math.log1p(-limit) <= math.log(level)
    cutoffs = tested.groupBy("stratum", "rule").agg(F.when(provable, unsafe).otherwise(STEPS * 1000).alias("cutoff"))
    return cutoffs.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"{r}_cutoff") for r in RULES))


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.01, error: float = 0.05
) -> DataFrame:
    """Counts of each document, whether it fails the fixed rules, and whether it is kept.

    A document fails the fixed rules with under 10 words, or if over a fifth of
    its words lie in repeated 5-word windows. The others are rejected when a
    share in ``RULES`` exceeds its stratum's cutoff. Cutoffs are the strictest
    that reject at most ``limit`` of the stratum's good documents (``labels`` with
    quality 1), with probability 1 - ``error`` for all strata and rules together.

    A null or empty text has no words and fails. A null stratum is one of its
    own; a stratum without labels has no cutoffs. Repeated rows give repeated
    results; labels without a document and repeated labels change nothing; an
    empty table gives no rows; other columns are ignored.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        measures = text_measures(docs, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
        measures = scratch.table(measures.withColumns({r: share_step(r) for r in RULES}))
        good = labels.where("quality = 1").select("doc_id").distinct()
        failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
        measures = measures.withColumn("base_failed", failed)
        cutoffs = safe_cutoffs(measures.where("not base_failed").join(good, "doc_id", "left_semi"), limit, error)
        within = F.lit(True)
        for r in RULES:
            within &= F.coalesce(F.col(r) <= F.col(f"{r}_cutoff"), F.lit(True))
        judged = measures.join(cutoffs, "stratum", "left").select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & within).alias("kept"),
        )
        return scratch.table(judged, keep=True)
