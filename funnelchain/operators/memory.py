"""Does the next step of a journey depend only on the present state, or also on the one before?"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.operators import markov

# tasks get this module by value, so executors need not have the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Memory matters where a chain without it would show as much dependence less often than this.
LEVEL = 0.01


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable exceeds ``x``."""
    half = x / 2
    if half <= 0:
        return 1.0
    a, tail = (0.5, math.erfc(math.sqrt(half))) if degrees % 2 else (1.0, math.exp(-half))
    while a < degrees / 2:
        tail += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        a += 1
    return tail


def dependence(cells: pd.DataFrame) -> pd.DataFrame:
    """Likelihood-ratio test of one state's cells ``previous_state, next_state, n`` for independence."""
    table = cells.pivot_table("n", "previous_state", "next_state", "sum", 0).to_numpy(float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    degrees = (table.shape[0] - 1) * (table.shape[1] - 1)
    g = 2 * sum(o * math.log(o / e) for o, e in zip(table.flat, expected.flat) if o > 0) if degrees else 0.0
    row = (cells["state"].iloc[0], max(g, 0.0), degrees, degrees > 0 and chi_square_tail(g, degrees) < LEVEL)
    return pd.DataFrame([row], columns=["state", "statistic", "degrees_of_freedom", "memory_matters"])


def path_memory(journeys: DataFrame, plain: DataFrame, stage=lambda df: df) -> DataFrame:
    """For each state and the one before it, the purchase probability with and without that memory.

    Pairs of successive states form a chain of their own, in which the next step depends on
    both. ``plain`` has ``state, purchase_prob`` of the simple chain. ``statistic``,
    ``degrees_of_freedom`` and ``memory_matters`` tell for each state whether
    the state before it changes where visitors go next.
    """
    session = ["visitorid", "session_id"]
    into = journeys.select(*session, (F.col("step") + 1).alias("step"), F.col("from_state").alias("previous_state"))
    out = journeys.select(*session, "step", F.col("from_state").alias("state"), F.col("to_state").alias("next_state"))
    # the step is part of the key, so the longest session is spread like all others
    passages = into.join(out, [*session, "step"]).groupBy("previous_state", "state", "next_state")
    cells = stage(passages.agg(F.count("*").alias("n")))
    pair = lambda a, b: F.concat_ws(" > ", a, b)
    ends = F.col("next_state").isin(*markov.ABSORBING)
    chain = cells.select(
        pair("previous_state", "state").alias("from_state"),
        F.when(ends, F.col("next_state")).otherwise(pair("state", "next_state")).alias("to_state"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("previous_state", "state"))).alias("prob"),
    )
    bought = markov.absorption_probabilities(markov.solve_chains(chain)).select(F.col("state").alias("pair"), "purchase_prob")
    tests = cells.groupBy("state").applyInPandas(
        dependence, "state string, statistic double, degrees_of_freedom int, memory_matters boolean"
    )
    pairs = cells.groupBy("previous_state", "state").agg(F.sum("n").alias("visits")).withColumn("pair", pair("previous_state", "state"))
    plain = plain.select("state", F.col("purchase_prob").alias("plain_purchase_prob"))
    return pairs.join(bought, "pair").join(plain, "state").join(tests, "state").select(
        "previous_state", "state", "visits", "purchase_prob", "plain_purchase_prob", "statistic", "degrees_of_freedom", "memory_matters"
    )
