"""What categories contribute to purchases, by taking each one out of the chain of all paths."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.config import DROP, PURCHASE, START

# tasks get this module by value, so executors need not have the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def removal_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Share of the purchase probability that is lost when every step into a value leads to DROP instead.

    ``cells`` has ``from_value, to_value, n``. Paths lose what passes the value: the chance to
    reach it from START, times the chance of a purchase from there. Both come from one
    inverse, so the chain is not solved again for each value. Null if nobody buys.
    """
    states = [START, *sorted(set(cells["from_value"]) - {START})]
    at = {s: i for i, s in enumerate(states)}
    q, buys = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = cells.groupby("from_value")["n"].sum()
    for a, b, n in zip(cells["from_value"], cells["to_value"], cells["n"]):
        if b in at:
            q[at[a], at[b]] = n / total[a]
        elif b == PURCHASE:
            buys[at[a]] = n / total[a]
    visits = np.linalg.inv(np.eye(len(states)) - q)
    chance = visits @ buys
    effect = visits[0] / visits.diagonal() * chance / chance[0] if buys.any() else np.full(len(states), np.nan)
    effect = [None if np.isnan(e) else float(e) for e in effect[1:]]
    return pd.DataFrame({"value": states[1:], "removal_effect": pd.Series(effect, dtype=object)})


def attributed_purchases(steps: DataFrame, stage=lambda df: df) -> DataFrame:
    """Purchases divided among the values on all paths, in proportion to their removal effects.

    ``steps`` are the rows of ``sessions.value_steps``. Returns ``value, sessions, purchase_sessions,
    removal_effect, attributed_purchases``. ``stage`` keeps the steps, which are read several
    times. One task solves the chain; its memory grows with the square of the number of
    different values (about 2.5 GB for 10,000), not with the number of sessions.
    """
    steps = stage(steps)
    session = ["visitorid", "session_id"]
    cells = steps.groupBy("from_value", "to_value").agg(F.count("*").alias("n"))
    effects = cells.groupBy().applyInPandas(removal_effects, "value string, removal_effect double")
    bought = steps.where(F.col("to_value") == PURCHASE).select(*session, F.lit(True).alias("bought"))
    on_path = steps.where(~F.col("to_value").isin(PURCHASE, DROP)).select(*session, F.col("to_value").alias("value")).distinct()
    counted = on_path.join(bought, session, "left").groupBy("value").agg(
        F.count("*").alias("sessions"), F.count("bought").alias("purchase_sessions")
    )
    totals = stage(effects).agg(F.sum("removal_effect").alias("all_effects"), F.lit(1).alias("one"))
    purchases = bought.agg(F.count("*").alias("purchases"), F.lit(1).alias("one"))
    found = counted.join(effects, "value").withColumn("one", F.lit(1))
    found = found.join(F.broadcast(totals), "one").join(F.broadcast(purchases), "one")
    share = F.when(F.col("all_effects") > 0, F.col("purchases") * F.col("removal_effect") / F.col("all_effects"))
    return found.select("value", "sessions", "purchase_sessions", "removal_effect", share.alias("attributed_purchases"))
