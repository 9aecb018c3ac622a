"""How far item rankings can be trusted: the same measures over sessions drawn again at random."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# tasks get this module by value, so executors need not have the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Redraws; a chance of a top place is then off by about 0.01.
REDRAWS = 2000
#: Items whose redraws a task holds at a time.
HELD_ITEMS = 500
SESSION = ["visitorid", "session_id"]
COUNTS = "itemid string, drawn array<int>, bought array<int>"


def session_kinds(bridge: DataFrame, supported: DataFrame, outcomes: DataFrame, stage) -> DataFrame:
    """Sessions with the same supported items and outcome as one kind: ``itemid, kind, has_purchase, n``.

    Copies of a kind's n sessions are drawn together, so the work grows with the different
    kinds, not with the sessions.
    """
    touched = stage(
        bridge.join(supported.select("itemid"), "itemid", "left_semi")
        .join(outcomes, SESSION)
        .select(*SESSION, "itemid", "has_purchase")
    )
    marks = touched.groupBy(*SESSION, "has_purchase").agg(
        F.bit_xor(F.xxhash64("itemid")).alias("a"), F.bit_xor(F.xxhash64("itemid", F.lit(1))).alias("b")
    )
    kinds = marks.groupBy("a", "b", "has_purchase").agg(F.count("*").alias("n"), F.min(F.struct(*SESSION)).alias("one"))
    kinds = kinds.select("one.*", F.xxhash64("a", "b", "has_purchase").alias("kind"), "n")
    return touched.join(kinds, SESSION).select("itemid", "kind", "has_purchase", "n")


def drawn_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's drawn sessions and purchases in every redraw, summed over the rows of a batch."""
    for batch in batches:
        held = {}
        for item, kind, has_purchase, n in batch.itertuples(index=False):
            # the kind is the seed, so all items of a session see the same draw
            draw = np.random.default_rng(kind % 2**64).poisson(n, REDRAWS).astype(np.int32)
            sums = held.setdefault(item, np.zeros((2, REDRAWS), np.int32))
            sums[0] += draw
            sums[1] += draw * np.int32(has_purchase)
            if len(held) >= HELD_ITEMS:
                yield pd.DataFrame([(i, *s) for i, s in held.items()], columns=["itemid", "drawn", "bought"])
                held = {}
        if held:
            yield pd.DataFrame([(i, *s) for i, s in held.items()], columns=["itemid", "drawn", "bought"])


def item_range(parts: pd.DataFrame) -> pd.DataFrame:
    """Adds up the parts of one item and finds the range of its purchase share."""
    drawn, bought = np.sum(np.stack(parts["drawn"]), axis=0), np.sum(np.stack(parts["bought"]), axis=0)
    low, high = np.percentile(bought / np.maximum(drawn, 1), [2.5, 97.5])
    row = (parts["itemid"].iloc[0], low, high, drawn, bought)
    return pd.DataFrame([row], columns=["itemid", "prob_low", "prob_high", "drawn", "bought"])


def ranking_confidence(metrics: DataFrame, kinds: DataFrame, k: int, stage) -> DataFrame:
    """Adds to each item's metrics the range of its purchase probability and its chances of a top place.

    ``kinds`` are the rows of ``session_kinds``. Every redraw takes each session a Poisson number of
    times, which is what drawing with replacement comes to for many sessions. ``prob_low`` and ``prob_high`` are the
    2.5th and 97.5th percentile; ``top_purchase_chance`` and ``top_drop_chance`` the shares of redraws that put
    the item among the first ``k``.
    """
    # a popular item's rows are spread over several tasks; each gives one part of its sums for a batch
    spread = kinds.repartitionByRange("itemid", "kind").sortWithinPartitions("itemid")
    parts = spread.mapInPandas(drawn_counts, COUNTS)
    ranges = stage(parts.groupBy("itemid").applyInPandas(item_range, COUNTS + ", prob_low double, prob_high double"))
    each = ranges.select("itemid", F.posexplode(F.arrays_zip("drawn", "bought")).alias("redraw", "of")).select(
        "itemid", "redraw", F.col("of.drawn").alias("drawn"), F.col("of.bought").alias("bought")
    )
    out = metrics.select("itemid", "sessions", "purchase_prob").join(ranges.select("itemid", "prob_low", "prob_high"), "itemid")
    for name, count in {"top_purchase_chance": F.col("bought"), "top_drop_chance": F.col("drawn") - F.col("bought")}.items():
        share = F.when(count > 0, count / F.col("drawn"))
        order = Window.partitionBy("redraw").orderBy(F.desc_nulls_last("share"), F.desc("drawn"), "itemid")
        top = each.withColumn("share", share).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
        out = out.join(top.groupBy("itemid").agg((F.count("*") / REDRAWS).alias(name)), "itemid", "left")
    return out.na.fill(0.0, ["top_purchase_chance", "top_drop_chance"])
