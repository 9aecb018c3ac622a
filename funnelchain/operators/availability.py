"""Demand for items by whether they were available at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.config import ADD_TO_CART, PURCHASE, VIEW


def demand_by_availability(events: DataFrame, recorded: DataFrame) -> DataFrame:
    """Views, carts, purchases and visitors of each item while it was available, unavailable or of unknown state.

    ``events`` are normalized events, ``recorded`` has ``itemid, timestamp, available`` (1 or 0). The
    latest record at or before an event counts; of two at one time, 1 wins. Events before an item's first record are unknown.
    """
    times = recorded.groupBy("itemid", "timestamp").agg(F.max("available").alias("available"))
    by_time = Window.partitionBy("itemid").orderBy("timestamp")
    # only changes are needed, so an item has few intervals however often it is recorded
    changes = times.withColumn("before", F.lag("available").over(by_time)).where("before is null or before <> available")
    spans = changes.select(
        F.col("itemid").alias("item"), "available", F.col("timestamp").alias("since"), F.lead("timestamp").over(by_time).alias("until")
    )
    during = (F.col("itemid") == F.col("item")) & (F.col("timestamp") >= F.col("since"))
    during &= F.col("until").isNull() | (F.col("timestamp") < F.col("until"))
    state = F.when(F.col("available") == 1, "available").when(F.col("available") == 0, "unavailable").otherwise("unknown")
    counted = {"views": VIEW, "carts": ADD_TO_CART, "purchases": PURCHASE}
    # first by visitor, so that visitors are counted without a list of them
    by_visitor = (
        events.join(spans, during, "left")
        .groupBy("itemid", state.alias("availability"), "visitorid")
        .agg(*[F.count_if(F.col("event_norm") == s).alias(name) for name, s in counted.items()])
    )
    return by_visitor.groupBy("itemid", "availability").agg(
        *[F.sum(name).alias(name) for name in counted], F.count("*").alias("visitors")
    )
