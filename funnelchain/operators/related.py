"""Items that often share a session, for recommendations on item pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION = ["visitorid", "session_id"]
PAIR = ["itemid", "related_itemid"]


def quotient_digits(dividend: str, divisor: str) -> list[Column]:
    """Whole numbers that order quotients exactly, for divisors up to 2**30: the whole part and two digits of 30 bits."""
    digits = []
    for _ in range(3):
        digits.append(F.expr(f"({dividend}) div {divisor}"))
        dividend = f"({dividend}) % {divisor} * {1 << 30}L"
    return digits


def shared_sessions(items: DataFrame, related: DataFrame, keys: list[str]) -> DataFrame:
    """How many sessions each pair shares of those that agree in ``keys`` and pass the pair's own bound."""
    return items.join(related, keys).where("itemid <> related_itemid and related_n <= most").groupBy(*PAIR).agg(F.count("*").alias("shared_sessions"))


def related_items(events: DataFrame, stage, top: int = 10, wide: int = 1000) -> DataFrame:
    """For each item the ``top`` items with the largest cosine similarity of their sets of sessions.

    ``events`` has ``visitorid, session_id, itemid``; repeated events change nothing, events without an item are left
    out. Ties go to the smaller id.

    Sessions of up to ``wide`` items give all their pairs. In wider ones, such as a robot's, an item meets only partners
    that can still be among its first: any wide session alone holds ``top`` partners seen in at most n sessions, so one that
    shares at most b wide sessions, and no other, must be seen in b * b * n at most. The result is the same for any ``wide`` from ``top`` on.
    """
    held = stage(events.where("itemid is not null").select(*SESSION, "itemid").distinct())
    seen = stage(held.groupBy("itemid").agg(F.count("*").alias("n")))
    widths = held.groupBy(*SESSION).agg(F.count("*").alias("width")).where("width > 1")
    sized = stage(held.join(widths, SESSION).join(seen, "itemid"))
    partner = lambda df, *more: df.select(*SESSION, F.col("itemid").alias("related_itemid"), F.col("n").alias("related_n"), *more)

    narrow, broad = sized.where(F.col("width") <= wide), sized.where(F.col("width") > wide)
    unbound = F.lit((1 << 63) - 1).alias("most")
    close = stage(shared_sessions(narrow.select(*SESSION, "itemid", unbound), partner(narrow), SESSION))
    # pairs of narrow sessions may share wide ones, too
    both = close.select(*PAIR).join(broad.select(*SESSION, "itemid"), "itemid").join(partner(broad), [*SESSION, "related_itemid"])
    close = close.union(both.groupBy(*PAIR).agg(F.count("*"))).groupBy(*PAIR).agg(F.sum("shared_sessions").alias("shared_sessions"))

    rarest = F.row_number().over(Window.partitionBy(*SESSION).orderBy("n"))
    reach = broad.withColumn("place", rarest).where(F.col("place") <= top + 1).groupBy(*SESSION).agg(F.max("n").alias("reach"))
    bounds = broad.join(reach, SESSION).groupBy("itemid").agg((F.min("reach") * F.count("*") * F.count("*")).alias("most"))
    # partners are dealt by the size of n, so that those beyond the bound are not even compared
    size = lambda n: F.floor(F.log2(n))
    seeking = broad.join(bounds, "itemid").select(*SESSION, "itemid", "most", F.explode(F.sequence(F.lit(0).cast("long"), size("most"))).alias("size"))
    far = shared_sessions(seeking, partner(broad, size("n").alias("size")), [*SESSION, "size"])

    pairs = close.union(far).groupBy(*PAIR).agg(F.max("shared_sessions").alias("shared_sessions"))
    pairs = pairs.join(seen, "itemid").join(seen.toDF("related_itemid", "related_n"), "related_itemid")
    shared = F.col("shared_sessions")
    # an item's own n is the same for all its partners
    order = [F.desc(d) for d in quotient_digits("shared_sessions * shared_sessions", "related_n")]
    place = F.row_number().over(Window.partitionBy("itemid").orderBy(*order, "related_itemid"))
    similarity = shared / F.sqrt(F.col("n").cast("double") * F.col("related_n"))
    return pairs.withColumn("position", place).where(F.col("position") <= top).select(
        "itemid", "position", "related_itemid", "shared_sessions", similarity.alias("similarity")
    )
