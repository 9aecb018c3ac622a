"""Chance that a running session ends in a purchase, learned from past sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.config import ADD_TO_CART, PURCHASE, START, VIEW

#: What the plain estimate looks at, and what refines it.
CONTEXT = ["event_norm", "previous"]
DETAIL = [*CONTEXT, "carted", "position"]
COUNTS = ["rows", "bought", "sessions"]
FOLDS = 4
#: Sessions that a refinement must show to count half; the last keeps the plain estimate.
WEIGHTS = (10.0, 100.0, 1000.0, float("inf"))


def moments(events: DataFrame, trained_before: str) -> DataFrame:
    """Each event before its session's first purchase, with what was known then and whether one followed.

    ``events`` are sessionized events. ``previous`` is the state before in the session (START for none), ``carted``
    whether something was put in the cart before, ``position`` the power of two that the event's place
    reaches. ``training`` marks sessions that began before ``trained_before``.
    """
    first = lambda state: F.min(F.when(F.col("event_norm") == state, F.col("seq")))
    facts = events.groupBy("visitorid", "session_id").agg(
        F.min("ts").alias("start"),
        F.min("seq").alias("first_seq"),
        first(ADD_TO_CART).alias("first_cart"),
        first(PURCHASE).alias("first_purchase"),
    )
    running = events.join(facts, ["visitorid", "session_id"]).where("first_purchase is null or seq < first_purchase")
    return running.select(
        "visitorid",
        F.col("session_id").cast("long").alias("session_id"),
        F.col("seq").cast("long").alias("seq"),
        "ts",
        "event_norm",
        F.coalesce("prev_state_in_session", F.lit(START)).alias("previous"),
        F.coalesce(F.col("first_cart") < F.col("seq"), F.lit(False)).alias("carted"),
        F.floor(F.log2(F.col("seq") - F.col("first_seq") + 1)).cast("int").alias("position"),
        (F.col("start") < F.lit(trained_before).cast("timestamp")).alias("training"),
        F.col("first_purchase").isNotNull().cast("long").alias("bought"),
    )


def evidence(rows: DataFrame) -> DataFrame:
    """Rows, rows with a purchase and sessions of each detail, in folds of visitors; some 3,000 rows at most."""
    # rows of one session share their outcome, so they are no independent evidence
    by_session = rows.groupBy("visitorid", "session_id", *DETAIL).agg(F.count("*").alias("rows"), F.sum("bought").alias("bought"))
    fold = F.pmod(F.xxhash64("visitorid"), F.lit(FOLDS)).alias("fold")
    return by_session.groupBy(fold, *DETAIL).agg(
        F.sum("rows").alias("rows"), F.sum("bought").alias("bought"), F.count("*").alias("sessions")
    )


def estimate(total, weight: Column) -> Column:
    """The purchase share of a detail, drawn towards that of its context the fewer sessions it has.

    ``total(column, keys)`` sums a count over all rows that agree in ``keys``.
    """
    share = lambda keys: F.try_divide(total("bought", keys), total("rows", keys))
    plain = F.coalesce(share(CONTEXT), share([]))
    sessions = total("sessions", DETAIL)
    return plain + (F.coalesce(share(DETAIL), plain) - plain) * sessions / (sessions + weight)


def best_weight(counts: DataFrame) -> float:
    """The weight whose estimates from the other folds have the least squared error in each fold."""
    over = lambda column, keys: F.sum(column).over(Window.partitionBy(F.lit(0), *keys))
    others = lambda column, keys: over(column, keys) - over(column, [*keys, "fold"])
    tries = [F.struct(F.lit(w).alias("weight"), estimate(others, F.lit(w)).alias("score")) for w in WEIGHTS]
    tried = counts.withColumn("tries", F.array(*tries)).select("rows", "bought", F.inline("tries"))
    score = F.col("score")
    error = F.sum(F.col("rows") * score * score - 2 * score * F.col("bought") + F.col("bought"))
    least = tried.groupBy("weight").agg(error.alias("error")).orderBy("error", F.desc("weight")).first()
    return least.weight if least else WEIGHTS[-1]


def purchase_model(counts: DataFrame) -> DataFrame:
    """``purchase_score`` for every detail there can be, seen or not: 768 rows, null without evidence."""
    every = counts.sparkSession.range(64).select(F.col("id").cast("int").alias("position"))
    values = {"event_norm": (VIEW, ADD_TO_CART), "previous": (START, VIEW, ADD_TO_CART), "carted": (False, True)}
    for name, known in values.items():
        every = every.withColumn(name, F.explode(F.array(*map(F.lit, known))))
    seen = counts.groupBy(*DETAIL).agg(*[F.sum(c).alias(c) for c in COUNTS])
    total = lambda column, keys: F.sum(column).over(Window.partitionBy(F.lit(0), *keys))
    score = estimate(total, F.lit(best_weight(counts)))
    return every.join(seen, DETAIL, "left").na.fill(0, COUNTS).select(*DETAIL, *COUNTS, score.alias("purchase_score"))


def purchase_scores(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The model's score of every event in ``rows``."""
    scored = rows.join(F.broadcast(model.select(*DETAIL, "purchase_score")), DETAIL)
    return scored.select("visitorid", "session_id", "seq", "ts", "event_norm", "purchase_score")
