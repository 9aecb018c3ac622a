"""Item analysis: chains of the sessions that touch an item.

An item's sessions are the distinct sessions in which it is at either end of
an edge. Metrics from START need no matrix inverse: for complete sessions,
the chain fitted on an item's sessions has
    P(outcome | START)  = sessions ending in the outcome / sessions
    steps from START    = edges / sessions
    time from START     = sum over from-states s of edges(s) * tau(s) / sessions
so each session is first reduced to one row per from-state and the item
metrics are plain aggregations over the item-session bridge. The full
per-item solve (every transient state) uses the keyed chain solver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.config import DROP, PURCHASE, FunnelConfig
from funnelchain.operators import markov

DEFAULT = FunnelConfig()
SESSION = ["visitorid", "session_id"]


def _same(df: DataFrame) -> DataFrame:
    """No staging: the plan is left whole for the optimizer."""
    return df


def item_sessions(journeys: DataFrame) -> DataFrame:
    """Bridge: distinct (itemid, visitorid, session_id) with the item at either end of an edge."""
    return (
        journeys.select(*SESSION, F.explode(F.array_compact(F.array("from_itemid", "to_itemid"))).alias("itemid"))
        .distinct()
        .select("itemid", *SESSION)
    )


def supported_items(bridge: DataFrame, min_sessions: int) -> DataFrame:
    """Items with at least min_sessions sessions; skipped_items counts the others."""
    per_item = bridge.groupBy("itemid").agg(F.count(F.lit(1)).alias("sessions"))
    skipped = per_item.where(F.col("sessions") < min_sessions).agg(
        F.count(F.lit(1)).cast("bigint").alias("skipped_items")
    )
    # a single-row global aggregate, joined by a constant key
    kept = per_item.where(F.col("sessions") >= min_sessions).withColumn("_one", F.lit(1))
    return kept.join(F.broadcast(skipped.withColumn("_one", F.lit(1))), "_one").select(
        "itemid", F.col("sessions").cast("bigint").alias("sessions"), "skipped_items"
    )


def session_outcomes(journeys: DataFrame, purchase_flag: str = "edges") -> DataFrame:
    """Per session: edge count and purchase flag (edge into PURCHASE, or the flag column)."""
    flag = (
        F.max(F.col("to_state") == PURCHASE)
        if purchase_flag == "edges"
        else F.max(F.col("has_purchase_in_session"))
    )
    return journeys.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("edges"), F.coalesce(flag, F.lit(False)).alias("has_purchase")
    )


def item_start_metrics(bridge: DataFrame, supported: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Purchase and drop probability from START for every supported item."""
    s = bridge.join(supported.select("itemid"), "itemid", "left_semi").join(outcomes, SESSION)
    agg = s.groupBy("itemid").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("has_purchase").alias("buys"))
    n = F.col("sessions")
    return agg.select(
        "itemid",
        n.cast("bigint").alias("sessions"),
        (F.nullif(F.col("buys"), F.lit(0)) / n).alias("purchase_prob"),
        (F.nullif(n - F.col("buys"), F.lit(0)) / n).alias("drop_prob"),
    )


def item_outcome_start_metrics(
    journeys: DataFrame, bridge: DataFrame, supported: DataFrame, outcome_flag: str = "column", stage=_same
) -> DataFrame:
    """Steps and seconds from START per supported item and outcome-only chain.

    Sessions are split by outcome; each session is reduced to one row per
    from-state (edges, delta sum, delta count) before the item fan-out, and
    holding times are imputed per (item, outcome) chain. ``stage`` (such as a write
    and read-back) is applied to the items' few cells, which are read several times.
    """
    flag = F.col("has_purchase_in_session") if outcome_flag == "column" else F.col("to_state") == PURCHASE
    per_state = journeys.groupBy(*SESSION, "from_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delta_seconds").alias("dsum"),
        F.count("delta_seconds").alias("dcount"),
        F.max(flag).alias("flag"),
    )
    # a session's outcome, and one of its rows that stands for it, come from the few rows it was reduced to
    session = Window.partitionBy(*SESSION).orderBy("from_state")
    whole = session.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_state = per_state.select(
        *SESSION,
        "from_state",
        "n",
        "dsum",
        "dcount",
        F.when(F.max("flag").over(whole), PURCHASE).otherwise(DROP).alias("outcome"),
        (F.row_number().over(session) == 1).alias("first"),
    )
    cells = stage(
        bridge.join(supported.select("itemid"), "itemid", "left_semi")
        .join(per_state, SESSION)
        .groupBy("itemid", "outcome", "from_state")
        .agg(
            F.sum("n").alias("n"),
            F.sum("dsum").alias("delta_sum"),
            F.sum("dcount").alias("delta_count"),
            F.count_if("first").alias("sessions"),
        )
    )
    keys = ["itemid", "outcome"]
    hold = markov.holding_times_from_counts(cells.withColumn("to_state", F.lit(None).cast("string")), keys)
    fallback = hold.groupBy(*keys).agg(F.avg("holding_seconds").alias("fallback"))
    timed = (
        cells.join(hold.withColumnRenamed("state", "from_state"), [*keys, "from_state"], "left")
        .join(fallback, keys, "left")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("edges"),
            F.sum("sessions").alias("sessions"),
            F.sum(F.col("n") * F.coalesce("holding_seconds", "fallback", F.lit(1.0))).alias("weighted"),
        )
    )
    return timed.select(
        "itemid",
        "outcome",
        F.col("sessions").cast("bigint").alias("sessions"),
        (F.col("edges") / F.col("sessions")).alias("expected_steps"),
        (F.col("weighted") / F.col("sessions")).alias("expected_time_seconds"),
    )


def top_items(metrics: DataFrame, k: int) -> DataFrame:
    """Top k items by purchase_prob and by drop_prob (nulls last, more sessions, itemid as text).

    Probabilities are ratios of integer counts, and a correctly rounded double
    ratio orders equal and different fractions exactly. Each ranking is a
    global top-k (partial top-k per partition, then a k-row merge).
    """
    out = None
    for ranking, col in (("purchase", "purchase_prob"), ("drop", "drop_prob")):
        order = [F.desc_nulls_last(col), F.desc("sessions"), F.asc("itemid")]
        top = metrics.orderBy(*order).limit(k)
        # at most k rows reach this window
        pos = F.row_number().over(Window.orderBy(*order))
        part = top.select(
            F.lit(ranking).alias("ranking"),
            pos.cast("int").alias("position"),
            "itemid",
            "sessions",
            F.col(col).alias("prob"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def top_item_set(ranked: DataFrame) -> DataFrame:
    """Items in either ranking (at most 2k rows)."""
    return ranked.select("itemid").distinct()


def item_chain_counts(journeys: DataFrame, bridge: DataFrame, supported: DataFrame) -> DataFrame:
    """Edge counts per (itemid, from_state, to_state) over all edges of each item's sessions.

    Each session is reduced to its distinct state pairs first, so the item
    fan-out multiplies a few rows per session rather than every edge.
    """
    pairs = journeys.groupBy(*SESSION, "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    return (
        bridge.join(supported.select("itemid"), "itemid", "left_semi")
        .join(pairs, SESSION)
        .groupBy("itemid", "from_state", "to_state")
        .agg(F.sum("n").alias("count"))
    )


def item_full_chain(
    journeys: DataFrame, bridge: DataFrame, supported: DataFrame, absorbing=markov.ABSORBING, stage=_same
) -> DataFrame:
    """Full absorbing-chain solution per supported item: probabilities and steps from every transient state.

    ``stage`` is applied to the items' edge counts, which are few and read twice.
    """
    counts = stage(item_chain_counts(journeys, bridge, supported))
    matrix = markov.transition_matrix(counts, ["itemid"], absorbing)
    sol = markov.solve_chains(matrix, ["itemid"], absorbing)
    outcome = lambda o: F.try_element_at("absorption", F.lit(o)).alias(f"{o.lower()}_prob")
    return markov.require_solved(sol, ["itemid"]).select("itemid", "state", *map(outcome, absorbing), "expected_steps")
