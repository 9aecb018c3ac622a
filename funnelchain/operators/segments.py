"""Behavioural segments and the chains fitted per segment.

Four segmentations label journey sessions: new_repeat (the edge's is_repeat),
category (sessions whose dominant category is among the top k), purchase_rate
(the visitor's purchase-rate bucket) and single_vs_multiple (the visitor's
category span). Edges are first reduced to counts per label combination and
state pair, then unpivoted to one chain per (segmentation, segment): the
label fan-out happens on a table of a few thousand cells, never on the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.config import DROP, PURCHASE, FunnelConfig
from funnelchain.operators import markov

DEFAULT = FunnelConfig()
SESSION = ["visitorid", "session_id"]
SEG_KEYS = ["segmentation", "segment"]


def dominant_category(journeys: DataFrame, keys=SESSION, name: str = "dominant_categoryid") -> DataFrame:
    """Most frequent non-null to_categoryid per group, smallest on ties (two-level aggregation)."""
    counts = (
        journeys.where(F.col("to_categoryid").isNotNull())
        .groupBy(*keys, "to_categoryid")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # one row per group and category reaches this window
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("c"), F.asc("to_categoryid")))
    return counts.withColumn("r", rank).where(F.col("r") == 1).select(*keys, F.col("to_categoryid").alias(name))


def session_rollup(journeys: DataFrame, purchase_flag: str = "edges") -> DataFrame:
    """One row per journey session: purchase flag, dominant category, edge count, start.

    purchase_flag 'edges' marks a session that has an edge into PURCHASE;
    'column' uses any true has_purchase_in_session of its rows.
    """
    flag = (
        F.max(F.col("to_state") == PURCHASE)
        if purchase_flag == "edges"
        else F.coalesce(F.max(F.col("has_purchase_in_session")), F.lit(False))
    )
    base = journeys.groupBy(*SESSION).agg(
        F.min("session_start_ts").alias("session_start_ts"),
        F.coalesce(flag, F.lit(False)).alias("has_purchase"),
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.max("is_repeat"), F.lit(False)).alias("is_repeat"),
    )
    return base.join(dominant_category(journeys), SESSION, "left").select(
        "visitorid",
        "session_id",
        "session_start_ts",
        "has_purchase",
        "dominant_categoryid",
        "edges",
        "is_repeat",
    )


def user_metrics(rollup: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Per-visitor purchasing behaviour: sessions, purchase sessions and rate, bucket and span."""
    low, mid = cfg.rate_cuts
    per = rollup.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
        F.count_distinct(F.when(F.col("has_purchase"), F.col("dominant_categoryid"))).alias(
            "distinct_purchase_categories"
        ),
    )
    rate = F.col("purchase_sessions") / F.col("total_sessions")
    return per.select(
        "visitorid",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("purchase_sessions").cast("bigint").alias("purchase_sessions"),
        F.col("distinct_purchase_categories").cast("bigint").alias("distinct_purchase_categories"),
        rate.cast("double").alias("purchase_rate"),
        (F.col("purchase_sessions") > 0).alias("is_repeat_user"),
        F.when(F.col("distinct_purchase_categories") <= 1, "single").otherwise("multiple").alias("category_span"),
        F.when(rate <= low, "low").when(rate <= mid, "medium").otherwise("high").alias("purchase_rate_bucket"),
    )


def top_categories(rollup: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """The k non-null dominant categories with most sessions (more sessions, then smaller id, first)."""
    counts = (
        rollup.where(F.col("dominant_categoryid").isNotNull())
        .groupBy(F.col("dominant_categoryid").alias("categoryid"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= cfg.min_category_sessions)
    )
    top = counts.orderBy(F.desc("sessions"), F.asc("categoryid")).limit(cfg.top_categories)
    # at most k rows reach this window
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("categoryid")))
    return top.select(rank.cast("int").alias("rank"), "categoryid", F.col("sessions").cast("bigint"))


def session_labels(rollup: DataFrame, metrics: DataFrame, top: DataFrame) -> DataFrame:
    """Per session: category label (or null), rate bucket and category span of its visitor.

    ``top`` has at most k rows, so it is broadcast.
    """
    cats = F.broadcast(top.select(F.col("categoryid").alias("dominant_categoryid"), F.lit(True).alias("_top")))
    labelled = rollup.join(cats, "dominant_categoryid", "left").join(
        metrics.select("visitorid", "purchase_rate_bucket", "category_span"), "visitorid"
    )
    return labelled.select(
        *SESSION,
        F.when(F.col("is_repeat"), "repeat").when(~F.col("is_repeat"), "new").alias("new_repeat"),
        F.when(F.col("_top"), F.concat(F.lit("category_"), F.col("dominant_categoryid").cast("string"))).alias(
            "category"
        ),
        F.col("purchase_rate_bucket").alias("purchase_rate"),
        F.col("category_span").alias("single_vs_multiple"),
    )


def _unpivot_labels(df: DataFrame, ids) -> DataFrame:
    return df.unpivot(
        ids, ["new_repeat", "category", "purchase_rate", "single_vs_multiple"], "segmentation", "segment"
    ).where(F.col("segment").isNotNull())


def session_segments(labels: DataFrame) -> DataFrame:
    """One row per session and segmentation that labels it."""
    return _unpivot_labels(labels, SESSION).select(*SESSION, "segmentation", "segment")


def defined_segments(top: DataFrame) -> DataFrame:
    """Every segment of the four segmentations, whether or not a session falls into it."""
    fixed = {"new_repeat": ("new", "repeat"), "purchase_rate": ("low", "medium", "high"), "single_vs_multiple": ("single", "multiple")}
    rows = [(segmentation, segment) for segmentation, names in fixed.items() for segment in names]
    categories = top.select(F.lit("category"), F.concat(F.lit("category_"), F.col("categoryid").cast("string")))
    return top.sparkSession.createDataFrame(rows, "segmentation string, segment string").union(categories)


def segment_cells(journeys: DataFrame, labels: DataFrame, row_level_repeat: bool = True) -> DataFrame:
    """Edge counts and durations per (segmentation, segment, purchase flag, from, to).

    Edges are joined to their session's labels and reduced per label
    combination before the four-way unpivot. With ``row_level_repeat`` each
    edge's own is_repeat decides new/repeat (for journeys built here it is
    constant per session).
    """
    j = journeys.join(labels, SESSION)
    if row_level_repeat:
        j = j.withColumn("new_repeat", F.when(F.col("is_repeat"), "repeat").when(~F.col("is_repeat"), "new"))
    combo = ["new_repeat", "category", "purchase_rate", "single_vs_multiple"]
    reduced = j.groupBy(*combo, "has_purchase_in_session", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("delta_seconds").alias("delta_sum"),
        F.count("delta_seconds").alias("delta_count"),
    )
    long = _unpivot_labels(
        reduced, ["has_purchase_in_session", "from_state", "to_state", "count", "delta_sum", "delta_count"]
    )
    return long.groupBy(*SEG_KEYS, "has_purchase_in_session", "from_state", "to_state").agg(
        F.sum("count").alias("count"),
        F.sum("delta_sum").alias("delta_sum"),
        F.sum("delta_count").alias("delta_count"),
    )


def segment_matrices(cells: DataFrame, absorbing=markov.ABSORBING) -> DataFrame:
    """Transition matrix of every segment's chain (all edges of its sessions)."""
    counts = cells.groupBy(*SEG_KEYS, "from_state", "to_state").agg(F.sum("count").alias("count"))
    return markov.transition_matrix(counts, SEG_KEYS, absorbing)


def outcome_cells(cells: DataFrame, keys) -> DataFrame:
    """Cells split by session outcome: PURCHASE for purchase sessions, DROP otherwise."""
    outcome = F.when(F.coalesce(F.col("has_purchase_in_session"), F.lit(False)), PURCHASE).otherwise(DROP)
    return cells.withColumn("outcome", outcome).groupBy(*keys, "outcome", "from_state", "to_state").agg(
        F.sum("count").alias("count"),
        F.sum("delta_sum").alias("delta_sum"),
        F.sum("delta_count").alias("delta_count"),
    )


def outcome_time_and_steps(ocells: DataFrame, keys, stage=None) -> DataFrame:
    """Expected steps and seconds per (keys, outcome, transient state) of outcome-only chains.

    Each outcome chain has its outcome as the only absorbing state; holding
    times come from that chain's own edges. A chain that cannot be solved
    fails the job. ``stage`` keeps the cells and the solution, which both
    results read, so the reduction and the grouped solve run once.
    """
    keys = list(keys)
    ck = [*keys, "outcome"]
    if stage is not None:
        ocells = stage(ocells)
    with_abs = ocells.withColumn("absorbing", F.array("outcome"))
    matrix = markov.transition_matrix_per_chain(with_abs, ck)
    sol = markov.solve_chains(matrix, ck, absorbing_col="absorbing")
    if stage is not None:
        sol = stage(sol)
    hold = markov.holding_times_from_counts(ocells, ck)
    steps = markov.expected_steps(sol, ck)
    times = markov.expected_time(sol, hold, ck)
    return steps.join(times, [*ck, "state"])


def side_by_side(df: DataFrame, keys, value: str, names) -> DataFrame:
    """Outcome rows to one row per (keys, state) with a column per outcome (null if absent)."""
    purchase_name, drop_name = names
    return df.groupBy(*keys, "state").agg(
        F.max(F.when(F.col("outcome") == PURCHASE, F.col(value))).alias(purchase_name),
        F.max(F.when(F.col("outcome") == DROP, F.col(value))).alias(drop_name),
    )
