"""Batch jobs: each takes a SparkSession and the folder holding the input tables.

Inputs are Parquet tables ``web_events``, ``item_props_1``, ``item_props_2``
(raw clickstream and property log), ``stored_journeys`` (a journeys file of
an earlier run) and ``matrix_cells`` (supplied matrices in long form). Every
job returns a DataFrame; jobs whose result is a stored table or report also
write it under the run folder of the session's shared checkpoint location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.config import FunnelConfig
from funnelchain.operators import analytics, attribution, availability, cleaning, items, markov, memory, navigation, quality, ranking, related, scoring, segments, sessions
from funnelchain.plans import export, stored_model
from funnelchain.plans.workspace import SEG_KEYS, Workspace
from funnelchain.sources import sinks, tables
log = logging.getLogger(__name__)


def _ws(spark, data_dir, **kw) -> Workspace:
    return Workspace(spark, data_dir, **kw)


# ---- cleaning ----------------------------------------------------------------------


def item_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item dimension: each item's latest valid category from the two-file property log (written)."""
    ws = _ws(spark, data_dir)
    return sinks.materialize_parquet(ws.item_category, ws.path("item_category"))


def category_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid category assignments of the property log, parsed to whole numbers."""
    return _ws(spark, data_dir).observations


def rejected_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unusable category rows with their reason (written)."""
    ws = _ws(spark, data_dir)
    rej = cleaning.rejected_properties(ws.properties, ws.cfg)
    return sinks.materialize_parquet(rej, ws.path("rejected_properties"))


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events reduced to valid funnel events with consistent purchase ids."""
    return _ws(spark, data_dir).normalized


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw events that cleaning removes, with the first reason (written)."""
    ws = _ws(spark, data_dir)
    return sinks.materialize_parquet(cleaning.rejected_events(ws.raw_events), ws.path("rejected_events"))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with funnel state, UTC time features and the item's latest category (written)."""
    ws = _ws(spark, data_dir)
    return sinks.materialize_parquet(ws.enriched, ws.path("enriched_events"))


# ---- sessions and journeys ---------------------------------------------------------


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event's position in its visitor's order and the seconds since the previous event."""
    ws = _ws(spark, data_dir)
    return sessions.event_gaps(ws.uncategorized, ws.cfg)


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event's 30-minute inactivity session within its visitor."""
    ws = _ws(spark, data_dir)
    return sessions.session_ids(ws.uncategorized, ws.cfg)


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept sessions (at least two events) with size, time bounds and purchase flag."""
    ws = _ws(spark, data_dir)
    return sessions.session_bounds(ws.uncategorized, ws.cfg)


def collapsed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """First event of each run of equal states in kept sessions, cut after the first purchase."""
    ws = _ws(spark, data_dir)
    return sessions.collapsed_states(ws.enriched, ws.cfg, stage=ws.stage)


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """START/DROP-bounded transitions of every kept session (written; fails on invariant violations)."""
    return _ws(spark, data_dir).journeys


def journey_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of edges leaving an absorbing state and of bad deltas; the job fails unless both are 0."""
    ws = _ws(spark, data_dir, materialize=False)
    built = sessions.journeys(ws.enriched, ws.cfg, check=False, stage=ws.stage, busy=ws.busy_visitors)
    return quality.enforce_invariants(quality.journey_invariants(built))


def journey_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four structural checks of the journeys table."""
    return quality.journey_qc(_ws(spark, data_dir).journeys)


def prep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size summary and quality checks of journeys and item dimension (written as JSON)."""
    ws = _ws(spark, data_dir)
    out = ws.prep_summary()
    sinks.write_json_report(out, ws.path("reports/prep_summary.json"))
    return spark.read.schema(out.schema).json(ws.path("reports/prep_summary.json"))


# ---- global chain ----------------------------------------------------------------


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per observed state pair with total and counted duration."""
    c = _ws(spark, data_dir).counts
    return c.select(
        "from_state", "to_state", F.col("count").cast("bigint"), "delta_sum", F.col("delta_count").cast("bigint")
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global counts and row-stochastic matrix over all observed states (counts and wide matrix written)."""
    ws = _ws(spark, data_dir)
    m = sinks.materialize_parquet(ws.matrix, ws.path("transition_matrix"))
    sinks.write_parquet(ws.counts, ws.path("transition_counts"))
    sinks.write_csv_report(sinks.matrix_to_wide(m), ws.path("reports/transition_matrix.csv"))
    return m


def matrix_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global matrix as a labelled square table, written with a header and read back."""
    ws = _ws(spark, data_dir)
    path = ws.path("reports/transition_matrix_wide.csv")
    wide = sinks.matrix_to_wide(ws.matrix)
    sinks.write_csv_report(wide, path, order_by=["state"])
    long = sinks.matrix_from_wide(spark.read.option("header", True).csv(path), "state")
    return sinks.matrix_to_wide(long)


def matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the global matrix a proper absorbing chain, and which issues does it have (JSON written)."""
    ws = _ws(spark, data_dir)
    rep = markov.validate_matrices(ws.matrix, (), ws.cfg.absorbing, ws.solution)
    doc = rep.withColumn("absorbing_states", F.array(*[F.lit(a) for a in ws.cfg.absorbing]))
    sinks.write_json_report(doc, ws.path("reports/validation_report.json"))
    return rep


def markov_model_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transient and absorbing states of the global chain in canonical order (JSON written)."""
    ws = _ws(spark, data_dir)
    meta = ws.meta()
    sinks.write_json_report(meta, ws.path("reports/markov_model_meta.json"))
    return meta


def global_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and drop probability from each transient state of the global chain."""
    ws = _ws(spark, data_dir)
    return export.reported(ws, ws.absorption(), export.write_global_report, export.ABSORPTION)


def global_expected_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected transitions to absorption from each transient state of the global chain."""
    ws = _ws(spark, data_dir)
    return export.reported(ws, ws.steps(), export.write_global_report, export.STEPS)


def fundamental_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected visits between transient states of the global chain."""
    return markov.fundamental_matrix(_ws(spark, data_dir).solution)


def holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds per state before leaving it, with imputation."""
    return markov.holding_times(_ws(spark, data_dir).journeys)


def global_expected_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-Markov expected seconds to absorption from each transient state."""
    ws = _ws(spark, data_dir)
    return markov.expected_time(ws.solution, ws.holding)


def iterative_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorption probabilities of the global chain by repeated one-step updates."""
    ws = _ws(spark, data_dir)
    return markov.iterative_absorption(ws.stage(ws.matrix), (), ws.cfg.absorbing).select(
        "state",
        F.try_element_at("absorption", F.lit("PURCHASE")).alias("purchase_prob"),
        F.try_element_at("absorption", F.lit("DROP")).alias("drop_prob"),
        "iterations",
    )


def outcome_time_and_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and seconds per outcome-only global chain (purchase sessions, other sessions)."""
    return _ws(spark, data_dir).global_outcomes().select("outcome", "state", "expected_steps", "expected_time_seconds")


# ---- segments --------------------------------------------------------------------


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per journey session with purchase flag, dominant category and edge count."""
    r = _ws(spark, data_dir).rollup
    return r.select(
        "visitorid",
        "session_id",
        "session_start_ts",
        "has_purchase",
        "dominant_categoryid",
        F.col("edges").cast("bigint"),
    )


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor purchasing behaviour used for segmentation (written)."""
    ws = _ws(spark, data_dir)
    return sinks.materialize_parquet(ws.user_metrics, ws.path("user_metrics"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dominant categories with most journey sessions."""
    return _ws(spark, data_dir).top_categories


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels of every journey session under the four segmentations."""
    ws = _ws(spark, data_dir)
    return segments.session_segments(ws.labels)


def segment_transition_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition matrix of every segment in all four segmentations, fitted together."""
    return _ws(spark, data_dir).seg_matrix


def segment_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity report of each segment's matrix."""
    ws = _ws(spark, data_dir)
    return markov.validate_matrices(ws.seg_matrix, SEG_KEYS, ws.cfg.absorbing, ws.seg_solution)


def segment_fundamental_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected visits between transient states of each segment's chain."""
    return markov.fundamental_matrix(_ws(spark, data_dir).seg_solution, SEG_KEYS)


def _segment_absorption(ws: Workspace) -> DataFrame:
    return markov.absorption_probabilities(ws.seg_solution, SEG_KEYS)


def segment_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and drop probability per segment and transient state (one report per segmentation)."""
    ws = _ws(spark, data_dir)
    return export.reported(ws, _segment_absorption(ws), export.write_segment_reports, export.ABSORPTION)


def segment_expected_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected seconds to purchase and to drop per segment, from outcome-only chains (reports written)."""
    ws = _ws(spark, data_dir)
    table = export.segment_values(ws, "expected_time_seconds")
    return export.reported(ws, table, export.write_segment_reports, export.TIME)


def segment_expected_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected transitions to purchase and to drop per segment, from outcome-only chains (reports written)."""
    ws = _ws(spark, data_dir)
    return export.reported(ws, export.segment_values(ws, "expected_steps"), export.write_segment_reports, export.STEPS)


def all_category_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and drop probability per dominant category (every category) and transient state."""
    ws = _ws(spark, data_dir)
    cats = ws.rollup.where(F.col("dominant_categoryid").isNotNull()).select(
        "visitorid", "session_id", F.col("dominant_categoryid").alias("categoryid")
    )
    edges = ws.journeys.join(cats, ["visitorid", "session_id"])
    counts = markov.transition_counts(edges, ["categoryid"])
    matrix = markov.transition_matrix(counts, ["categoryid"], ws.cfg.absorbing)
    sol = markov.solve_chains(matrix, ["categoryid"], ws.cfg.absorbing)
    n = cats.groupBy("categoryid").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))
    probs = markov.absorption_probabilities(sol, ["categoryid"])
    return probs.join(n, "categoryid").select("categoryid", "state", "sessions", "purchase_prob", "drop_prob")


# ---- items -----------------------------------------------------------------------


def item_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge from each item to the journey sessions in which it appears."""
    return _ws(spark, data_dir).bridge


def supported_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least 50 sessions, and how many items were skipped."""
    return _ws(spark, data_dir).supported()


def item_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and drop probability from START for every supported item."""
    return _ws(spark, data_dir).item_metrics()


def item_time_and_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and seconds from START per supported item and outcome."""
    return _ws(spark, data_dir).item_outcomes()


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items most likely to lead to a purchase and the ten most likely to lead to a drop."""
    return _ws(spark, data_dir).ranked_items()


def _item_report(ws: Workspace, min_sessions=None, purchase_flag="edges") -> DataFrame:
    metrics = ws.item_metrics(min_sessions, purchase_flag)
    top = items.top_item_set(items.top_items(metrics, ws.cfg.top_items))
    return metrics.join(F.broadcast(top), "itemid", "left_semi")


def item_absorption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and drop probability of the top items by each probability, sorted by item (report written)."""
    ws = _ws(spark, data_dir)
    return export.reported(ws, ws.top_item_metrics, export.write_item_report, export.ABSORPTION).orderBy("itemid")


def item_expected_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected seconds from START to purchase and to drop for each top item (report written)."""
    ws = _ws(spark, data_dir)
    table = export.item_values(ws, "expected_time_seconds")
    return export.reported(ws, table, export.write_item_report, export.TIME).orderBy("itemid")


def item_expected_steps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected transitions from START to purchase and to drop for each top item (report written)."""
    ws = _ws(spark, data_dir)
    table = export.item_values(ws, "expected_steps")
    return export.reported(ws, table, export.write_item_report, export.STEPS).orderBy("itemid")


def item_full_chain_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full chain solution per supported item: probabilities and steps from every transient state."""
    ws = _ws(spark, data_dir)
    return items.item_full_chain(ws.journeys, ws.bridge, ws.supported(), ws.cfg.absorbing, ws.stage)


def item_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range of each supported item's purchase probability and its chance of a top place in either ranking."""
    ws = _ws(spark, data_dir)
    supported = ws.stage(ws.supported())
    outcomes = items.session_outcomes(ws.journeys)
    kinds = ranking.session_kinds(ws.bridge, supported, outcomes, ws.stage)
    metrics = items.item_start_metrics(ws.bridge, supported, outcomes)
    return ranking.ranking_confidence(metrics, kinds, ws.cfg.top_items, ws.stage)


# ---- descriptive analytics ---------------------------------------------------------


GAPS_MINUTES = (15, 30, 60, 240, 720)


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, edges, purchase probability and steps from START for several inactivity gaps."""
    ws = _ws(spark, data_dir)
    out = None
    for gap in GAPS_MINUTES:
        cfg = ws.cfg.with_(gap_minutes=gap)
        # no category is needed; all gaps read the same events by visitor, which are shuffled once
        j = sessions.journeys(ws.uncategorized, cfg, check=False, stage=ws.stage, busy=ws.busy_visitors)
        s = analytics.conversion_summary(analytics.sessions_of(j), [])
        row = s.select(
            F.lit(gap).cast("int").alias("gap_minutes"), "sessions", "edges", "purchase_prob", "expected_steps"
        )
        out = row if out is None else out.unionByName(row)
    return out


def path_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct state paths of journey sessions with counts and shares."""
    return analytics.path_frequencies(_ws(spark, data_dir).journeys)


def transition_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and extremes of seconds per observed transition."""
    return analytics.transition_durations(_ws(spark, data_dir).journeys)


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, edges, purchase probability and steps from START."""
    return analytics.daily_conversion(_ws(spark, data_dir).journeys)


def hour_weekday_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability from START by weekday and hour of session start."""
    return analytics.hour_weekday_conversion(_ws(spark, data_dir).journeys)


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors and sessions per day of session start."""
    return analytics.approx_daily_uniques(_ws(spark, data_dir).journeys)


def holding_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds per from-state."""
    return analytics.holding_time_quantiles(_ws(spark, data_dir).journeys)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that a visitor put into the cart and did not buy afterwards."""
    return analytics.abandoned_carts(_ws(spark, data_dir).enriched)


def demand_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and visitors of each item while it was available, unavailable or of unknown state."""
    ws = _ws(spark, data_dir)
    recorded = cleaning.category_observations(ws.properties, ws.cfg.with_(property_key="available"))
    recorded = recorded.withColumnRenamed("categoryid", "available").where("available in (0, 1)")
    return availability.demand_by_availability(ws.normalized, recorded)


TRAINED_BEFORE = "2026-05-01T00:00:00Z"


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the chain of the sessions before May 2026 predict the purchases of later ones?"""
    return analytics.holdout_calibration(_ws(spark, data_dir).journeys, TRAINED_BEFORE)


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item the ten items that most often share its sessions."""
    ws = _ws(spark, data_dir)
    return related.related_items(sessions.session_items(ws.uncategorized, ws.cfg, ws.stage, ws.busy_visitors), ws.stage)


def session_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a purchase at each event of the sessions since May 2026, by a model of earlier ones (model written)."""
    ws = _ws(spark, data_dir)
    events = ws.stage(sessions.sessionized_events(ws.uncategorized, ws.cfg, ws.stage))
    rows = sinks.materialize_parquet(scoring.moments(events, TRAINED_BEFORE), ws.path("purchase_moments"))
    counts = ws.stage(scoring.evidence(rows.where("training")))
    model = sinks.materialize_parquet(scoring.purchase_model(counts), ws.path("purchase_model"))
    ws.drop_staged()
    return scoring.purchase_scores(rows.where("not training"), model)


def journeys_with_gap_720(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys of sessions that end after 12 hours of inactivity, for sparse event logs (written)."""
    return _ws(spark, data_dir, cfg=FunnelConfig(gap_minutes=720)).journeys


def segment_chain_validity_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment that is defined, with its sessions, edges and chain validity; empty ones are logged."""
    ws = _ws(spark, data_dir)
    defined = segments.defined_segments(ws.top_categories)
    counted = segments.session_segments(ws.labels).groupBy(*SEG_KEYS).agg(F.count("*").alias("sessions"))
    edges = ws.seg_cells.groupBy(*SEG_KEYS).agg(F.sum("count").alias("edges"))
    valid = markov.validate_matrices(ws.seg_matrix, SEG_KEYS, ws.cfg.absorbing, ws.seg_solution)
    out = defined.join(counted, SEG_KEYS, "left").join(edges, SEG_KEYS, "left").join(valid, SEG_KEYS, "left")
    out = ws.stage(out.na.fill(0, ["sessions", "edges"]))
    for r in out.where("sessions = 0").select(*SEG_KEYS).collect():  # as many rows as segments at most
        log.warning("segment %s of %s has no sessions", r.segment, r.segmentation)
    return out


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by the week of their first session, with the share that returns in each later week."""
    return analytics.retention_cohorts(session_bounds(spark, data_dir))


def category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the item categories on the way to them, by their removal effects."""
    ws = _ws(spark, data_dir)
    steps = sessions.value_steps(ws.enriched, "categoryid", ws.cfg, stage=ws.stage, busy=ws.busy_visitors)
    found = attribution.attributed_purchases(steps, stage=ws.stage)
    return found.withColumn("value", F.col("value").cast("bigint")).withColumnRenamed("value", "categoryid")


def item_navigation_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's chance of a purchase and steps left, by where visitors go from it, however rare it is."""
    ws = _ws(spark, data_dir)
    steps = sessions.value_steps(ws.uncategorized, "itemid", ws.cfg, stage=ws.stage, busy=ws.busy_visitors)
    return navigation.item_navigation(steps, ws.stage)


def path_memory_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the state before the present one changes where visitors go next, and their purchase probability."""
    ws = _ws(spark, data_dir)
    return memory.path_memory(ws.journeys, ws.absorption(), stage=ws.stage)


# ---- stored journeys ---------------------------------------------------------------


def _stored_ws(spark, data_dir) -> Workspace:
    stored = tables.read_stored_journeys(spark, data_dir)
    return Workspace(spark, data_dir, journeys_source=stored)


def model_from_stored_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global chain fitted and solved from a stored journeys file (counts, matrix, reports written)."""
    ws = _stored_ws(spark, data_dir)
    sinks.write_parquet(ws.counts, ws.path("transition_counts"))
    sinks.write_parquet(ws.matrix, ws.path("transition_matrix"))
    folder = ws.path("reports")
    export.write_global_report(ws.absorption(), export.ABSORPTION, folder)
    export.write_global_report(ws.steps(), export.STEPS, folder)
    return ws.absorption().join(ws.steps(), "state")


def stored_journeys_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural problems of a stored journeys file, reported without stopping."""
    return quality.stored_journeys_qc(tables.read_stored_journeys(spark, data_dir))


def stored_journeys_segment_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment absorption analysis of a stored journeys file."""
    ws = _stored_ws(spark, data_dir)
    ws.purchase_flag = "column"
    return _segment_absorption(ws)


STORED_MIN_ITEM_SESSIONS = 3


def stored_journeys_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item absorption report of a stored journeys file (at least 3 sessions per item)."""
    ws = _stored_ws(spark, data_dir)
    return _item_report(ws, STORED_MIN_ITEM_SESSIONS, "edges").orderBy("itemid")


def full_model_from_stored_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chains, segments and reports of a stored journeys file; unsolvable chains don't stop the run."""
    cfg = FunnelConfig(min_item_sessions=STORED_MIN_ITEM_SESSIONS)
    return stored_model.model_stored_journeys(spark, tables.read_stored_journeys(spark, data_dir), cfg=cfg)


# ---- supplied matrices -----------------------------------------------------------


def _cells(spark, data_dir) -> DataFrame:
    cells = tables.read_matrix_cells(spark, data_dir).distinct()
    return cells.groupBy("matrix_id", "from_state", "to_state").agg(F.sum("prob").alias("prob"))


def stored_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue report of every supplied matrix."""
    cells = _cells(spark, data_dir)
    return markov.validate_matrices(cells, ["matrix_id"], require_columns=False)


def stored_matrix_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome probabilities and expected steps of every solvable supplied matrix.

    The others are listed with the reason in the report ``unsolved_matrices``.
    """
    ws = _ws(spark, data_dir)
    sol = ws.stage(markov.solve_chains(_cells(spark, data_dir), ["matrix_id"]))
    unsolved = sol.where(F.col("status") != "ok").select("matrix_id", "status").distinct()
    sinks.write_parquet(unsolved, ws.path("reports/unsolved_matrices"))
    ok = sol.where((F.col("status") == "ok") & F.col("state").isNotNull())
    return ok.select(
        "matrix_id",
        "state",
        F.try_element_at("absorption", F.lit("PURCHASE")).alias("purchase_prob"),
        F.try_element_at("absorption", F.lit("DROP")).alias("drop_prob"),
        "expected_steps",
    )


def solve_wide_matrices(texts: DataFrame) -> DataFrame:
    """Validate and solve matrices given as wide CSV texts (``matrix_id``, ``csv``).

    One row per transient state of a solved matrix; a single row without a state
    for one that cannot be solved. A bad matrix does not stop the others. The
    validation report and the absorption and steps reports are written.
    """
    ws = _ws(texts.sparkSession, "")
    cells = sinks.cells_from_wide_text(texts).groupBy("matrix_id", "from_state", "to_state").agg(F.sum("prob").alias("prob"))
    sol = ws.stage(markov.solve_chains(cells, ["matrix_id"]))
    solved = sol.where((F.col("status") == "ok") & F.col("state").isNotNull()).select(
        "matrix_id",
        "state",
        F.try_element_at("absorption", F.lit("PURCHASE")).alias("purchase_prob"),
        F.try_element_at("absorption", F.lit("DROP")).alias("drop_prob"),
        "expected_steps",
    )
    report = ws.stage(markov.validate_matrices(cells, ["matrix_id"], solution=sol))
    report.write.json(ws.path("reports/validation_report"))
    for name, values in {export.ABSORPTION: ["drop_prob", "purchase_prob"], export.STEPS: ["expected_steps"]}.items():
        solved.select("matrix_id", "state", *values).write.csv(ws.path(f"reports/{name}"), header=True)
    return report.join(solved, "matrix_id", "left").select(
        "matrix_id", "state", "valid", "issues", "purchase_prob", "drop_prob", "expected_steps"
    )


def absorbing_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supplied matrix, which states reach PURCHASE or DROP and in how few transitions."""
    sol = markov.solve_chains(_cells(spark, data_dir), ["matrix_id"]).where(F.col("state").isNotNull())
    return sol.select("matrix_id", "state", F.col("hops").isNotNull().alias("reaches_absorbing"), "hops")
