"""Sessions and journeys from enriched events.

Skew-safe design
----------------
A visitor's events are ordered by (ts, VIEW < ADD_TO_CART < PURCHASE, itemid).
A naive plan windows over ``partitionBy(visitorid)``, which puts a robot that
owns a large share of all rows into one task. Here every event-level window
and join is keyed by ``(visitorid, chunk)`` where ``chunk`` is a time slice of
at most the session gap. Because two events of one slice are less than a gap
apart, a session can only start at the first event of a slice, so every slice
belongs to exactly one session. Whatever must cross slice boundaries (the
previous event, the running session number, the event's position) is computed
on a per-slice summary, which has at most ``span / slice`` rows per visitor
however many events the visitor has, and joined back by ``(visitorid, chunk)``.

The raw events are shuffled once, by ``(visitorid, chunk)``; all later
event-level steps reuse that partitioning. Session-level facts (bounds, first
purchase, dominant category, kept size) come from aggregations with map-side
partial merge, so a very long session never gathers in one task either.

Few visitors need this. Journeys are built that way for busy visitors only (see
busy_visitors). The events of all others are shuffled once, by visitor, and every
further step is a window over them in the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchain.config import DROP, PURCHASE, START, FunnelConfig
from funnelchain.functions.expressions import fail_when, micros, state_priority

DEFAULT = FunnelConfig()
_US = 1_000_000.0

_ORDER = ("t_us", "prio", "itemid")


def _same(df: DataFrame) -> DataFrame:
    """No staging: the plan is left whole for the optimizer."""
    return df


def _state_of_prio(prio):
    """Observed state of a tie-break rank (inverse of state_priority)."""
    return F.when(prio == 0, F.lit("VIEW")).when(prio == 1, F.lit("ADD_TO_CART")).when(prio == 2, F.lit("PURCHASE"))


def _slice_window():
    return Window.partitionBy("visitorid", "chunk").orderBy(*_ORDER)


def _visitor_slices_window():
    return Window.partitionBy("visitorid").orderBy("chunk")


def sliced_events(enriched: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Clean events with order columns and their time slice."""
    t_us = micros("ts")
    return enriched.select(
        "visitorid",
        "itemid",
        "categoryid",
        "event_norm",
        "ts",
        t_us.alias("t_us"),
        state_priority("event_norm").alias("prio"),
        F.floor(t_us / F.lit(cfg.chunk_micros)).alias("chunk"),
    )


def _order_key(t, prio):
    """One long that orders events by (time, state rank): 4 * t + rank."""
    return t * F.lit(4) + prio


def slice_sessions(ev: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """One row per (visitorid, chunk): size, first and last event, session number.

    session_id counts session starts per visitor from 1 in time order; a slice
    starts a session when it is the visitor's first or its first event follows
    the previous slice's last event by strictly more than the gap. All
    aggregates are numeric, so they run as hash aggregations.
    """
    s = ev.groupBy("visitorid", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t_us").alias("first_t"),
        F.max(_order_key(F.col("t_us"), F.col("prio"))).alias("last_key"),
        F.min(F.when(F.col("prio") == 2, F.col("t_us"))).alias("fp_t"),
    )
    wv = _visitor_slices_window()
    s = s.withColumn("prev_key", F.lag("last_key").over(wv))
    s = (
        s.withColumn("prev_prio", F.pmod(F.col("prev_key"), F.lit(4)))
        .withColumn("prev_last_t", F.expr("(prev_key - pmod(prev_key, 4)) div 4"))
        .withColumn("last_t", F.expr("(last_key - pmod(last_key, 4)) div 4"))
        .withColumn(
            "starts_session",
            F.col("prev_key").isNull() | ((F.col("first_t") - F.col("prev_last_t")) > F.lit(cfg.gap_micros)),
        )
    )
    return s.withColumn(
        "session_id",
        F.sum(F.col("starts_session").cast("long")).over(wv.rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumn(
        "events_before",
        F.coalesce(F.sum("n").over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )


def session_stats(slices: DataFrame) -> DataFrame:
    """Per (visitorid, session_id): event count, bounds and first purchase time (micros)."""
    return slices.groupBy("visitorid", "session_id").agg(
        F.sum("n").alias("event_count"),
        F.min("first_t").alias("start_t"),
        F.max("last_t").alias("end_t"),
        F.min("fp_t").alias("fp_t"),
    )


def sessionized_events(enriched: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same) -> DataFrame:
    """Every clean event with its position, previous event, gap and session number."""
    ev = stage(sliced_events(enriched, cfg))
    slices = slice_sessions(ev, cfg).select(
        "visitorid", "chunk", "session_id", "starts_session", "prev_last_t", "prev_prio", "events_before"
    )
    w = _slice_window()
    out = ev.join(slices, ["visitorid", "chunk"])
    lag_t = F.lag("t_us").over(w)
    lag_p = F.lag("prio").over(w)
    rn = F.row_number().over(w)
    out = (
        out.withColumn("rn", rn)
        .withColumn("prev_t", F.coalesce(lag_t, F.col("prev_last_t")))
        .withColumn(
            "prev_state_in_session",
            F.when(lag_p.isNotNull(), _state_of_prio(lag_p)).when(
                ~F.col("starts_session"), _state_of_prio(F.col("prev_prio"))
            ),
        )
    )
    return out.withColumn("seq", F.col("events_before") + F.col("rn")).withColumn(
        "gap_seconds",
        F.coalesce((F.col("t_us") - F.col("prev_t")) / F.lit(_US), F.lit(0.0)),
    )


#: Groups in which visitors are counted together before they are counted one by one.
VISITOR_GROUPS = 65536


def busy_visitors(events: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Visitors with more events than ``cfg.whole_visitor_events``.

    Events are first counted for groups of visitors, which each task adds up before
    the shuffle. Only visitors of groups above the bound are then counted singly.
    """
    many = F.col("count") > F.lit(cfg.whole_visitor_events)
    grouped = events.select("visitorid", F.pmod(F.xxhash64("visitorid"), F.lit(VISITOR_GROUPS)).alias("visitors"))
    full = grouped.groupBy("visitors").count().where(many).select("visitors")
    return grouped.join(F.broadcast(full), "visitors", "left_semi").groupBy("visitorid").count().where(many).select("visitorid")


def event_gaps(enriched: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same) -> DataFrame:
    """Each clean event with its per-visitor position and the time since the previous one."""
    s = sessionized_events(enriched, cfg, stage)
    return s.select(
        "visitorid",
        F.col("seq").cast("bigint").alias("seq"),
        "ts",
        "event_norm",
        "itemid",
        F.timestamp_micros("prev_t").alias("prev_ts"),
        "gap_seconds",
    )


def session_ids(enriched: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same) -> DataFrame:
    """Each clean event with its inactivity-session number within the visitor."""
    s = sessionized_events(enriched, cfg, stage)
    return s.select(
        "visitorid",
        F.col("seq").cast("bigint").alias("seq"),
        "ts",
        "event_norm",
        "itemid",
        F.col("session_id").cast("bigint").alias("session_id"),
    )


def session_items(events: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same, busy: DataFrame | None = None) -> DataFrame:
    """``visitorid, session_id, itemid`` of each clean event; ``busy`` as in journeys."""
    columns = ["visitorid", "session_id", "itemid"]
    busy = stage(busy_visitors(events, cfg)) if busy is None else busy
    if busy.isEmpty():
        return _numbered_of_whole_visitors(events, cfg).select(columns)
    whole = _numbered_of_whole_visitors(events.join(busy, "visitorid", "left_anti"), cfg).select(columns)
    return whole.union(session_ids(events.join(busy, "visitorid", "left_semi"), cfg, stage).select(columns))


def session_bounds(enriched: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same) -> DataFrame:
    """One row per kept session (at least min_events events): size, bounds, purchase flag."""
    ev = stage(sliced_events(enriched, cfg))
    stats = session_stats(slice_sessions(ev, cfg))
    return stats.where(F.col("event_count") >= cfg.min_events).select(
        "visitorid",
        F.col("session_id").cast("bigint").alias("session_id"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.timestamp_micros("start_t").alias("session_start_ts"),
        F.timestamp_micros("end_t").alias("session_end_ts"),
        F.col("fp_t").isNotNull().alias("has_purchase"),
    )


def _kept_states(enriched: DataFrame, cfg: FunnelConfig, stage=_same):
    """Events of kept sessions after collapsing runs and cutting after the first purchase.

    Returns (kept events, session stats). Collapsing compares states only; the
    first purchase of a session always survives collapsing, and any other
    purchase at the same instant directly follows it in event order and is
    collapsed, so cutting at the first purchase's time is exact. ``stage`` is
    applied to the sliced events and to the per-slice summary (see journeys).
    """
    ev = stage(sliced_events(enriched, cfg))
    slices = stage(slice_sessions(ev, cfg))
    stats = session_stats(slices).where(F.col("event_count") >= cfg.min_events)
    slice_info = slices.select("visitorid", "chunk", "session_id", "starts_session", "prev_prio").join(
        stats, ["visitorid", "session_id"]
    )
    w = _slice_window()
    lag_p = F.lag("prio").over(w)
    prev_prio = F.when(lag_p.isNotNull(), lag_p).when(~F.col("starts_session"), F.col("prev_prio"))
    before_cut = F.col("fp_t").isNull() | (F.col("t_us") <= F.col("fp_t"))
    kept = (
        ev.join(slice_info, ["visitorid", "chunk"])
        .withColumn("prev_in_session", prev_prio)
        .where((F.col("prev_in_session").isNull() | (F.col("prev_in_session") != F.col("prio"))) & before_cut)
        .drop("prev_in_session", "prev_prio", "starts_session")
    )
    return kept, stats


def _kept_window(kept: DataFrame) -> DataFrame:
    """In-slice position of each kept event, its kept predecessor and whether one follows."""
    w = _slice_window()
    return (
        kept.withColumn("krn", F.row_number().over(w))
        .withColumn("kprev_in", F.lag(F.struct("t_us", "event_norm", "itemid", "categoryid")).over(w))
        .withColumn("has_next_in", F.lead("t_us").over(w).isNotNull())
    )


def _kept_positions(k: DataFrame, attrs: DataFrame | None = None) -> DataFrame:
    """Position of each kept event within its session and its kept neighbours across slices.

    ``k`` is the output of _kept_window. With ``attrs`` (one row per session)
    the session attributes are attached through the per-slice summary, so the
    event side is joined on (visitorid, chunk) only and keeps its partitioning.
    """
    # the last kept event of each slice, read off the window (no aggregation)
    ks = k.where(~F.col("has_next_in")).select(
        "visitorid",
        "chunk",
        "session_id",
        F.col("krn").alias("kn"),
        F.struct("t_us", "event_norm", "itemid", "categoryid").alias("klast"),
    )
    wv = _visitor_slices_window()
    ws = Window.partitionBy("visitorid", "session_id").orderBy("chunk")
    ks = (
        ks.withColumn("kprev_slice", F.lag("klast").over(wv))
        .withColumn("kprev_session", F.lag("session_id").over(wv))
        .withColumn("knext_session", F.lead("session_id").over(wv))
        .withColumn(
            "kbefore",
            F.coalesce(F.sum("kn").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    if attrs is not None:
        # kept events of the session: the sum of its slices' kept counts (no event-level aggregation)
        kept = F.sum("kn").over(Window.partitionBy("visitorid", "session_id"))
        ks = (
            ks.withColumn("kept", kept)
            .join(attrs, ["visitorid", "session_id"])
            .withColumn(
                "event_count_in_session",
                (F.col("kept") + F.when(F.col("has_purchase_in_session"), 0).otherwise(1)).cast("int"),
            )
            .drop("kept")
        )
    k = k.join(ks.drop("session_id", "klast"), ["visitorid", "chunk"])
    same_prev = F.col("kprev_session") == F.col("session_id")
    prev = F.when(F.col("krn") > 1, F.col("kprev_in")).when(
        same_prev,
        F.struct(
            F.col("kprev_slice.t_us").alias("t_us"),
            F.col("kprev_slice.event_norm").alias("event_norm"),
            F.col("kprev_slice.itemid").alias("itemid"),
            F.col("kprev_slice.categoryid").alias("categoryid"),
        ),
    )
    is_last = ~F.col("has_next_in") & (
        F.col("knext_session").isNull() | (F.col("knext_session") != F.col("session_id"))
    )
    return (
        k.withColumn("prev", prev)
        .withColumn("pos", (F.col("kbefore") + F.col("krn")).cast("int"))
        .withColumn("is_last", is_last)
    )


def _steps_of_whole_visitors(enriched: DataFrame, value: str, cfg: FunnelConfig) -> DataFrame:
    """value_steps with all events of a visitor in one task."""
    ev, session, whole = _sessions_of_whole_visitors(enriched, cfg, F.col(value).cast("string").alias("value"))
    t_us, prio = F.shiftright("at", 2), F.pmod("at", F.lit(4))
    # of several purchases at the first purchase's time, only the first one counts
    second_buy = (prio == 2) & ~F.col("starts") & (F.pmod("before", F.lit(4)) == 2)
    counts = F.col("fp_t").isNull() | (t_us < F.col("fp_t")) | ((t_us == F.col("fp_t")) & ~second_buy)
    ev = ev.withColumn("value", F.when(counts, F.col("value")))
    earlier = F.last("value", True).over(session.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.select(
        "visitorid",
        "session_id",
        "value",
        earlier.alias("earlier"),
        F.last("value", True).over(whole).alias("final"),
        F.lead("at").over(session).isNull().alias("is_last"),
        F.when(F.col("fp_t").isNull(), DROP).otherwise(PURCHASE).alias("outcome"),
    )
    step = lambda start, end: F.struct(F.coalesce(F.col(start), F.lit(START)).alias("from_value"), F.col(end).alias("to_value"))
    moves = F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("earlier"))
    steps = F.array(F.when(moves, step("earlier", "value")), F.when(F.col("is_last"), step("final", "outcome")))
    return ev.select("visitorid", "session_id", F.inline(F.array_compact(steps)))


def value_steps(
    enriched: DataFrame, value: str, cfg: FunnelConfig = DEFAULT, stage=_same, busy: DataFrame | None = None
) -> DataFrame:
    """Steps of kept sessions from one ``value`` to the next, up to the first purchase.

    A session's path is START, the value of each of its events up to and including
    the first purchase, and PURCHASE or DROP. Events without a value are skipped and
    runs of one value count once. Returns ``visitorid, session_id, from_value, to_value``
    with values as text, a row for each step. ``busy`` as in journeys.
    """
    busy = stage(busy_visitors(enriched, cfg)) if busy is None else busy
    if busy.isEmpty():
        return _steps_of_whole_visitors(enriched, value, cfg)
    steps = _steps_of_whole_visitors(enriched.join(busy, "visitorid", "left_anti"), value, cfg)
    return steps.union(_steps_of_busy_visitors(enriched.join(busy, "visitorid", "left_semi"), value, cfg, stage))


def _steps_of_busy_visitors(enriched: DataFrame, value: str, cfg: FunnelConfig, stage=_same) -> DataFrame:
    """value_steps with each visitor spread over tasks."""
    ev = stage(sliced_events(enriched, cfg))
    slices = stage(slice_sessions(ev, cfg))
    stats = session_stats(slices).where(F.col("event_count") >= cfg.min_events)
    in_session = slices.select("visitorid", "chunk", "session_id").join(
        stats.select("visitorid", "session_id", "fp_t"), ["visitorid", "session_id"]
    )
    w = _slice_window()
    # of several purchases at the first purchase's time, only the first one counts
    second_buy = (F.col("prio") == 2) & F.coalesce(F.lag("prio").over(w) == 2, F.lit(False))
    before_cut = F.col("fp_t").isNull() | (F.col("t_us") < F.col("fp_t")) | ((F.col("t_us") == F.col("fp_t")) & ~F.col("second_buy"))
    kept = (
        ev.withColumn("second_buy", second_buy)
        .join(in_session, ["visitorid", "chunk"])
        .where(before_cut & F.col(value).isNotNull())
        .select("visitorid", "chunk", "session_id", *_ORDER, F.col(value).cast("string").alias("to_value"))
    )
    kept = stage(
        kept.withColumn("before", F.lag("to_value").over(w)).withColumn("last", F.lead("to_value").over(w).isNull())
    )
    session = Window.partitionBy("visitorid", "session_id").orderBy("chunk")
    ends = kept.where("last").select(
        "visitorid",
        "session_id",
        "chunk",
        F.col("to_value").alias("value"),
        F.lag("to_value").over(session).alias("earlier"),
        F.lead("to_value").over(session).isNull().alias("final"),
    )
    before = F.coalesce("before", "earlier")
    within = (
        kept.join(ends.select("visitorid", "chunk", "earlier"), ["visitorid", "chunk"])
        .where(before.isNull() | (before != F.col("to_value")))
        .select("visitorid", "session_id", F.coalesce(before, F.lit(START)).alias("from_value"), "to_value")
    )
    final = ends.where("final").select("visitorid", "session_id", "value")
    outcome = stats.join(final, ["visitorid", "session_id"], "left").select(
        "visitorid",
        "session_id",
        F.coalesce("value", F.lit(START)).alias("from_value"),
        F.when(F.col("fp_t").isNull(), DROP).otherwise(PURCHASE).alias("to_value"),
    )
    return within.union(outcome)


def collapsed_states(enriched: DataFrame, cfg: FunnelConfig = DEFAULT, stage=_same) -> DataFrame:
    """First event of each run of equal states in kept sessions, cut after the first purchase."""
    kept, _ = _kept_states(enriched, cfg, stage)
    k = _kept_positions(stage(_kept_window(kept)))
    return k.select(
        "visitorid",
        F.col("session_id").cast("bigint").alias("session_id"),
        "pos",
        "ts",
        "event_norm",
        "itemid",
        "categoryid",
    )


def _session_attributes(kept: DataFrame, stats: DataFrame) -> DataFrame:
    """Per kept session: bounds, purchase flag, repeat flag and dominant category.

    The edge count is added by _kept_positions from the per-slice kept counts.
    """
    cat_counts = (
        kept.where(F.col("categoryid").isNotNull())
        .groupBy("visitorid", "session_id", "categoryid")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # most frequent non-null category, smallest on ties (one row per session and category)
    rank = F.row_number().over(
        Window.partitionBy("visitorid", "session_id").orderBy(F.desc("c"), F.asc("categoryid"))
    )
    dominant = cat_counts.withColumn("r", rank).where(F.col("r") == 1).select(
        "visitorid", "session_id", F.col("categoryid").alias("dominant_session_categoryid")
    )
    first_buy = stats.groupBy("visitorid").agg(F.min("fp_t").alias("visitor_first_purchase_t"))
    has_p = F.col("fp_t").isNotNull()
    return (
        stats.join(dominant, ["visitorid", "session_id"], "left")
        .join(first_buy, "visitorid", "left")
        .select(
            "visitorid",
            "session_id",
            F.timestamp_micros("start_t").alias("session_start_ts"),
            F.timestamp_micros("end_t").alias("session_end_ts"),
            F.coalesce(F.col("start_t") > F.col("visitor_first_purchase_t"), F.lit(False)).alias("is_repeat"),
            "dominant_session_categoryid",
            has_p.alias("has_purchase_in_session"),
        )
    )


def _kept_of_busy_visitors(enriched: DataFrame, cfg: FunnelConfig, stage=_same) -> DataFrame:
    """Kept events with position, neighbours and session attributes, each visitor spread over tasks."""
    kept, stats = _kept_states(enriched, cfg, stage)
    kw = stage(_kept_window(kept))
    return _kept_positions(kw, _session_attributes(kw, stats)).select(*_KEPT_COLUMNS)


_KEPT_COLUMNS = (
    "visitorid",
    "session_id",
    "session_start_ts",
    "session_end_ts",
    "is_repeat",
    "dominant_session_categoryid",
    "event_count_in_session",
    "has_purchase_in_session",
    "t_us",
    "event_norm",
    "itemid",
    "categoryid",
    "prev",
    "pos",
    "is_last",
)


def _numbered_of_whole_visitors(enriched: DataFrame, cfg: FunnelConfig, *columns: str) -> DataFrame:
    """Events with their order ``at``, the order of the one before and the session number, a visitor in one task."""
    visitor = Window.partitionBy("visitorid").orderBy("at", "itemid")
    at = _order_key(micros("ts"), state_priority("event_norm")).alias("at")
    ev = enriched.select("visitorid", "itemid", *columns, at).withColumn("before", F.lag("at").over(visitor))
    gap = F.shiftright("at", 2) - F.shiftright("before", 2)
    ev = ev.withColumn("starts", F.col("before").isNull() | (gap > F.lit(cfg.gap_micros)))
    number = F.sum(F.col("starts").cast("long")).over(visitor.rowsBetween(Window.unboundedPreceding, 0))
    return ev.withColumn("session_id", number)


def _sessions_of_whole_visitors(enriched: DataFrame, cfg: FunnelConfig, *columns: str):
    """Events of kept sessions with the session's bounds and first purchase.

    Returns them with the windows over a session: in event order, and all of it.
    """
    session = Window.partitionBy("visitorid", "session_id").orderBy("at", "itemid")
    # all windows over sessions share one order, so events are sorted once for them
    whole = session.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t_us, prio = F.shiftright("at", 2), F.pmod("at", F.lit(4))
    ev = _numbered_of_whole_visitors(enriched, cfg, *columns).withColumns(
        {
            "n": F.count(F.lit(1)).over(whole),
            "start_t": F.min(t_us).over(whole),
            "end_t": F.max(t_us).over(whole),
            "fp_t": F.min(F.when(prio == 2, t_us)).over(whole),
        }
    )
    return ev.where(F.col("n") >= cfg.min_events), session, whole


def _kept_of_whole_visitors(enriched: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """As _kept_of_busy_visitors, with all events of a visitor in one task: one shuffle, then windows."""
    ev, session, whole = _sessions_of_whole_visitors(enriched, cfg, "categoryid")
    t_us, prio = F.shiftright("at", 2), F.pmod("at", F.lit(4))
    ev = ev.withColumn("visitor_first_purchase_t", F.min("fp_t").over(Window.partitionBy("visitorid")))
    changes = F.col("starts") | (prio != F.pmod("before", F.lit(4)))
    kept = ev.where(changes & (F.col("fp_t").isNull() | (t_us <= F.col("fp_t"))))
    kept = kept.withColumn("t_us", t_us).withColumn("event_norm", _state_of_prio(prio))
    has_purchase = F.col("fp_t").isNotNull()
    return kept.select(
        "visitorid",
        "session_id",
        F.timestamp_micros("start_t").alias("session_start_ts"),
        F.timestamp_micros("end_t").alias("session_end_ts"),
        F.coalesce(F.col("start_t") > F.col("visitor_first_purchase_t"), F.lit(False)).alias("is_repeat"),
        # most frequent category, smallest on ties
        F.mode("categoryid", True).over(whole).alias("dominant_session_categoryid"),
        (F.count(F.lit(1)).over(whole) + F.when(has_purchase, 0).otherwise(1)).cast("int").alias("event_count_in_session"),
        has_purchase.alias("has_purchase_in_session"),
        "t_us",
        "event_norm",
        "itemid",
        "categoryid",
        F.lag(F.struct("t_us", "event_norm", "itemid", "categoryid")).over(session).alias("prev"),
        F.row_number().over(session).alias("pos"),
        F.lead("t_us").over(session).isNull().alias("is_last"),
    )


def journeys(
    enriched: DataFrame,
    cfg: FunnelConfig = DEFAULT,
    check: bool = True,
    stage=_same,
    busy: DataFrame | None = None,
) -> DataFrame:
    """START/DROP-bounded state transitions of every kept session, with session attributes.

    Edges, numbered by ``step`` from 1: START to the first state (both ends at
    its time), each consecutive pair of kept states, and, for sessions without
    a purchase, the last state to DROP stamped with that run's first event.
    With ``check`` the job fails on an edge leaving an absorbing state or a
    negative or missing delta.

    ``busy`` are the visitors whose events are spread over tasks, by default those of
    busy_visitors. For them the plan reads the sliced events, the per-slice summary and the
    kept-event window several times each. ``stage`` (such as a write and read-back) is
    applied to those three.
    """
    busy = stage(busy_visitors(enriched, cfg)) if busy is None else busy
    if busy.isEmpty():
        k = _kept_of_whole_visitors(enriched, cfg)
    else:
        k = _kept_of_whole_visitors(enriched.join(busy, "visitorid", "left_anti"), cfg)
        k = k.union(_kept_of_busy_visitors(enriched.join(busy, "visitorid", "left_semi"), cfg, stage))
    prev = F.col("prev")
    incoming = F.struct(
        F.col("pos").alias("step"),
        F.coalesce(prev.event_norm, F.lit(START)).alias("from_state"),
        F.col("event_norm").alias("to_state"),
        F.coalesce(prev.t_us, F.col("t_us")).alias("from_us"),
        F.col("t_us").alias("to_us"),
        prev.categoryid.alias("from_categoryid"),
        F.col("categoryid").alias("to_categoryid"),
        prev.itemid.alias("from_itemid"),
        F.col("itemid").alias("to_itemid"),
    )
    to_drop = F.struct(
        (F.col("pos") + 1).alias("step"),
        F.col("event_norm").alias("from_state"),
        F.lit(DROP).alias("to_state"),
        F.col("t_us").alias("from_us"),
        F.col("t_us").alias("to_us"),
        F.col("categoryid").alias("from_categoryid"),
        F.lit(None).cast("bigint").alias("to_categoryid"),
        F.col("itemid").alias("from_itemid"),
        F.lit(None).cast("string").alias("to_itemid"),
    )
    needs_drop = F.col("is_last") & ~F.col("has_purchase_in_session")
    edges = k.select(
        "visitorid",
        "session_id",
        "session_start_ts",
        "session_end_ts",
        "is_repeat",
        "dominant_session_categoryid",
        "event_count_in_session",
        "has_purchase_in_session",
        F.inline(F.array_compact(F.array(incoming, F.when(needs_drop, to_drop)))),
    )
    out = edges.select(
        "visitorid",
        F.col("session_id").cast("bigint").alias("session_id"),
        F.col("step").cast("int").alias("step"),
        "session_start_ts",
        "session_end_ts",
        "from_state",
        "to_state",
        F.timestamp_micros("from_us").alias("from_ts"),
        F.timestamp_micros("to_us").alias("to_ts"),
        ((F.col("to_us") - F.col("from_us")) / F.lit(_US)).alias("delta_seconds"),
        "from_categoryid",
        "to_categoryid",
        "from_itemid",
        "to_itemid",
        "is_repeat",
        "dominant_session_categoryid",
        "event_count_in_session",
        "has_purchase_in_session",
    )
    return checked_journeys(out) if check else out


def checked_journeys(journeys_df: DataFrame, absorbing=(PURCHASE, DROP)) -> DataFrame:
    """Pass journeys through, failing the job on an invariant violation.

    The check is an expression on delta_seconds, evaluated as rows stream by;
    nothing is collected.
    """
    leaves_absorbing = F.col("from_state").isin(*absorbing) & (F.col("to_state") != F.col("from_state"))
    bad_delta = F.col("delta_seconds").isNull() | (F.col("delta_seconds") < 0)
    return journeys_df.withColumn(
        "delta_seconds",
        fail_when(
            leaves_absorbing | bad_delta,
            F.concat(
                F.lit("journey invariant violated in session "),
                F.col("visitorid"),
                F.lit("/"),
                F.col("session_id").cast("string"),
            ),
            F.col("delta_seconds"),
        ),
    )
