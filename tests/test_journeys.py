"""Cleaning, sessions and journeys on a hand-made log with every tricky case."""

import pytest
from pyspark.sql import functions as F

from funnelchain.config import FunnelConfig
from funnelchain.operators import cleaning, items, markov, quality, segments, sessions
from funnelchain.functions import schemas
from tests.builders import BASE_MS, edge_case_dim, edge_case_raw

EXPECTED_PATHS = {
    ("1", 1): ["START", "VIEW", "ADD_TO_CART", "PURCHASE"],
    ("1", 2): ["START", "VIEW", "PURCHASE"],
    ("1", 3): ["START", "VIEW", "DROP"],
    ("2", 1): ["START", "VIEW", "ADD_TO_CART", "VIEW", "DROP"],
    ("3", 2): ["START", "VIEW", "ADD_TO_CART", "DROP"],
    ("4", 1): ["START", "PURCHASE"],
}
EXPECTED_DELTAS = {
    ("1", 1): [0, 60, 120],
    ("1", 2): [0, 30],
    ("1", 3): [0, 0],
    ("2", 1): [0, 1800, 90, 0],
    ("3", 2): [0, 0, 0],
    ("4", 1): [0],
}
EXPECTED_ATTRS = {  # repeat, dominant category, edges, purchase
    ("1", 1): (False, 300, 3, True),
    ("1", 2): (True, 200, 2, True),
    ("1", 3): (True, None, 2, False),
    ("2", 1): (False, 200, 4, False),
    ("3", 2): (False, None, 3, False),
    ("4", 1): (False, 300, 1, True),
}


@pytest.fixture(scope="module")
def enriched(spark):
    return cleaning.clean_and_enrich(edge_case_raw(spark), edge_case_dim(spark))


@pytest.fixture(scope="module")
def journeys(spark, enriched):
    return sessions.journeys(enriched).cache()


def test_cleaning_keeps_eighteen_events(enriched):
    rows = enriched.collect()
    assert len(rows) == 18
    assert sum(r.has_category for r in rows) == 14
    stray = [r for r in rows if r.visitorid == "2" and r.itemid == "10"][0]
    assert stray.transactionid is None and stray.event_norm == "VIEW"
    assert all(r.dow == 0 and r.date == "2024-01-01" for r in rows)


def test_rejected_events_reasons(spark):
    rej = {r.reason for r in cleaning.rejected_events(edge_case_raw(spark)).collect()}
    assert rej == {"missing_field", "unknown_event", "purchase_without_id"}
    assert cleaning.rejected_events(edge_case_raw(spark)).count() + 18 == 22


def test_journey_paths_deltas_and_attributes(journeys):
    rows = journeys.orderBy("visitorid", "session_id", "step").collect()
    assert len(rows) == 15
    paths, deltas, attrs = {}, {}, {}
    for r in rows:
        k = (r.visitorid, r.session_id)
        paths.setdefault(k, ["START"]).append(r.to_state)
        deltas.setdefault(k, []).append(r.delta_seconds)
        attrs[k] = (r.is_repeat, r.dominant_session_categoryid, r.event_count_in_session, r.has_purchase_in_session)
    assert paths == EXPECTED_PATHS
    assert deltas == EXPECTED_DELTAS
    assert attrs == EXPECTED_ATTRS


def test_session_bounds_include_cut_events(spark, enriched):
    b = {(r.visitorid, r.session_id): r for r in sessions.session_bounds(enriched).collect()}
    s11 = b[("1", 1)]
    assert s11.event_count == 5
    assert (s11.session_end_ts.timestamp() * 1000) == BASE_MS + 200_000
    assert ("5", 1) not in b and ("3", 1) not in b


def test_global_chain_values(journeys):
    sol = markov.solve_chains(markov.transition_matrix(markov.transition_counts(journeys)))
    p = {r.state: r.purchase_prob for r in markov.absorption_probabilities(sol).collect()}
    assert p == pytest.approx({"START": 0.5, "VIEW": 0.4, "ADD_TO_CART": 7 / 15})
    steps = {r.state: r.expected_steps for r in markov.expected_steps(sol).collect()}
    assert steps == pytest.approx({"START": 2.5, "VIEW": 1.8, "ADD_TO_CART": 1.6})
    hold = markov.holding_times(journeys)
    h = {r.state: r.holding_seconds for r in hold.collect()}
    assert h == pytest.approx({"START": 192.5, "VIEW": 315.0, "ADD_TO_CART": 70.0})
    t = {r.state: r.expected_time_seconds for r in markov.expected_time(sol, hold).collect()}
    assert t == pytest.approx({"START": 542.5, "VIEW": 420.0, "ADD_TO_CART": 210.0})


def test_outcome_chains(journeys):
    cells = segments.outcome_cells(markov.transition_counts(journeys, ["has_purchase_in_session"]), [])
    res = {(r.outcome, r.state): (r.expected_steps, r.expected_time_seconds)
           for r in segments.outcome_time_and_steps(cells, []).collect()}
    assert res[("PURCHASE", "START")] == pytest.approx((2, 152.5))
    assert res[("PURCHASE", "VIEW")] == pytest.approx((1.5, 105))
    assert res[("PURCHASE", "ADD_TO_CART")] == pytest.approx((1, 120))
    assert res[("DROP", "START")] == pytest.approx((3, 877.5))
    assert res[("DROP", "VIEW")] == pytest.approx((2, 630))
    assert res[("DROP", "ADD_TO_CART")] == pytest.approx((2, 360))


def test_visitor_segments(journeys):
    rollup = segments.session_rollup(journeys)
    um = {r.visitorid: (r.purchase_rate_bucket, r.category_span) for r in segments.user_metrics(rollup).collect()}
    assert um == {"1": ("high", "multiple"), "2": ("low", "single"), "3": ("low", "single"), "4": ("high", "single")}


def test_item_sessions_and_unseen_outcome(journeys):
    bridge = items.item_sessions(journeys)
    per = {r.itemid: r["count"] for r in bridge.groupBy("itemid").count().collect()}
    assert per == {"10": 3, "11": 3, "12": 2, "13": 1}
    sup = items.supported_items(bridge, 1)
    m = {r.itemid: r for r in items.item_start_metrics(bridge, sup, items.session_outcomes(journeys)).collect()}
    assert m["12"].purchase_prob is None and m["12"].drop_prob == 1.0
    out = {(r.itemid, r.outcome): r for r in items.item_outcome_start_metrics(journeys, bridge, sup).collect()}
    # item 12 only has zero deltas, so its drop time equals its drop steps
    assert out[("12", "DROP")].expected_time_seconds == pytest.approx(2.5)
    assert out[("12", "DROP")].expected_steps == pytest.approx(2.5)


def test_quality_checks(spark, journeys):
    qc = quality.journey_qc(journeys).collect()[0]
    assert qc.columns_ok and qc.non_negative_deltas_ok and qc.first_transition_starts_ok
    assert qc.purchase_session_terminal_ok
    no_start = journeys.where(~((F.col("visitorid") == "2") & (F.col("step") == 1)))
    assert not quality.journey_qc(no_start).collect()[0].first_transition_starts_ok
    no_drop = journeys.where(~((F.col("visitorid") == "2") & (F.col("to_state") == "DROP")))
    assert not quality.journey_qc(no_drop).collect()[0].purchase_session_terminal_ok
    inv = quality.journey_invariants(journeys).collect()[0]
    assert (inv.absorbing_exit_edges, inv.bad_deltas) == (0, 0)
    wrong = (
        journeys.limit(1)
        .withColumn("from_state", F.lit("PURCHASE"))
        .withColumn("to_state", F.lit("VIEW"))
        .withColumn("delta_seconds", F.lit(-1.0))
    )
    bad = journeys.unionByName(wrong)
    inv = quality.journey_invariants(bad).collect()[0]
    assert inv.absorbing_exit_edges == 1 and inv.bad_deltas == 1
    with pytest.raises(Exception, match="journey invariants violated"):
        quality.enforce_invariants(quality.journey_invariants(bad)).collect()


@pytest.mark.parametrize("chunk_seconds", [1, 45, 300, 1800, 100000])
def test_slice_size_does_not_change_journeys(journeys, enriched, chunk_seconds):
    other = sessions.journeys(enriched, FunnelConfig(chunk_seconds=chunk_seconds))
    assert other.exceptAll(journeys).count() == 0 and journeys.exceptAll(other).count() == 0


def test_hot_visitor_spanning_many_slices(spark):
    # a made-up robot: views every 7 s for 6 hours, with a cart add, a purchase and a long pause
    rows = [(BASE_MS + 7000 * i, "robot", "view", str(i % 5), None) for i in range(3000)]
    rows += [(BASE_MS + 7000 * 1500 + 1, "robot", "addtocart", "1", None)]
    rows += [(BASE_MS + 7000 * 2000 + 3, "robot", "transaction", "1", "t")]
    rows += [(BASE_MS + 7000 * 3000 + 3_600_000, "robot", "view", "2", None)]
    rows += [(BASE_MS + 7000 * 3000 + 3_600_000 + 10, "robot", "view", "3", None)]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    en = cleaning.clean_and_enrich(raw, edge_case_dim(spark))
    j = sessions.journeys(en, FunnelConfig(chunk_seconds=60)).orderBy("session_id", "step").collect()
    paths = {}
    for r in j:
        paths.setdefault(r.session_id, ["START"]).append(r.to_state)
    assert paths == {1: ["START", "VIEW", "ADD_TO_CART", "VIEW", "PURCHASE"], 2: ["START", "VIEW", "DROP"]}
    gaps = sessions.event_gaps(en, FunnelConfig(chunk_seconds=60)).orderBy("seq").collect()
    assert [g.seq for g in gaps] == list(range(1, len(rows) + 1))
    assert gaps[1].gap_seconds == 7.0

def test_visitors_split_into_slices_and_whole_ones_give_the_same_journeys(enriched, journeys):
    for bound in (0, 3):  # every visitor is split; those with more than three events are
        other = sessions.journeys(enriched, FunnelConfig(whole_visitor_events=bound))
        assert other.exceptAll(journeys).count() == journeys.exceptAll(other).count() == 0


def test_visitors_split_into_slices_and_whole_ones_give_the_same_steps_and_items(enriched):
    for value in ("itemid", "categoryid"):
        whole, split = (sessions.value_steps(enriched, value, FunnelConfig(whole_visitor_events=n)) for n in (100, 0))
        assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0 < whole.count()
    whole, split = (sessions.session_items(enriched, FunnelConfig(whole_visitor_events=n)) for n in (100, 0))
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0 < whole.count()


def test_item_cells_are_staged_once_and_sessions_counted_once(spark):
    """Three sessions with two items; each counts once for an item, however many states it passes."""
    rows = [
        (v, 1, a, b, seconds, item, v == "a")
        for v, item, states in (("a", "x", ["START", "VIEW", "PURCHASE"]), ("b", "x", ["START", "VIEW", "DROP"]), ("c", "y", ["START", "VIEW", "ADD_TO_CART", "DROP"]))
        for a, b, seconds in zip(states, states[1:], (0.0, 8.0, 4.0))
    ]
    schema = "visitorid string, session_id long, from_state string, to_state string, delta_seconds double, from_itemid string, has_purchase_in_session boolean"
    edges = spark.createDataFrame(rows, schema).withColumn("to_itemid", F.col("from_itemid"))
    bridge, staged = items.item_sessions(edges), []
    keep = lambda df: staged.append(df) or df
    found = items.item_outcome_start_metrics(edges, bridge, items.supported_items(bridge, 1), stage=keep)
    assert {(r.itemid, r.outcome, r.sessions, r.expected_steps) for r in found.collect()} == {
        ("x", "PURCHASE", 1, 2.0), ("x", "DROP", 1, 2.0), ("y", "DROP", 1, 3.0)
    }
    assert len(staged) == 1 and staged[0].count() == 7
    chains = items.item_full_chain(edges, bridge, items.supported_items(bridge, 1), stage=keep)
    assert {(r.itemid, r.state, r.expected_steps) for r in chains.collect()} >= {("x", "START", 2.0), ("y", "START", 3.0)}
    assert len(staged) == 2
