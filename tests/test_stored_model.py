"""The full model of stored journeys against a plain solution of each chain."""

import csv
import os
from collections import Counter

import numpy as np

from funnelchain.config import FunnelConfig
from funnelchain.plans import jobs, stored_model
from funnelchain.plans.reference_sql import BY_QUERY
from funnelchain.plans.workspace import Workspace
from funnelchain.plans import export
from funnelchain.sources import tables
from tests.compare import duck, same_value


def solved(rows, absorbing):
    """``state: (outcome probabilities, steps, seconds)``, or None for each state of a chain without a solution."""
    counts = Counter((r.from_state, r.to_state) for r in rows)
    labels = {s for pair in counts for s in pair}
    states = sorted(labels - set(absorbing))
    if not states:
        return {}
    total = Counter(r.from_state for r in rows)
    q = np.array([[counts[a, b] / max(total[a], 1) for b in states] for a in states])
    out = np.array([[counts[a, b] / max(total[a], 1) for b in absorbing] for a in states])
    reach = out.any(1)
    for _ in states:
        reach = reach | (q[:, reach] > 0).any(1)
    if not reach.all():
        return dict.fromkeys(states)
    visits = np.linalg.inv(np.eye(len(states)) - q)
    deltas = {s: [r.delta_seconds for r in rows if r.from_state == s and r.delta_seconds is not None] for s in labels}
    means = {s: np.mean(d) for s, d in deltas.items() if d}
    positive = [m for m in means.values() if m > 0]
    fill = np.mean(positive) if positive else 1.0
    held = np.array([means[s] if means.get(s, 0) > 0 else fill for s in states])
    chance = [dict(zip(absorbing, row)) for row in visits @ out]
    return dict(zip(states, zip(chance, visits.sum(1), visits @ held)))


def expected_rows(rows):
    buys = {(r.visitorid, r.session_id) for r in rows if r.has_purchase_in_session}
    split = [[r for r in rows if ((r.visitorid, r.session_id) in buys) == bought] for bought in (True, False)]
    full, purchase, drop = solved(rows, ["PURCHASE", "DROP"]), solved(split[0], ["PURCHASE"]), solved(split[1], ["DROP"])
    labels = {s for r in rows for s in (r.from_state, r.to_state)}
    pick = lambda chain, state, i: chain[state][i] if chain.get(state) else None
    out = {}
    for state in {*full, *purchase, *drop}:
        chance = pick(full, state, 0) or {}
        probs = [float(chance[o]) if o in chance and o in labels else None for o in ("PURCHASE", "DROP")]
        out[state] = (*probs, *(pick(c, state, i) for i in (1, 2) for c in (purchase, drop)))
    return out


def check(found, rows, segment, segmentation):
    got = {r.state: tuple(r)[3:] for r in found if (r.segmentation, r.segment) == (segmentation, segment)}
    want = expected_rows(rows)
    assert set(got) == set(want)
    for state, values in want.items():
        assert same_value(got[state], tuple(values), 1e-6), (segment, state, got[state], values)


def test_all_chains_of_a_dirty_file(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = tables.read_stored_journeys(spark, data_dir).collect()
    found = jobs.full_model_from_stored_journeys(spark, data_dir).collect()
    check(found, rows, "all", "global")
    check(found, [r for r in rows if r.is_repeat], "repeat", "new_repeat")
    check(found, [r for r in rows if r.is_repeat is False], "new", "new_repeat")
    assert {r.segmentation for r in found} == {"global", "new_repeat", "category", "purchase_rate", "single_vs_multiple"}


def test_a_closed_loop_leaves_only_its_own_chains_empty(spark, tmp_path):
    """Journeys made up for the test and read from CSV: the returning visitor's never ends."""
    header = "visitorid,session_id,from_state,to_state,is_repeat,has_purchase_in_session,delta_seconds,to_categoryid,from_itemid"
    edges = ["a,1,START,VIEW,false,true,0,7,x", "a,1,VIEW,PURCHASE,false,true,30,7,x"]
    edges += ["b,1,START,VIEW,false,false,0,7,x", "b,1,VIEW,DROP,false,false,0,,x"]
    edges += ["c,1,START,SEARCH,true,false,0,7,y", "c,1,SEARCH,LIST,true,false,5,7,y", "c,1,LIST,SEARCH,true,false,5,7,y"]
    (tmp_path / "journeys.csv").write_text("\n".join([header, *edges]) + "\n")
    journeys = tables.read_journeys_csv(spark, str(tmp_path / "journeys.csv"))
    out = str(tmp_path / "model")
    found = stored_model.model_stored_journeys(spark, journeys, out, FunnelConfig(min_item_sessions=1)).collect()
    by_segment = {(r.segment, r.state): tuple(r)[3:] for r in found}
    assert by_segment["new", "VIEW"] == (0.5, 0.5, 1.0, 1.0, 30.0, 1.0)
    assert {v for (segment, _), v in by_segment.items() if segment == "repeat"} == {(None,) * 6}
    assert by_segment["all", "VIEW"] == (None, None, 1.0, None, 30.0, None)
    unsolved = {(r.segment, r.chain) for r in spark.read.parquet(f"{out}/unsolved_chains").collect()}
    assert {("repeat", "all"), ("repeat", "DROP"), ("all", "all"), ("all", "DROP")} <= unsolved
    assert ("new", "all") not in unsolved and ("all", "PURCHASE") not in unsolved
    with open(f"{out}/reports/items/absorption_probabilities.csv") as file:
        assert [r["itemid"] for r in csv.DictReader(file)] == ["x", "y"]


REPORTS = {
    "absorption_probabilities": ("global_absorption", "segment_absorption", "item_absorption_report"),
    "expected_steps_to_absorption": ("global_expected_steps", "segment_expected_steps", "item_expected_steps_report"),
    "expected_time_to_absorption": (None, "segment_expected_time", "item_expected_time_report"),
}


def test_values_of_all_reports(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    written = export.write_reports(Workspace(spark, data_dir), str(tmp_path))
    assert len(written) == 17
    for path in written:
        *folder, name = os.path.relpath(path, tmp_path).removesuffix(".csv").split("/")
        query = REPORTS[name][["", "segments", "items"].index(folder[0] if folder else "")]
        columns, rows = duck(data_dir, BY_QUERY[query])
        plain = lambda c: c.lower().replace("_prob", "")
        want = [dict(zip(map(plain, columns), r)) for r in rows]
        want = [w for w in want if not folder or folder[0] == "items" or w.pop("segmentation") == folder[1]]
        with open(path) as file:
            got = [{plain(k or "state"): v for k, v in r.items()} for r in csv.DictReader(file)]
        key = lambda r: tuple(str(r.get(k)) for k in ("segment", "state", "itemid"))
        assert want and sorted(map(key, got)) == sorted(map(key, want)), path
        for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
            for column, value in w.items():
                read = g[column] or None
                assert same_value(float(read) if isinstance(value, float) and read else read, value if isinstance(value, float) or value is None else str(value)), (path, g, w)
