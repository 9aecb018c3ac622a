"""Jobs without reference SQL, checked against brute-force Python on the small and the dirty tables."""

import os
from collections import deque

import numpy as np
import pandas as pd
import pytest

from funnelchain.plans import jobs

ABSORBING = ("PURCHASE", "DROP")


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _matrices(data_dir):
    """Supplied matrices: exact repeats once, cells summed, as {matrix_id: {(from, to): prob}}."""
    cells = pd.read_parquet(os.path.join(data_dir, "matrix_cells.parquet")).drop_duplicates()
    cells = cells.groupby(["matrix_id", "from_state", "to_state"], as_index=False)["prob"].sum()
    out = {}
    for mid, g in cells.groupby("matrix_id"):
        out[int(mid)] = {(r.from_state, r.to_state): float(r.prob) for r in g.itertuples()}
    return out


def _labels(m):
    return sorted({s for pair in m for s in pair})


def _hops(m):
    """Least transitions (prob above 1e-12) from each non-absorbing label to PURCHASE or DROP."""
    labels = _labels(m)
    back = {s: [] for s in labels}
    for (f, t), p in m.items():
        if p > 1e-12:
            back[t].append(f)
    dist = {a: 0 for a in ABSORBING if a in back}
    queue = deque(dist)
    while queue:
        s = queue.popleft()
        for f in back[s]:
            if f not in dist:
                dist[f] = dist[s] + 1
                queue.append(f)
    return {s: dist.get(s) for s in labels if s not in ABSORBING}


def _solve(m):
    """Outcome probabilities and steps per transient state, or None when I - Q has no inverse.

    A label without a row is an all-zero row: it leaves with probability 0, so
    its row of I - Q is a unit row and alone does not make I - Q singular.
    """
    labels = _labels(m)
    absorbing = [a for a in ABSORBING if a in labels]
    transient = [s for s in labels if s not in ABSORBING]
    if not absorbing or not transient:
        return None
    q = np.array([[m.get((f, t), 0.0) for t in transient] for f in transient])
    r = np.array([[m.get((f, a), 0.0) for a in absorbing] for f in transient])
    a = np.eye(len(transient)) - q
    if np.linalg.matrix_rank(a) < len(transient):
        return None
    n = np.linalg.inv(a)
    b = n @ r
    out = {}
    for i, s in enumerate(transient):
        probs = {o: (b[i, absorbing.index(o)] if o in absorbing else None) for o in ABSORBING}
        out[s] = (probs["PURCHASE"], probs["DROP"], n[i].sum())
    return out


@pytest.mark.parametrize("data_dir", _dirs())
def test_absorbing_reachability(spark, data_dir):
    got = {(r.matrix_id, r.state): (r.reaches_absorbing, r.hops) for r in jobs.absorbing_reachability(spark, data_dir).collect()}
    want = {}
    for mid, m in _matrices(data_dir).items():
        for s, h in _hops(m).items():
            want[(mid, s)] = (h is not None, h)
    assert got == want


@pytest.mark.parametrize("data_dir", _dirs())
def test_stored_matrix_absorption(spark, data_dir):
    got = {(r.matrix_id, r.state): r for r in jobs.stored_matrix_absorption(spark, data_dir).collect()}
    want = {}
    for mid, m in _matrices(data_dir).items():
        sol = _solve(m)
        for s, v in (sol or {}).items():
            want[(mid, s)] = v
    assert got.keys() == want.keys()
    for k, (p, d, steps) in want.items():
        r = got[k]
        for a, b in ((r.purchase_prob, p), (r.drop_prob, d), (r.expected_steps, steps)):
            assert (a is None) == (b is None)
            if b is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)


def _journeys_pdf(spark, data_dir, cols):
    return jobs.journeys(spark, data_dir).select(*cols).toPandas()


@pytest.mark.parametrize("data_dir", _dirs())
def test_approx_daily_uniques_within_five_percent(spark, data_dir):
    j = _journeys_pdf(spark, data_dir, ["visitorid", "session_id", "session_start_ts"])
    j["date"] = pd.to_datetime(j["session_start_ts"]).dt.date
    exact = j.groupby("date").agg(visitors=("visitorid", "nunique"))
    exact["sessions"] = j.drop_duplicates(["visitorid", "session_id"]).groupby("date").size()
    got = {r.date: (r.visitors, r.sessions) for r in jobs.approx_daily_uniques(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        v, s = got[day]
        assert abs(v - row.visitors) <= 0.05 * row.visitors
        assert abs(s - row.sessions) <= 0.05 * row.sessions


@pytest.mark.parametrize("data_dir", _dirs())
def test_holding_time_quantiles_ranks(spark, data_dir):
    j = _journeys_pdf(spark, data_dir, ["from_state", "delta_seconds"]).dropna()
    got = {r.state: r for r in jobs.holding_time_quantiles(spark, data_dir).collect()}
    assert set(got) == set(j["from_state"])
    for state, g in j.groupby("from_state"):
        values = np.sort(g["delta_seconds"].to_numpy())
        n = len(values)
        r = got[state]
        assert r.edges == n
        for frac, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            # ranks (1-based) at which v sits, against the exact rank of the fraction
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            exact = max(1, int(np.ceil(frac * n)))
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1
        if state == "START":
            assert (r.p50, r.p90, r.p99) == (0.0, 0.0, 0.0)


TOL = 1e-8 + 1e-5  # absolute plus relative tolerance against 1


def _issues(m):
    """Issue codes of one supplied matrix, following the validation rules literally."""
    labels = _labels(m)
    rows = {f for f, _ in m}
    issues = set()
    if any(s not in rows for s in labels):
        issues.add("not_square")
    for f in rows:
        if abs(sum(p for (a, _), p in m.items() if a == f) - 1.0) > TOL:
            issues.add("row_sum")
    if any(p < -1e-12 for p in m.values()):
        issues.add("negative")
    for a in ABSORBING:
        if a in rows:
            if abs(m.get((a, a), 0.0) - 1.0) > TOL:
                issues.add("self_loop")
            if any(abs(p) > 1e-8 for (f, t), p in m.items() if f == a and t != a):
                issues.add("outflow")
    if not any(a in labels for a in ABSORBING):
        issues.add("no_absorbing")
    transient = [s for s in labels if s not in ABSORBING]
    if transient:
        q = np.array([[m.get((f, t), 0.0) for t in transient] for f in transient])
        if np.linalg.matrix_rank(np.eye(len(transient)) - q) < len(transient):
            issues.add("singular")
    return sorted(issues)


@pytest.mark.parametrize("data_dir", _dirs())
def test_stored_matrix_validation(spark, data_dir):
    got = {r.matrix_id: (r.valid, list(r.issues)) for r in jobs.stored_matrix_validation(spark, data_dir).collect()}
    want = {mid: (not _issues(m), _issues(m)) for mid, m in _matrices(data_dir).items()}
    assert got == want
