"""Transition matrices and the keyed absorbing-chain solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelchain.operators import markov
from tests.builders import TWO_SESSION_MATRIX, matrix, two_session_edges


def _by_state(rows, col):
    return {r["state"]: r[col] for r in rows}


def test_matrix_from_two_sessions(spark):
    m = markov.transition_matrix(markov.transition_counts(two_session_edges(spark)))
    got = {(r.from_state, r.to_state): r.prob for r in m.collect()}
    assert len(got) == 25
    assert got[("VIEW", "ADD_TO_CART")] == 0.5 and got[("VIEW", "DROP")] == 0.5
    assert got[("START", "VIEW")] == 1.0 and got[("ADD_TO_CART", "PURCHASE")] == 1.0
    assert got[("DROP", "DROP")] == 1.0 and got[("PURCHASE", "PURCHASE")] == 1.0
    sums = {}
    for (f, _), p in got.items():
        sums[f] = sums.get(f, 0) + p
    assert all(abs(s - 1) < 1e-12 for s in sums.values())


def test_solve_two_session_matrix(spark):
    sol = markov.solve_chains(matrix(spark, TWO_SESSION_MATRIX))
    rows = markov.absorption_probabilities(sol).collect()
    assert _by_state(rows, "purchase_prob") == pytest.approx({"START": 0.5, "VIEW": 0.5, "ADD_TO_CART": 1.0})
    assert _by_state(rows, "drop_prob") == pytest.approx({"START": 0.5, "VIEW": 0.5, "ADD_TO_CART": 0.0})
    steps = _by_state(markov.expected_steps(sol).collect(), "expected_steps")
    assert steps == pytest.approx({"START": 2.5, "VIEW": 1.5, "ADD_TO_CART": 1.0})


# Edge counts whose chain reproduces a published large-scale run (made-up sessions would give the same).
GOLDEN_COUNTS = [
    ("START", "VIEW", 378081),
    ("START", "ADD_TO_CART", 4296),
    ("START", "PURCHASE", 403),
    ("VIEW", "ADD_TO_CART", 45113),
    ("VIEW", "PURCHASE", 3910),
    ("VIEW", "DROP", 353414),
    ("ADD_TO_CART", "VIEW", 24356),
    ("ADD_TO_CART", "PURCHASE", 9449),
    ("ADD_TO_CART", "DROP", 15604),
]


def test_golden_counts(spark):
    counts = spark.createDataFrame(GOLDEN_COUNTS, "from_state string, to_state string, count bigint")
    sol = markov.solve_chains(markov.transition_matrix(counts))
    rows = markov.absorption_probabilities(sol).join(markov.expected_steps(sol), "state").collect()
    p = _by_state(rows, "purchase_prob")
    d = _by_state(rows, "drop_prob")
    s = _by_state(rows, "expected_steps")
    assert p["START"] == pytest.approx(0.03595276660222568, abs=1e-12)
    assert p["VIEW"] == pytest.approx(0.032975996541705584, abs=1e-12)
    assert p["ADD_TO_CART"] == pytest.approx(0.2074958686022745, abs=1e-12)
    assert d["START"] == pytest.approx(0.9640472333977743, abs=1e-12)
    assert s["START"] == pytest.approx(2.180432624484038, abs=1e-12)
    assert s["VIEW"] == pytest.approx(1.1771476375592411, abs=1e-12)
    assert s["ADD_TO_CART"] == pytest.approx(1.58027095995452, abs=1e-12)
    # From START: steps = edges / sessions, purchase share = purchases / sessions
    assert s["START"] == pytest.approx(834626 / 382780, rel=1e-12)


def test_iterative_matches_direct(spark):
    counts = spark.createDataFrame(GOLDEN_COUNTS, "from_state string, to_state string, count bigint")
    chain = markov.transition_matrix(counts)
    direct = {r.state: r.absorption for r in markov.require_solved(markov.solve_chains(chain)).collect()}
    for r in markov.iterative_absorption(chain).collect():
        assert r.absorption == pytest.approx(direct[r.state], abs=1e-9)
        assert r.iterations > 1


def test_updates_until_settled_equal_a_plain_loop():
    rng = np.random.default_rng(0)
    for _ in range(50):
        m = rng.random((3, 5)) * (rng.random((3, 5)) < 0.7)
        m[:, -1] += 0.01
        m /= m.sum(axis=1, keepdims=True)
        q, r = m[:, :3], m[:, 3:]
        x, updates, change = np.zeros_like(r), 0, 1
        while change > markov.ITERATION_TOL:
            new = q @ x + r
            x, updates, change = new, updates + 1, np.abs(new - x).max()
        value, made = markov.settled_values(q, r)
        assert made == updates and np.allclose(value, x, atol=1e-13)


def test_slow_chain_settles(spark):
    """An exit probability of 1e-7 takes over 100 million updates."""
    chain = matrix(spark, [("VIEW", "VIEW", 1 - 1e-7), ("VIEW", "DROP", 1e-7), ("DROP", "DROP", 1.0)])
    row = markov.iterative_absorption(chain).collect()[0]
    assert row.absorption["DROP"] == pytest.approx(1.0, abs=1e-4) and row.iterations > 10**8


@pytest.mark.parametrize("leak", [0.0, 1e-6])
def test_closed_loop_fails_whatever_is_selected(spark, leak):
    loop = [("START", "VIEW", 0.5), ("START", "DROP", 0.5), ("DROP", "DROP", 1.0)]
    loop += [("VIEW", "ADD_TO_CART", 1.0 - leak), ("ADD_TO_CART", "VIEW", 1.0 - leak)]
    chain = matrix(spark, loop)
    solved = markov.solve_chains(chain)
    assert "singular" in markov.validate_matrices(chain).collect()[0].issues
    holding = spark.createDataFrame([("VIEW", 1.0)], "state string, holding_seconds double")
    for result in (
        markov.absorption_probabilities(solved),
        markov.expected_steps(solved).select("state"),
        markov.fundamental_matrix(solved),
        markov.expected_time(solved, holding),
        markov.iterative_absorption(chain),
    ):
        with pytest.raises(Exception, match="cannot solve"):
            result.collect()


def test_fundamental_rows_sum_to_steps(spark):
    counts = spark.createDataFrame(GOLDEN_COUNTS, "from_state string, to_state string, count bigint")
    sol = markov.solve_chains(markov.transition_matrix(counts))
    n = markov.fundamental_matrix(sol).groupBy(F.col("from_state").alias("state")).agg(F.sum("visits").alias("s"))
    steps = _by_state(markov.expected_steps(sol).collect(), "expected_steps")
    for r in n.collect():
        assert r.s == pytest.approx(steps[r.state], rel=1e-12)


def test_non_absorbing_dead_end_fails(spark):
    edges = two_session_edges(spark)
    m = markov.transition_matrix(markov.transition_counts(edges), absorbing=("PURCHASE",))
    with pytest.raises(Exception, match="DROP has no outgoing edge"):
        m.collect()


def _issues(spark, cells, require_columns=False):
    rep = markov.validate_matrices(matrix(spark, cells), require_columns=require_columns).collect()[0]
    return rep.valid, list(rep.issues)


def test_validation_cases(spark):
    assert _issues(spark, TWO_SESSION_MATRIX) == (True, [])
    states = ["ADD_TO_CART", "DROP", "PURCHASE", "START", "VIEW"]
    given = {(f, t): p for f, t, p in TWO_SESSION_MATRIX}
    grid = [(f, t, given.get((f, t), 0.0)) for f in states for t in states]
    assert _issues(spark, grid) == (True, [])
    no_start = [c for c in grid if c[0] != "START"]
    assert _issues(spark, no_start) == (False, ["not_square"])
    low = [c if c[:2] != ("VIEW", "DROP") else ("VIEW", "DROP", 0.4) for c in TWO_SESSION_MATRIX]
    assert _issues(spark, low) == (False, ["row_sum"])
    tiny = [c if c[:2] != ("VIEW", "DROP") else ("VIEW", "DROP", 0.500001) for c in TWO_SESSION_MATRIX]
    assert _issues(spark, tiny) == (True, [])
    neg = [c for c in TWO_SESSION_MATRIX if c[0] != "VIEW"] + [("VIEW", "DROP", -0.1), ("VIEW", "ADD_TO_CART", 1.1)]
    assert "negative" in _issues(spark, neg)[1]
    leak = [c for c in TWO_SESSION_MATRIX if c[0] != "DROP"] + [("DROP", "DROP", 0.9), ("DROP", "VIEW", 0.1)]
    assert _issues(spark, leak) == (False, ["outflow", "self_loop"])
    loop = [c for c in TWO_SESSION_MATRIX if c[0] not in ("VIEW", "ADD_TO_CART")] + [
        ("VIEW", "ADD_TO_CART", 1.0),
        ("ADD_TO_CART", "VIEW", 1.0),
    ]
    assert "singular" in _issues(spark, loop)[1]


def test_no_absorbing_state(spark):
    cells = [("START", "VIEW", 1.0), ("VIEW", "EXIT", 1.0), ("EXIT", "EXIT", 1.0)]
    valid, issues = _issues(spark, cells)
    assert not valid and "no_absorbing" in issues and "singular" in issues
    meta = markov.chain_meta(matrix(spark, cells))
    with pytest.raises(Exception, match="no absorbing state"):
        meta.collect()


def test_keyed_solve_equals_separate_solves(spark):
    cells = [(1, *c) for c in TWO_SESSION_MATRIX]
    loop = [(2, *c) for c in TWO_SESSION_MATRIX if c[0] != "VIEW"] + [(2, "VIEW", "ADD_TO_CART", 1.0)]
    sol = markov.solve_chains(matrix(spark, cells + loop, keyed=True), ["matrix_id"])
    got = {(r.matrix_id, r.state): r.absorption["PURCHASE"] for r in sol.where("status = 'ok'").collect()}
    assert got[(1, "START")] == pytest.approx(0.5)
    assert got[(2, "START")] == pytest.approx(1.0)
    hops = {(r.matrix_id, r.state): r.hops for r in sol.collect()}
    assert hops[(1, "START")] == 2 and hops[(1, "VIEW")] == 1 and hops[(2, "START")] == 3


def test_holding_time_imputation(spark):
    edges = spark.createDataFrame(
        [("START", 0.0), ("VIEW", 10.0), ("VIEW", None), ("ADD_TO_CART", -2.0)],
        "from_state string, delta_seconds double",
    )
    h = {r.state: (r.holding_seconds, r.imputed) for r in markov.holding_times(edges).collect()}
    assert h == {"START": (10.0, True), "VIEW": (10.0, False), "ADD_TO_CART": (10.0, True)}
    zeros = spark.createDataFrame([("START", 0.0), ("VIEW", 0.0)], "from_state string, delta_seconds double")
    assert {r.holding_seconds for r in markov.holding_times(zeros).collect()} == {None}
    nulls = spark.createDataFrame([("START", None)], "from_state string, delta_seconds double")
    assert markov.holding_times(nulls).collect()[0].holding_seconds == 1.0
