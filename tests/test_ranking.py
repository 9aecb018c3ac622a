"""Confidence of item rankings, against sessions drawn one by one from a made-up log."""

import numpy as np

from funnelchain.operators import items, ranking


def test_ranges_and_chances_equal_drawing_single_sessions(spark):
    """Sessions made up for the test: two items often share them, and one item is never bought."""
    rng = np.random.default_rng(3)
    rates = np.array([0.5, 0.45, 0.4, 0.1, 0.0])
    touched = rng.random((600, 5)) < 0.25
    touched[:, 1] |= touched[:, 0] & (rng.random(600) < 0.7)
    bought = np.array([rng.random() < max(rates[t], default=0) and not t[4] for t in touched])
    bridge = spark.createDataFrame([(f"i{i}", str(s), 1) for s, i in np.argwhere(touched)], "itemid string, visitorid string, session_id long")
    outcomes = spark.createDataFrame([(str(s), 1, bool(b)) for s, b in enumerate(bought)], "visitorid string, session_id long, has_purchase boolean")
    supported = bridge.select("itemid").distinct()
    keep = lambda df: df.persist()
    kinds = ranking.session_kinds(bridge, supported, outcomes, keep)
    assert kinds.count() <= 5 * 2**5
    metrics = items.item_start_metrics(bridge, supported, outcomes)
    found = {r.itemid: r for r in ranking.ranking_confidence(metrics, kinds, 2, keep).collect()}

    draws = rng.integers(0, 600, (4000, 600))
    drawn = np.array([touched[d].sum(axis=0) for d in draws])
    buys = np.array([touched[d][bought[d]].sum(axis=0) for d in draws])
    first = lambda n: [sorted(range(5), key=lambda i: (-(a[i] / t[i] if a[i] else -1), -t[i], i))[:2] for a, t in zip(n, drawn)]
    tops = [np.bincount(np.ravel(first(n)), minlength=5) / len(draws) for n in (buys, drawn - buys)]
    low, high = np.percentile(buys / drawn, [2.5, 97.5], axis=0)
    assert len(found) == 5
    for i in range(5):
        r, slack = found[f"i{i}"], 0.1 * (high[i] - low[i]) + 1e-9
        assert r.sessions == touched[:, i].sum()
        assert abs(r.prob_low - low[i]) <= slack + 1 / r.sessions and abs(r.prob_high - high[i]) <= slack + 1 / r.sessions
        assert abs(r.top_purchase_chance - tops[0][i]) < 0.05 and abs(r.top_drop_chance - tops[1][i]) < 0.05
