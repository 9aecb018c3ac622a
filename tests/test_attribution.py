"""Credit for purchases, memory of paths and returning visitors, against brute force on made-up logs."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelchain.operators import attribution, markov, memory, sessions

GAP = 1800
RANK = {"VIEW": 0, "ADD_TO_CART": 1, "PURCHASE": 2}
START_OF_LOG = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_events():
    """Visitors made up for the test, with equal times, repeated rows and items without a category."""
    rng = random.Random(8)
    rows = []
    for visitor in range(60):
        second = rng.randrange(10_000)
        for _ in range(rng.randrange(1, 25)):
            second += rng.choice([0, 0, 5, 900, 1799, 1800, 1801, 9000])
            item = rng.randrange(12)
            state = rng.choice(["VIEW"] * 6 + ["ADD_TO_CART", "PURCHASE", "PURCHASE"])
            rows += [(str(visitor), f"i{item}", item % 5 or None, state, second)] * rng.choice([1, 1, 1, 2])
    return rows


def brute_force_paths(rows):
    by_visitor = defaultdict(list)
    for visitor, item, category, state, second in rows:
        by_visitor[visitor].append((second, RANK[state], item, category))
    paths = []
    for events in by_visitor.values():
        events.sort(key=lambda e: e[:3])
        held = [[events[0]]]
        for before, event in zip(events, events[1:]):
            if event[0] - before[0] > GAP:
                held.append([])
            held[-1].append(event)
        for session in (s for s in held if len(s) > 1):
            buys = [i for i, e in enumerate(session) if e[1] == 2]
            path = ["START"]
            for e in session[: buys[0] + 1] if buys else session:
                if e[3] is not None and str(e[3]) != path[-1]:
                    path.append(str(e[3]))
            paths.append([*path, "PURCHASE" if buys else "DROP"])
    return paths


def purchase_chance(paths, without=None):
    steps = Counter((a, "DROP" if b == without else b) for p in paths for a, b in zip(p, p[1:]))
    states = sorted({a for a, _ in steps})
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    q = np.array([[steps[a, b] / total[a] for b in states] for a in states])
    return np.linalg.solve(np.eye(len(states)) - q, [steps[a, "PURCHASE"] / total[a] for a in states])[states.index("START")]


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [(v, i, c, s, START_OF_LOG + dt.timedelta(seconds=t)) for v, i, c, s, t in made_up_events()]
    return spark.createDataFrame(rows, "visitorid string, itemid string, categoryid bigint, event_norm string, ts timestamp")


def test_category_credit_equals_solving_the_chain_without_each_category(enriched):
    paths = brute_force_paths(made_up_events())
    steps = sessions.value_steps(enriched, "categoryid").collect()
    assert Counter((r.from_value, r.to_value) for r in steps) == Counter(s for p in paths for s in zip(p, p[1:]))
    found = {r.value: r for r in attribution.attributed_purchases(sessions.value_steps(enriched, "categoryid")).collect()}
    categories = {c for p in paths for c in p[1:-1]}
    effect = {c: 1 - purchase_chance(paths, c) / purchase_chance(paths) for c in categories}
    buyers = [p for p in paths if p[-1] == "PURCHASE"]
    assert set(found) == categories
    for c, r in found.items():
        assert (r.sessions, r.purchase_sessions) == (sum(c in p for p in paths), sum(c in p for p in buyers))
        assert math.isclose(r.removal_effect, effect[c], abs_tol=1e-9)
        assert math.isclose(r.attributed_purchases, len(buyers) * effect[c] / sum(effect.values()), abs_tol=1e-9)


def test_no_credit_without_purchases(enriched):
    seen = enriched.where("event_norm <> 'PURCHASE'")
    found = attribution.attributed_purchases(sessions.value_steps(seen, "categoryid")).collect()
    assert found and {(r.purchase_sessions, r.removal_effect, r.attributed_purchases) for r in found} == {(0, None, None)}


def test_chi_square_tail():
    for degrees, limit in {1: 6.634897, 2: 9.210340, 3: 11.344867, 4: 13.276704, 9: 21.665994}.items():
        assert math.isclose(memory.chi_square_tail(limit, degrees), 0.01, rel_tol=1e-5)


def journeys_of(spark, paths):
    edges = [(str(i), 1, k + 1, a, b) for i, p in enumerate(paths) for k, (a, b) in enumerate(zip(p, p[1:]))]
    return spark.createDataFrame(edges, "visitorid string, session_id bigint, step int, from_state string, to_state string")


@pytest.mark.parametrize("remembers", [False, True])
def test_memory_is_found_where_there_is_one(spark, remembers):
    """Paths made up for the test: with memory, a view after a cart ends in a purchase far more often."""
    rng, paths = random.Random(2), []
    for _ in range(3000):
        path = ["START", rng.choice(["VIEW", "ADD_TO_CART"])]
        while path[-1] not in ("PURCHASE", "DROP"):
            likely = 0.6 if remembers and path[-2] == "ADD_TO_CART" else 0.2
            other = "ADD_TO_CART" if path[-1] == "VIEW" else "VIEW"
            path.append(rng.choices(["PURCHASE", other, "DROP"], [likely, 0.3, 0.7 - likely])[0])
        paths.append(path)
    journeys = journeys_of(spark, paths)
    plain = markov.absorption_probabilities(markov.solve_chains(markov.transition_matrix(markov.transition_counts(journeys))))
    found = {(r.previous_state, r.state): r for r in memory.path_memory(journeys, plain).collect()}
    triples = Counter(t for p in paths for t in zip(p, p[1:], p[2:]))
    assert {k: r.visits for k, r in found.items()} == Counter((a, b) for a, b, _ in triples.elements())
    table = np.array([[triples[a, "VIEW", c] for c in ("PURCHASE", "DROP", "ADD_TO_CART")] for a in ("START", "ADD_TO_CART")])
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    view = found["START", "VIEW"]
    assert math.isclose(view.statistic, 2 * (table * np.log(table / expected)).sum(), rel_tol=1e-9)
    assert (view.degrees_of_freedom, view.memory_matters) == (2, remembers)
    gain = found["ADD_TO_CART", "VIEW"].purchase_prob - view.purchase_prob
    assert gain > 0.2 if remembers else abs(gain) < 0.1
