"""Demand by availability against brute force on made-up logs."""

import random
from collections import defaultdict

from funnelchain.operators import availability


def test_demand_equals_brute_force(spark):
    """Events and records made up for the test, with equal times, repeated rows and items without records."""
    rng = random.Random(5)
    events = [(rng.randrange(40), str(rng.randrange(9)), str(rng.randrange(6)), rng.choice(["VIEW", "VIEW", "ADD_TO_CART", "PURCHASE"])) for _ in range(400)]
    events += events[:20]
    records = [(str(rng.randrange(5)), rng.randrange(3, 40), rng.randrange(2)) for _ in range(60)]
    expected = defaultdict(lambda: [0, 0, 0, set()])
    for time, visitor, item, state in events:
        known = max(((t, a) for i, t, a in records if i == item and t <= time), default=(0, None))[1]
        row = expected[item, {1: "available", 0: "unavailable", None: "unknown"}[known]]
        row[["VIEW", "ADD_TO_CART", "PURCHASE"].index(state)] += 1
        row[3].add(visitor)
    found = availability.demand_by_availability(
        spark.createDataFrame(events, "timestamp long, visitorid string, itemid string, event_norm string"),
        spark.createDataFrame(records, "itemid string, timestamp long, available long"),
    ).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: (*v[:3], len(v[3])) for k, v in expected.items()}
    assert len(found) == len(expected)
