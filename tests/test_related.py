"""Related items against brute force on made-up sessions."""

import random
from collections import defaultdict
from fractions import Fraction
from math import isclose, sqrt

import pytest

from funnelchain.operators import related


def expected(rows, top):
    sessions = defaultdict(set)
    for visitor, session, item in rows:
        if item is not None:
            sessions[item].add((visitor, session))
    found = {}
    for item, own in sessions.items():
        shared = {j: len(own & other) for j, other in sessions.items() if j != item and own & other}
        best = sorted(shared, key=lambda j: (-Fraction(shared[j] ** 2, len(sessions[j])), j))[:top]
        for k, j in enumerate(best, 1):
            found[item, k] = (j, shared[j], shared[j] / sqrt(len(own) * len(sessions[j])))
    return found


@pytest.mark.parametrize("wide", [4, 1000])
def test_related_items_equal_brute_force(spark, tmp_path, wide):
    """Sessions made up for the test: most hold few items, some of one visitor hold many."""
    rng = random.Random(8)
    items = [str(k) for k in range(60)]
    rows = [(str(v), s, items[int(60 * rng.random() ** 2)]) for v in range(60) for s in (1, 2) for _ in range(rng.randrange(1, 5))]
    rows += [("robot", s, i) for s in range(4) for i in rng.sample(items, rng.randrange(10, 45))]
    rows += [*rows[:30], ("1", 1, None), ("alone", 1, "alone")]
    made = []

    def stage(df):
        made.append(f"{tmp_path}/{len(made)}")
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    events = spark.createDataFrame(rows, "visitorid string, session_id long, itemid string")
    found = {(r.itemid, r.position): tuple(r)[2:] for r in related.related_items(events, stage, 3, wide).collect()}
    wanted = expected(rows, 3)
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in wanted.items()}
    assert all(isclose(found[k][2], wanted[k][2]) for k in wanted)


def test_quotients_are_compared_exactly(spark):
    """2**29 / (2**29 + 1) and (2**29 - 1) / 2**29 differ by less than a double can tell."""
    pairs = [(2**29 - 1, 2**29), (2**29, 2**29 + 1), (7, 2), (3, 1)]
    digits = spark.createDataFrame(pairs, "a long, b long").select("a", "b", *related.quotient_digits("a", "b")).collect()
    assert [tuple(r)[:2] for r in sorted(digits, key=lambda r: tuple(r)[2:])] == sorted(pairs, key=lambda p: Fraction(*p))
