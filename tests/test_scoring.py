"""Purchase scores of running sessions, on made-up logs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from funnelchain.operators import scoring

SCHEMA = "visitorid string, session_id long, seq long, ts timestamp, event_norm string, prev_state_in_session string"
CUT = "2026-05-01T00:00:00Z"


def sessions_of(rng, visitors):
    """Sessions made up for the test; a purchase is likely only after a cart that has been followed by views."""
    rows = []
    for v in range(visitors):
        seq = 0
        for session in (1, 2):
            start = datetime(2026, 4 if session == 1 else 5, 3) + timedelta(minutes=v)
            states = [rng.choice(["VIEW", "VIEW", "VIEW", "ADD_TO_CART"]) for _ in range(rng.randrange(1, 12))]
            if rng.random() < (0.9 if "ADD_TO_CART" in states[:-1] else 0.05):
                states += ["PURCHASE", "VIEW"]
            for k, state in enumerate(states):
                seq += 1
                rows.append((str(v), session, seq, start + timedelta(seconds=k), state, states[k - 1] if k else None))
    return rows


def scores(spark, rows):
    moments = scoring.moments(spark.createDataFrame(rows, SCHEMA), CUT).cache()
    model = scoring.purchase_model(scoring.evidence(moments.where("training"))).cache()
    found = scoring.purchase_scores(moments.where("not training"), model).collect()
    return {(r.visitorid, r.seq): r.purchase_score for r in found}, model


def test_scores_beat_the_plain_table_and_ignore_what_comes_later(spark):
    rows = sessions_of(random.Random(4), 600)
    bought = {r[:2]: r[2] for r in reversed(rows) if r[4] == "PURCHASE"}
    before = [r for r in rows if r[2] < bought.get(r[:2], 10**9)]
    plain = defaultdict(list)
    for r in before:
        if r[1] == 1:
            plain[r[4:]].append(r[:2] in bought)
    found, model = scores(spark, rows)
    later = [r for r in before if r[1] == 2]
    assert found.keys() == {(r[0], r[2]) for r in later}
    assert model.count() == 768 and all(0 <= s <= 1 for s in found.values())
    error = lambda score: sum((score(r) - (r[:2] in bought)) ** 2 for r in later)
    assert error(lambda r: found[r[0], r[2]]) < 0.9 * error(lambda r: sum(plain[r[4:]]) / len(plain[r[4:]]))

    # without each later session's events after its second one, the scores of the first two stay
    first = {(r[0], r[1]): r[2] for r in reversed(rows)}
    cut = [r for r in rows if r[1] == 1 or r[2] < first[r[:2]] + 2]
    again = scores(spark, cut)[0]
    assert again and all(abs(found[k] - s) < 1e-12 for k, s in again.items() if k in found)


def test_without_earlier_sessions_there_is_no_score(spark):
    rows = [r for r in sessions_of(random.Random(6), 5) if r[1] == 2]
    found = scores(spark, rows)[0]
    assert found and set(found.values()) == {None}
    assert scores(spark, [])[0] == {}
