import random

import numpy as np

from funnelchain.llm.decontamination import GAP, MATCH, MISMATCH, alignment_scores, benchmark_copies, plain_words


def smith_waterman(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            h[i + 1][j + 1] = max(0, h[i][j] + (MATCH if x == y else MISMATCH), h[i][j + 1] + GAP, h[i + 1][j] + GAP)
    return max(map(max, h)) / (MATCH * len(a))


def test_alignment_equals_textbook_recurrence():
    rng = random.Random(1)
    for _ in range(50):
        item = [rng.randrange(1, 5) for _ in range(rng.randrange(1, 12))]
        regions = [[rng.randrange(1, 5) for _ in range(15)] for _ in range(4)]
        got = alignment_scores(np.array(item), np.array(regions))
        assert np.allclose(got, [smith_waterman(item, r) for r in regions])


def test_finds_exact_and_edited_copies_only(spark, monkeypatch):
    """Items and documents are made up for the test."""
    rng = random.Random(2)
    words = lambda n: [f"é{rng.randrange(400)}" for _ in range(n)]
    items = [words(30) for _ in range(20)]
    rows, planted = [], set()
    for i in range(300):
        text = words(200)
        if i % 3 == 0:
            copy = list(items[i % 20])
            for _ in range(i % 5):
                copy[rng.randrange(len(copy))] = "changed"
            text[50:50] = copy
            planted.add((i, i % 20))
        rows.append((i, ", ".join(text).upper()))
    rows += [(300, None), (301, ""), (302, "of the"), (303, " ".join(items[3] * 400))]
    planted.add((303, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame(
        [*((i, " ".join(t)) for i, t in enumerate(items)), (90, None), (91, ""), (92, "of the")], "item_id long, text string"
    )
    assert {(r.doc_id, r.item_id) for r in benchmark_copies(docs, tests).collect()} == planted
    monkeypatch.setattr("funnelchain.llm.decontamination.BLOCK_CHARACTERS", 1500)
    assert {(r.doc_id, r.item_id) for r in benchmark_copies(docs, tests).collect()} == planted
    assert benchmark_copies(docs.limit(0), tests).collect() == [] == benchmark_copies(docs, tests.limit(0)).collect()


def test_finds_what_full_alignment_finds(spark):
    """Items made up for the test, copied with every fourth to seventh word changed, against the alignment of every item with every text."""
    rng = random.Random(9)
    words = lambda n: [f"w{int(3000 * rng.random() ** 2)}" for _ in range(n)]
    items = [words(rng.randrange(12, 40)) for _ in range(50)]
    texts = [words(60) for _ in range(50)]
    for k, item in enumerate(items * 4):
        step = 4 + k // 50
        texts.append(words(30) + [w if (j + 1) % step else "changed" for j, w in enumerate(item)] + words(20))
    hashed = lambda t: plain_words(" ".join(t))
    wanted = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if alignment_scores(hashed(item), hashed(t)[None])[0] >= 0.5}
    assert len(wanted) >= 200
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(x)], f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id) for r in benchmark_copies(*tables).collect()}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)
    every_fourth = {(d, i) for d, i in wanted if 50 <= d < 100}
    assert len(found & every_fourth) >= 0.9 * len(every_fourth)
