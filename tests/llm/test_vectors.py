from hashlib import sha256

import numpy as np

from funnelchain.llm import vector_search
from funnelchain.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, vector int"


def made_up_rows(n=600, width=32):
    """Vectors made up for the test: few different values, so many ties, and rows that must be left out."""
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(n, width)) * rng.choice([0.02, 0.3], (n, 1)), 2)
    x[n // 2 :][:40] = x[0]
    rows = [(int(i), v.tolist(), int(rng.integers(4)) or None, "x", 1) for i, v in zip(rng.permutation(n) * 5, x)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * (width - 1) + [-float("inf")]]
    return rows + [(3 * i, v, 1, "x", 1) for i, v in enumerate(odd)] + [(7, x[1][:5].tolist(), 9, "x", 1), (11, [], 9, "x", 1)]


def whole(rows, width):
    kept = [r for r in rows if r[1] is not None and np.isfinite(np.array(r[1], float)).all()]
    x = np.zeros((len(kept), width), np.int64)
    for out, r in zip(x, kept):
        out[: len(r[1])] = np.floor(np.array(r[1]) * 256)
    return kept, x


def brute_force_codes(rows, width, parts=16, entries=64):
    kept, x = whole(rows, width)
    x = x.reshape(len(x), parts, -1)
    books = x[np.argsort([r[0] for r in kept], kind="stable")[:entries]].copy()
    for step in range(3):
        distance = ((x[:, None] - books[None]) ** 2).sum(3)
        code = distance.argmin(1)
        if step < 2:
            for p in range(parts):
                for e in set(code[:, p]):
                    books[e, p] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    error = distance.min(1).sum(1)
    of_label = {}
    for r, e in zip(kept, error):
        of_label[r[2]] = of_label.get(r[2], 0) + e
    digest = sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    return sorted((r[0], bytes(c.tolist()).hex(), e, of_label[r[2]], digest) for r, c, e in zip(kept, code, error))


def test_codes_equal_brute_force(spark):
    rows = made_up_rows()
    found = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == brute_force_codes(rows, 32)


def test_codes_of_rare_labels_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr("funnelchain.llm.vector_codes.HOT_SHARE", 0.3)
    rows = made_up_rows(40, 16)
    found = vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == brute_force_codes(rows, 16)
    assert vector_codes(spark.createDataFrame([], SCHEMA)).collect() == []


def brute_force_search(rows, width, k=5):
    kept, x = whole(rows, width)
    out = []
    for r, v in zip(kept, x):
        if r[0] % 50 == 0:
            best = sorted((-int(v @ w), s[0]) for s, w in zip(kept, x) if s[0] != r[0])[:k]
            out += [(r[0], i + 1, vec_id, -score) for i, (score, vec_id) in enumerate(best)]
    return sorted(out)


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    monkeypatch.setattr(vector_search, "CANDIDATES", 250)
    rows = made_up_rows()
    embeddings = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.top_products(embeddings, embeddings.where("vec_id % 50 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force_search(rows, 32)


def test_few_candidates_and_rows_without_id(spark):
    rows = [(50, [1.0], 1, "", 1), (None, [9.0], 1, "", 1), (2, [2.0], 1, "", 1), (2, [2.0], 1, "", 1)]
    embeddings = spark.createDataFrame(rows, SCHEMA)
    search = lambda df: [tuple(r) for r in vector_search.top_products(df, df.where("vec_id = 50")).orderBy("rank").collect()]
    assert search(embeddings) == [(50, 1, 2, 131072), (50, 2, 2, 131072)]
    assert search(embeddings.where("vec_id = 50")) == search(embeddings.where("vec_id = 0")) == []


def test_blocks_below_the_kth_score_are_left_out():
    """With narrow blocks, most are never scored, and the result stays that of a full search."""

    class Counted(np.ndarray):
        reads = 0

        @property
        def T(self):
            Counted.reads += 1
            return super().T

    rng = np.random.default_rng(1)
    x = np.concatenate([np.floor(rng.normal(size=(1, 8)) * 300 + rng.normal(size=(50, 8))) for _ in range(40)])
    held = [(np.arange(i, i + 50), x[i : i + 50].view(Counted)) for i in range(0, len(x), 50)]
    query, found, score = vector_search.search(np.array([-1]), x[:1] + 1, held, 5)
    products = x @ (x[0] + 1)
    assert found.tolist() == np.lexsort((np.arange(len(x)), -products))[:5].tolist()
    assert Counted.reads < 20
