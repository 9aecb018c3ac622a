import random

from funnelchain.llm.queries import repeated_document_paragraphs
from funnelchain.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string"


def expected(texts, n):
    """Every word that lies in a run of ``n`` words which occurs more than once."""
    places = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        for at in range(len(words) - n + 1):
            places.setdefault(tuple(words[at : at + n]), []).append((i, at))
    return {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(n)}


def test_passages_inside_long_lines_and_over_short_lines(spark, tmp_path):
    """Texts made up for the test."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = words(55)
    short_lines = "\n".join(" ".join(shared[k : k + 11]) for k in range(0, 55, 11))
    texts = [" ".join([*words(200), *shared, *words(300)]), " ".join(words(20)) + "\n" + short_lines, " ".join(words(400))]
    spark.createDataFrame(list(enumerate(texts)), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = repeated_document_paragraphs(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.first_doc_id, r.removed) for r in found} == {(0, 200, 55, 0, False), (1, 20, 55, 0, True)}


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [[f"v{rng.randrange(50)}" for _ in range(rng.randrange(3, 30))] for _ in range(40)]
    texts = [" ".join(w for _ in range(rng.randrange(12)) for w in rng.choice(pool)) for _ in range(150)] + [None, "", "a " * 30]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1])], SCHEMA)
    for n in (11, 20):
        rows = repeated_passages(docs, n).collect()
        assert {(r.doc_id, r.first_word + k) for r in rows for k in range(r.n_words)} == expected(texts, n)
        assert all(r.n_words >= n and (r.removed or r.doc_id == r.first_doc_id) for r in rows)
    assert repeated_passages(docs.limit(0)).collect() == []
