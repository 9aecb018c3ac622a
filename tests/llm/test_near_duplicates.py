import random

from funnelchain.llm.near_duplicates import deduplicate_documents


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows, threshold=0.85):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows():
    """Texts made up for the test: families of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 400]))]
        texts += [edited(words, rng.randrange(6), rng) for _ in range(12)] + [" ".join(words).upper()] * 2
    texts += [None, "", " \n\t ", "one two", "One  two", "one two three", "a b c d e", "a b c d e", "é è", "É è"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in deduplicate_documents(docs).collect()}
    assert got == brute_force(rows)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("funnelchain.llm.near_duplicates.BLOCK_SHINGLES", 300)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in deduplicate_documents(docs).collect()}
    assert got == brute_force(rows)


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert deduplicate_documents(spark.createDataFrame([], schema)).collect() == []
    text = "one two three four five six"
    out = deduplicate_documents(spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone")], schema))
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in out.collect() if r.component_id) == [
        (-1, 4, False),
        (4, 4, True),
        (4, 4, True),
    ]
