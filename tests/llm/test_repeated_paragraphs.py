import random

from funnelchain.llm.repeated_paragraphs import repeated_paragraphs, tuned_bands


def test_bands_find_what_is_similar_enough():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = tuned_bands(threshold)
        assert bands * rows <= 64 and 1 - (1 - threshold**rows) ** bands >= 0.999


def test_repeats_are_found_across_documents(spark):
    """Documents made up for the test share two paragraphs, one of them with an edited word."""
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared, other = words(80), words(60)
    edited = [*shared[:40], "edited", *shared[41:]]
    line = " ".join
    texts = [line(words(70)) + "\n" + line(words(50)) for _ in range(30)]
    texts += [f"{line(words(9))}\n{line(shared)}\n{line(words(50))}", f"{line(edited)}\n{line(words(9))}"]
    texts += [line(other), line(words(45)) + "\n\n" + line(other).upper(), None, "", "short line\nshort line"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    found = repeated_paragraphs(docs)
    rows = {(r.doc_id, r.paragraph): (r.first_doc_id, r.first_paragraph, r.removed) for r in found.collect()}
    assert rows == {(30, 0): (30, 0, False), (31, 0): (30, 0, True), (32, 0): (32, 0, False), (33, 1): (32, 0, True)}
    assert repeated_paragraphs(docs.limit(0)).collect() == []


def test_ids_of_any_size_come_back_whole(spark):
    """Lines made up for the test; the least id is the first of the group."""
    line = " ".join(f"w{k}" for k in range(50))
    ids = [-5, 2**43, 2**60 + 1, 2**60 + 2, None]
    found = repeated_paragraphs(spark.createDataFrame([(i, f"title\n{line}") for i in ids], "doc_id long, text string"))
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in found.collect()} == {(i, -5, i != -5) for i in ids[:-1]}
