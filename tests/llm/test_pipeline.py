import random

from corpus_pipeline import STAGES, run


def test_each_stage_does_its_work(spark, tmp_path):
    """Documents, personal data and benchmark items are made up for the test."""
    rng = random.Random(8)
    words = lambda n, kind="w": " ".join(f"{kind}{''.join(rng.choice('abcdefgh') for _ in range(6))}" for _ in range(n))
    item, twin = words(40), words(100)
    texts = [words(60) for _ in range(40)]
    texts += [None, "12 34 ## 56", twin, twin + " end", words(30) + " " + item, words(20) + " mail me@mail.example now"]
    rows = [(i, t, "en" if i % 2 else None, "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        gone.append(before - {r.doc_id for r in docs.collect()})
    assert gone == [{40, 41}, {43}, {44}, set()]
    assert "mail [EMAIL] now" in docs.where("doc_id = 45").first().text
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == {r.doc_id for r in docs.collect()}
