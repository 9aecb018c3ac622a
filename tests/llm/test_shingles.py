import numpy as np

from funnelchain.llm.near_duplicates import confirmed_links
from funnelchain.llm.shingles import BLOCK, blocks, shingle_set, shingle_sets, word_hashes


def test_texts_hashed_together_have_the_sets_they_have_alone():
    texts = ["", "a", "a b c d e", "a b c d e " * 4, " \n", "É x\ty\x0bz A b", "long " * (BLOCK // 4), "a b c d e f"]
    found = list(blocks(texts))
    assert [len(b) for b in found] == [6, 1, 1]
    for block in found:
        members, n = shingle_sets(block, 5)
        for text, own in zip(block, np.split(members, np.cumsum(n)[:-1])):
            assert own.tolist() == shingle_set(word_hashes(text), 5).tolist()


def test_small_families_share_a_group_but_no_links(spark):
    """Equal texts of two families are linked within each family only."""
    text = " ".join(f"w{k}" for k in range(20))
    texts = spark.createDataFrame([(i, text) for i in range(40)], "id long, text string")
    families = spark.createDataFrame([(i, i % 20, 16) for i in range(40)], "id long, family long, n_shingles long")
    links = confirmed_links(texts, families, 5, 0.8)
    assert {(r.a, r.b) for r in links.collect()} == {(i, i + 20) for i in range(20)}
