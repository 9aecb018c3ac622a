import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelchain.llm.packing import pack_documents, window_cuts
from funnelchain.llm.token_counts import count_tokens

PARTS = [
    "the", " ", "  ", "\n", "\n\n", "\t", " été", "Straße, ", "don't ", "<|endoftext|>", "12.5 ", ". ", "日本語", "😀", " \r\n",
    " ", " ", "\x1c", "'s ", " Wörter.\nNeue", "=====", "᠎", "ABC ", "aĠb ", "x" * 90 + " ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: odd spaces, special strings and other scripts next to each other."""
    rng = random.Random(6)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(600)]
    return [None, "", " ", "a", " a", "a ", "word " * 20000, "y" * 20000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string, start int")


def ids_of(path, texts):
    tok = Tokenizer.from_file(path)
    return {i: tok.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_counts_equal_the_library(docs, texts, path):
    ids = ids_of(path, texts)
    for r in count_tokens(docs, path, limit=20).collect():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (
            len((texts[r.doc_id] or "").encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 20
        )
    assert count_tokens(docs.limit(0), path).collect() == []


def test_every_token_is_packed_once(docs, texts, path):
    ids = {i: np.array([*x, 1], "<u4") for i, x in ids_of(path, texts).items()}
    pieces = pack_documents(docs.repartition(3), path, size=256).collect()
    at, held, padding = dict.fromkeys(ids, 0), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert (p.start, p.doc_tokens) == (at[p.doc_id], len(ids[p.doc_id]))
        at[p.doc_id] += p.length
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert at == {i: len(x) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == held.get(p.sequence_id, 0)
        held[p.sequence_id] = p.offset + p.length
        padding[p.sequence_id] = p.padding
    for s, n in held.items():
        assert n <= 256 and padding[s] == (0 if n & (n - 1) == 0 else 256 - n)
    assert sum(padding.values()) < 0.08 * sum(held.values())
    assert pack_documents(docs.limit(0), path).collect() == []


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(100):
        at = [0]
        while len(at) < 12:
            at.append(at[-1] + rng.randrange(1, 11))
        cost = [rng.randrange(12) for _ in at]
        best = [0.0]
        for j in range(1, len(at)):
            best.append(min(best[i] + 10 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 10))
        total, before = window_cuts(at, cost, 10)
        assert total == best
        assert all(at[j] - at[before[j]] <= 10 for j in range(1, len(at)))
