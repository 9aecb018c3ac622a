"""All credentials here are made up for the test."""

import random
import re
import string
from hashlib import sha256

from funnelchain.llm.secrets import find_secrets

ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
    r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def expected(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return found, sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


def test_known_forms_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["password", "TOKEN", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCD1234EFGH", "deadbeef", "0123456789", "ſecret", "é", "\n", "x.y-z", "toKen"]
    texts = [None, "", "f" * 50000, "password=" * 500] + ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in find_secrets(docs).collect():
        found, digest = expected(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[1] == k for x in found) for k in range(3))
        assert r.base_sha256 == digest
        assert {f"{k}:{a}:{b}" for a, _, k, b in found} <= set(r.spans.split(",")) | {""}


def test_random_strings_near_sensitive_words_are_novel(spark):
    rng = random.Random(5)
    secret = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    words = " some ordinary text about houses and trees" * 5
    texts = [
        f"{words} the private signature is {secret} {words}",  # random, in a sensitive place
        f"{words} the parcel number is {secret} {words}",  # random, elsewhere
        f"{words} my auth is client_secret_version1_client_secret {words}",  # made of common identifiers
        f"auth {secret} and again {words} the auth {secret} or {secret}",  # each place of a repeated secret counts
        *["client version secret auth"] * 3,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    at = texts[0].index(secret)
    again = ",".join(f"novel:{m.start()}:{m.end()}" for m in re.finditer(secret, texts[3]))
    assert again.count("novel") == 3
    found = [r.spans for r in find_secrets(docs).orderBy("doc_id").collect()]
    assert found == [f"novel:{at}:{at + 40}", "", "", again, "", "", ""]
    assert find_secrets(docs.limit(0)).collect() == []
