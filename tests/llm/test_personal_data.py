"""All personal data here is made up for the test."""

import random
import re
from hashlib import sha256

from funnelchain.llm.personal_data import find_personal_data, sanitise

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, m):
    digits = [int(c) for c in m if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in m.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(FORMS.items()):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if accepted(kind, m[0])]
    spans = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
    return (*(sum(k == x[2] for x in found) for k in FORMS), sha256(spans.encode()).hexdigest())


def test_known_spans_equal_brute_force(spark):
    rng = random.Random(2)
    parts = ["a@b.co", "@", ".", "x_y", "+", " ", "1", "255.1.2.3", "4111 1111 1111 1111", "-", "(0)", "é😀", "300", "0001", "\n", "_q@w.e.r"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+1 (555) 010-99-99 ", "9" * 5000, "a" * 5000 + "@x", "a@b.c " * 300]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: (*tuple(r)[1:5], r.base_sha256) for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_terms_that_give_a_value_away_are_found_and_replaced(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(["the", "and", "house", "tree", "runs"]) for _ in range(12))
    texts = [f"{filler()} Zorblatt the owner ann@mail.example is here." for _ in range(5)]
    texts += [filler() + " the owner of it." for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    at = texts[0].index("Zorblatt")
    assert f"term:{at}:{at + 8}" in rows[0].spans and rows[0].n_term == 1
    assert rows[10].spans == ""
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == texts[0].replace("Zorblatt", "[TERM]").replace("ann@mail.example", "[EMAIL]")
    assert {i: t for i, t in clean.items() if i > 4} == {i: t for i, t in enumerate(texts) if i > 4}


def test_values_seen_once_have_terms_wherever_they_stand(spark):
    rng = random.Random(9)
    filler = " ".join(rng.choice(["the", "and", "house", "tree", "runs"]) for _ in range(40))
    texts = [f"the tree Quibblex and Vantor runs cy@post.example the house {filler} with Vantor again {filler}"]
    texts += [f"the Umbrello house has {name}@umb.example and {filler}" for name in ("al", "bo", "di", "ed")]
    texts += [f"the house and {filler} has Vanto with again"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in sanitise(docs).orderBy("doc_id").collect()]
    assert clean[0] == texts[0].replace("Quibblex", "[TERM]").replace("Vantor", "[TERM]").replace("cy@post.example", "[EMAIL]")
    # each address is new, but their domain is always in this company
    assert clean[1] == texts[1].replace("Umbrello", "[TERM]").replace("al@umb.example", "[EMAIL]")
    assert clean[5:] == texts[5:]


def test_many_values_in_one_text(spark):
    text = " ".join(f"n{i}@a.example" for i in range(5000))
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.base_sha256) == (5000, expected(text)[-1])


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).collect() == [] == sanitise(docs).collect()
