import random
from collections import Counter
from re import findall
from string import ascii_uppercase

from funnelchain.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def brute_force(texts):
    lower = str.maketrans(ascii_uppercase, ascii_uppercase.lower())
    counts = Counter(w.translate(lower) for t in texts for w in findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts():
    """Texts made up for the test: words of few letters in all states of damage, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", "12 \n\t", "中文abcde中abcde abcde", "x" * 50_000]
    for _ in range(60):
        words = []
        for _ in range(60):
            word = [rng.choice("abéC") for _ in range(rng.choice([4, 5, 5, 6, 7, 9]))]
            for _ in range(rng.randrange(3)):
                word[rng.randrange(len(word))] = rng.choice(["", "a", "×", "bb"])
            words += ["".join(word)] * rng.choice([1, 1, 1, 2, 9])
        texts.append(rng.choice([" ", "-", "中"]).join(words))
    return texts


def test_variants_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, word int, n int")
    rows = spelling_variants(docs).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) > 300
    assert got == brute_force(texts)


def test_forms_of_forms_lead_to_the_root(spark):
    docs = spark.createDataFrame([("color " * 40 + "colour " * 12 + "colours " * 6 + "kolours " * 3 + "other " * 3,)], "text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert got == {
        "color": (None, "color"),
        "colour": ("color", "color"),
        "colours": ("colour", "color"),
        "kolours": ("colours", "color"),
        "other": (None, "other"),
    }


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
