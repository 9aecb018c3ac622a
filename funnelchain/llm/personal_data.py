"""Personal data in texts, and the words around it that would give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch

#: Forms of personal data. They find the leftmost matches that do not overlap. A match
#: may start only where the one before ended or where its first run of characters starts,
#: and possessive quantifiers keep long texts from being scanned again and again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A word that may be a name, between blanks, with or without a stop: three letters or more,
#: the first one a capital or of a script without capitals.
TERM = r"(?<=[\x20\x09-\x0D])[\p{Lu}\p{Lt}\p{Lo}]\p{L}{2,}+(?=[.,;:!?]?[\x20\x09-\x0D])"
KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start: bigint, rank: int, kind: string, end: bigint, value: string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, pattern: str, rank: int, kind: str, accepted) -> Column:
    """Array of SPAN for the accepted matches of ``pattern``, in code points.

    The texts between matches and the matches themselves, laid end to end, are
    the text, so their lengths give the positions. Many matches are placed in blocks
    of their square root's size, so that no long array is copied for each match.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("value")))
    size = lambda x: x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value")
        )
        out = F.when(accepted(x["value"]), F.concat(acc["out"], F.array(span))).otherwise(acc["out"])
        return F.struct(F.coalesce(end, acc["at"]).alias("at"), out.alias("out"))

    def placed(some: Column, at: Column) -> Column:
        return F.aggregate(some, F.struct(at.alias("at"), no_spans().alias("out")), add, lambda acc: acc["out"])

    first = F.lit(0).cast("long")
    length = lambda block: F.aggregate(block, first, lambda n, x: n + size(x))

    def in_blocks(parts: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        count = F.ceil(F.size(parts) / width).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(parts, i * width + 1, width))
        starts = F.aggregate(blocks, F.array(first), lambda s, block: F.concat(s, F.array(F.element_at(s, -1) + length(block))))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, count), placed))

    # as the variable of a lambda, the parts are computed once and not again for each block
    every = F.transform(F.array(parts), lambda p: F.when(F.size(p) <= 100, placed(p, first)).otherwise(in_blocks(p)))
    return F.get(every, F.lit(0))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_spans(text: Column) -> Column:
    """Every e-mail address, IP address, payment card and phone number of a text, by start."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    has_digit = text.rlike("[0-9]")
    none = no_spans()
    card = lambda m: F.when(F.length(digits(m)).between(12, 19), passes_luhn(digits(m))).otherwise(False)
    return F.array_sort(
        F.concat(
            F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, 0, "email", lambda m: m.isNotNull())).otherwise(none),
            F.when(has_digit, matches(text, IP, 1, "ip", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).otherwise(none),
            F.when(has_digit, matches(text, CARD, 2, "card", card)).otherwise(none),
            F.when(
                F.contains(text, F.lit("+")),
                matches(text, PHONE, 3, "phone", lambda m: F.length(digits(m)).between(9, 15)),
            ).otherwise(none),
        )
    )


def with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, found``: null texts as empty, and their known spans."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("found", known_spans(F.col("text")))


def near_words(text: Column, start: Column, reach: int) -> Column:
    """Terms within ``reach`` characters from ``start`` of ``text``, in small letters."""
    part = F.substring(text, start.cast("int") + 1, F.lit(reach))
    return F.transform(F.regexp_extract_all(part, F.lit(TERM), F.lit(0)), F.lower)


def owner(s: Column) -> Column:
    """What a value shares with others of one owner: mail domain, network, or the first digits of a number."""
    digits = F.substring(F.regexp_replace(s["value"], "[^0-9]", ""), 1, 6)
    part = F.when(s["kind"] == "email", F.substring_index(F.lower(s["value"]), "@", -1)).when(
        s["kind"] == "ip", F.substring_index(s["value"], ".", 2)
    )
    return F.concat(s["kind"], F.lit(" "), F.coalesce(part, digits))


def revealing_terms(docs: DataFrame, scratch: Scratch, reach: int, unknown: float) -> DataFrame:
    """``doc_id, terms``: words that give away the personal data of their text, as spans of kind ``term``.

    Only words that may be names count (see TERM). One gives a value away when it leaves at most ``unknown`` bits of it open: the
    logarithm of the texts with the word, and one more for those not seen, over the
    texts where it stands by the value. The same holds for what a value shares with
    others of its owner. All texts of the corpus count. Words within ``reach``
    characters of a value are candidates; one that gives it away is marked wherever it
    stands in the texts in which it stands by that value.
    """
    s = F.col("s")
    held = scratch.table(with_spans(docs).where(F.size("found") > 0))
    before = F.greatest(s["start"] - reach, F.lit(0).cast("long"))
    around = F.concat(near_words(F.col("text"), before, reach), near_words(F.col("text"), s["end"], reach))
    spans = held.select("doc_id", "text", F.explode("found").alias("s")).select(
        "doc_id", F.array(F.lower(s["value"]), owner(s)).alias("values"), F.array_distinct(around).alias("words")
    )
    near = spans.select("doc_id", F.explode("values").alias("value"), "words").select("doc_id", "value", F.explode("words").alias("word"))
    near = scratch.table(near.distinct())
    both = near.groupBy("value", "word").agg(F.count("*").alias("with_both"))
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
    by_word = words.groupBy("word").agg(F.count("*").alias("with_word"))
    left_open = F.log2((F.col("with_word") + 1) / F.col("with_both"))
    telling = both.join(by_word, "word").where(left_open <= unknown).select("value", "word")
    marked = scratch.table(near.join(telling, ["value", "word"], "left_semi").select("doc_id", "word").distinct())
    every = matches(F.col("text"), TERM, len(KINDS), "term", lambda m: m.isNotNull())
    placed = held.join(marked.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(every).alias("term"))
    # the word is part of the key, so a long text is spread over many tasks
    placed = placed.withColumn("word", F.lower("term.value")).join(marked, ["doc_id", "word"], "left_semi")
    return placed.groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, reach: int = 80, unknown: float = 1.0) -> DataFrame:
    """Personal data of every whole text, and the terms that give it away.

    Returns counts of each kind, ``n_term``, the SHA-256 of the known spans and all
    spans as ``kind:start:end`` in code points. See ``revealing_terms`` for the
    parameters. A null text counts as empty and has no spans. Rows that share a
    doc_id share their terms; rows without one have none. An empty table gives no
    rows; other columns are ignored.
    """
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        terms = revealing_terms(docs, scratch, reach, unknown)
        found = with_spans(docs).select("doc_id", "found").join(terms, "doc_id", "left")
        count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        out = found.select(
            "doc_id",
            *map(count, KINDS),
            F.coalesce(F.size("terms"), F.lit(0)).cast("long").alias("n_term"),
            F.sha2(written(F.col("found")), 256).alias("base_sha256"),
            written(F.array_sort(F.concat("found", F.coalesce("terms", no_spans())))).alias("spans"),
        )
        return scratch.table(out, keep=True)


def sanitise(docs: DataFrame, reach: int = 80, unknown: float = 1.0) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced by their kind, as ``[EMAIL]``.

    All rows and columns stay; a null text stays null. Of overlapping spans, the
    first one names what replaces them.
    """
    with Scratch(docs.sparkSession, "sanitised") as scratch:
        terms = revealing_terms(docs, scratch, reach, unknown).toDF("doc_id", "_terms")
        spans = F.array_sort(F.concat(known_spans(F.col("text")), F.coalesce("_terms", no_spans())))

        def replace(acc: Column, s: Column) -> Column:
            kept = F.substring("text", (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
            out = F.concat(acc["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.struct(
                F.greatest(s["end"], acc["at"]).alias("at"), F.when(s["start"] < acc["at"], acc["out"]).otherwise(out).alias("out")
            )

        rest = lambda acc: F.concat(acc["out"], F.substring("text", (acc["at"] + 1).cast("int"), F.length("text")))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
        marked = docs.join(terms, "doc_id", "left").withColumn("_spans", spans)
        text = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, replace, rest)).otherwise(F.col("text"))
        return scratch.table(marked.withColumn("text", text).select(*docs.columns), keep=True)
