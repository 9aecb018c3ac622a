"""Paragraphs that repeat across a corpus, exactly or nearly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.near_duplicates import near_duplicate_groups


def tuned_bands(threshold: float, recall: float = 0.999, length: int = 64) -> tuple[int, int]:
    """Bands and rows for signatures of at most ``length``: the fewest bands that find a pair
    as similar as ``threshold`` with probability ``recall``, of three rows where that fits.

    Every band costs a key for each text; with three rows, texts that have little in common rarely meet.
    """
    for rows in (3, 2, 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= length:
            break
    return bands, rows


def repeated_paragraphs(docs: DataFrame, threshold: float = 0.8, min_words: int = 40) -> DataFrame:
    """Paragraphs (lines) of at least ``min_words`` words that occur more than once.

    Paragraphs whose sets of 5-word shingles have a Jaccard similarity of at
    least ``threshold`` are linked and links are joined into groups. Returns one
    row for each paragraph of a group of two or more: ``doc_id``, ``paragraph``
    (its number among the document's long paragraphs, from 0), ``n_shingles``,
    the first paragraph of the group (``first_doc_id``, ``first_paragraph``) and
    ``removed``, which is true for all but that one.

    Null and empty texts have no paragraphs; documents without an id are left
    out. Rows that repeat a document's id and text count as one document. An
    empty table gives no rows; other columns are ignored.
    """
    # a line is cut no further than the answer needs
    words = lambda x: F.split(F.trim(x), "[ \\t\\x0B\\f\\r]+", min_words)
    lines = F.filter(F.split("text", "\n"), lambda x: F.size(words(x)) >= min_words)
    paragraphs = (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(lines).alias("paragraph", "text"))
        .withColumn("id", F.xxhash64("doc_id", "paragraph"))
    )
    groups = near_duplicate_groups(paragraphs.select("id", "text"), threshold, *tuned_bands(threshold)).distinct()
    repeated = groups.groupBy("component_id").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    members = groups.join(repeated.where("least < most").select("component_id"), "component_id")
    place = F.struct("doc_id", F.col("paragraph").cast("long").alias("paragraph"))
    # members grow with the corpus, so they are never broadcast
    members = paragraphs.select("id", place.alias("place")).distinct().join(members.hint("merge"), "id")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    return members.join(first, "component_id").select(
        "place.doc_id",
        "place.paragraph",
        "n_shingles",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.paragraph").alias("first_paragraph"),
        (F.col("place") != F.col("first")).alias("removed"),
    )
