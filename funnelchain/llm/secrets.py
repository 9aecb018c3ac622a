"""Secrets in texts: known forms, and strings that compression shows to be new in a sensitive place."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch
from funnelchain.llm.spelling import word_counts
from funnelchain.llm.workers import python_ready

#: Known forms: pattern, the group that is measured and its least length.
FORMS = {
    "assign": (
        re.compile(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"(?ai:pass|secret|token|key|auth|credential|private|bearer|login|signature|cookie|session)")
#: Sequences that are no secret.
SEQUENCES = "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ "
#: Words in the dictionary, the most frequent parts of the corpus's identifiers and texts.
DICTIONARY_WORDS = 4000
SPANS = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def known_spans(text: str) -> list[tuple[int, int, str, int]]:
    """``start, order of the form, form, end`` of every match of the known forms that is long enough, in order."""
    found = []
    for order, (form, (pattern, group, least)) in enumerate(FORMS.items()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, form, m.end()))
    return sorted(found)


def learn_dictionary(docs: DataFrame) -> bytes:
    """The most frequent runs of letters in all texts, as words and as parts of identifiers, the most frequent last.

    Random strings have no long runs of letters, so however often a secret is
    copied, it doesn't become known.
    """
    with Scratch(docs.sparkSession, "dictionary") as scratch:
        # written first, so that tasks and not the driver merge the words of all partitions
        frequent = scratch.table(word_counts(docs, min_length=4).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS))
        words = [r.word for r in frequent.orderBy("n", F.desc("word")).collect()]
    return (SEQUENCES + " ".join(f"{w.capitalize()} {w}_" for w in words)).encode()


def marginal_bytes(candidate: str, known: bytes) -> int:
    """Compressed bytes that ``candidate`` adds to what is ``known``."""
    primed = zstandard.ZstdCompressor(
        level=3,
        dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False,
    )
    return len(primed.compress(candidate.encode())) - len(primed.compress(b""))


def surroundings(text: str, start: int, end: int, context: int) -> str:
    """``context`` characters on either side of a candidate, without other copies of it."""
    candidate, size = text[start:end], end - start
    # a copy cut by the far end of the context would stay, so look one copy further
    first = max(0, start - context - size)
    before = text[first:start].replace(candidate, " " * size)
    after = text[end : end + context + size].replace(candidate, " " * size)
    return before[max(0, start - context - first) :] + " " + after[:context]


def novel_spans(
    text: str, known: list[tuple[int, int, str, int]], dictionary: bytes, context: int, novelty: float
) -> list[tuple[int, int, str, int]]:
    """Strings of letters and digits near a sensitive word, outside known spans, that do not compress."""
    found, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while k < len(known) and known[k][0] < end:
            reach = max(reach, known[k][3])
            k += 1
        if reach > start:
            continue
        if not SENSITIVE.search(text[max(0, start - 64) : start]) and not SENSITIVE.search(text[end : end + 32]):
            continue
        around = surroundings(text, start, end, context).encode("utf-8", "replace")
        if marginal_bytes(m[0], dictionary + around) >= novelty * (end - start):
            found.append((start, len(FORMS), "novel", end))
    return found


def written(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{form}:{start}:{end}" for start, _, form, end in spans)


def find_secrets(docs: DataFrame, context: int = 1000, novelty: float = 0.7) -> DataFrame:
    """Known and novel secrets of every whole text.

    A string is novel when, compressed with a dictionary of the corpus's frequent
    words and the ``context`` characters on either side, it still takes ``novelty``
    bytes for each of its characters. Copies of the string itself don't count as
    known, so a secret is reported at each sensitive place. Returns counts of each kind, the SHA-256
    of the known spans and all spans as ``kind:start:end`` in code points.

    A null text counts as empty and has no spans. Repeated rows give repeated
    results; an empty table gives no rows; other columns are ignored.
    """

    dictionary = learn_dictionary(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = known_spans(text or "")
                novel = novel_spans(text or "", known, dictionary, context, novelty)
                counts = [sum(form == x[2] for x in known) for form in FORMS]
                rows.append((*counts, len(novel), sha256(written(known).encode()).hexdigest(), written(sorted(known + novel))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])
            yield out.assign(doc_id=batch["doc_id"])[["doc_id", *out.columns]]

    return python_ready(docs).select("doc_id", "text").mapInPandas(scan, SPANS)
