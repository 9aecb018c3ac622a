"""Exact token ids and counts of long texts, one short piece of text at a time.

A byte-level BPE tokenizer splits a text into pre-tokens before it merges
anything, and a pre-token never runs across a space that is followed by a
visible character. So a text may be cut before every such space, and each piece
gives the same ids alone as in place. Words recur, so a worker keeps the result
of pieces it has seen.

Strings of the vocabulary that encode alone as one token are proven once, by
the library itself, and start every worker's memory: such a pre-token needs no
merging at all.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

#: A space that is not followed by a visible character: such texts are cut with CUT.
ODD_SPACE = re.compile(" (?:[\\s᠎]|$)")
CUT = re.compile("(?= [^\\s᠎])")
#: A word of Latin letters is one pre-token; a stop or comma after it is another.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(f"(\n?)([{LATIN}]+)([.,]?)")
#: Words that a worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


def whole_tokens(path: str) -> dict[str, int]:
    """Strings that follow a space in a text and are, with it, one token: string without the space -> id.

    Every vocabulary entry that starts with a space is decoded and encoded
    again alone; only those that come back as their own single id are kept.
    """
    tok = Tokenizer.from_file(path)
    size = tok.get_vocab_size(with_added_tokens=False)
    strings = tok.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    spaced = [(i, s) for i, s in enumerate(strings) if len(s) > 1 and s[0] == " " and not ODD_SPACE.match(s)]
    encoded = tok.encode_batch([s for _, s in spaced], add_special_tokens=False)
    return {s[1:]: i for (i, s), e in zip(spaced, encoded) if e.ids == [i]}


class Pieces(dict):
    """Remembered value of each piece that follows a space, and of each line after a line break ("\\n" first)."""

    def __init__(self, tok: Tokenizer, encode, value, join, proven: dict[str, int]):
        self.join = join
        self.encode, self.value, self.merge = encode, value, tok.model.tokenize
        as_bytes = tok.pre_tokenizer.pre_tokenize_str
        letters = [c for c in map(chr, range(ord("A"), 256)) if WORD.fullmatch(c)]
        #: letters and the space as the merge table writes their bytes
        self.written = {ord(c): as_bytes(c)[0][0] for c in [" ", *letters]}
        self.proven = {s: value([i]) for s, i in proven.items()}
        self.stops = {s: value(encode(s)) for s in ".,"}
        self.line_break = value(encode("\n"))
        super().__init__(self.proven)

    def __missing__(self, piece: str):
        if m := WORD.fullmatch(piece):
            v = self[m[1] + m[2]] + self.stops[m[3]] if m[3] else self.word(m[1], m[2])
        else:
            first, *lines = piece.split("\n")
            if first and lines and all(x.strip() == x != "" for x in (first, *lines)):
                # a line break between two visible characters is a pre-token of its own
                v = self.join([self[first], *(self["\n" + x] for x in lines)])
            elif piece[0] == "\n":
                v = self.line_break + self.value(self.encode(piece[1:]))
            else:
                v = self.value(self.encode(" " + piece))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.proven)
            self[piece] = v
        return v

    def word(self, before: str, letters: str):
        """The value of a word of Latin letters that follows a space or a line break."""
        if before == "\n":
            return self.line_break + self.value([t.id for t in self.merge(letters.translate(self.written))])
        return self.value([t.id for t in self.merge((" " + letters).translate(self.written))])


class TextEncoder:
    """Ids or counts of whole texts, equal to the library's for the same file.

    Strings of added tokens inside a text are handled as the library does by
    default; a text that holds one is encoded by the library as a whole.
    """

    def __init__(self, path: str, proven: dict[str, int], counts_only: bool):
        tok = Tokenizer.from_file(path)
        self.tok = tok
        self.added = [t.content for t in tok.get_added_tokens_decoder().values()]
        self.encode = lambda s: tok.encode(s, add_special_tokens=False).ids
        self.value = len if counts_only else lambda ids: pack(f"<{len(ids)}I", *ids)
        self.join = sum if counts_only else b"".join
        self.pieces = Pieces(tok, self.encode, self.value, self.join, proven)

    def __call__(self, text: str):
        if not text:
            return self.value([])
        if any(t in text for t in self.added):
            return self.value(self.encode(text))
        if ODD_SPACE.search(text):
            first, *rest = CUT.split(text)
            rest = [p[1:] for p in rest]
        else:
            first, *rest = text.split(" ")
        parts = [self.value(self.encode(first))] if first else []
        parts.extend(map(self.pieces.__getitem__, rest))
        return self.join(parts)


    def sentence_ends(self) -> np.ndarray:
        """For each id, whether a sentence or line ends with it."""
        size = self.tok.get_vocab_size()
        strings = self.tok.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
        return np.array([s.rstrip(" \"')")[-1:] in (".", "!", "?", "\n") for s in strings])


@lru_cache(maxsize=1)
def worker_encoder(path: str, proven_broadcast, counts_only: bool) -> TextEncoder:
    """One encoder for each worker process, kept between its tasks."""
    return TextEncoder(path, proven_broadcast.value, counts_only)
