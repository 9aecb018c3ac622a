"""Sets of word shingles as 64-bit hashes, computed over a text's bytes at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: The same and ASCII punctuation, for texts whose punctuation may have changed.
PUNCTUATION = SPACE | np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: A fixed random value for each byte; A-Z have those of a-z.
BYTE = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64, endpoint=False)
BYTE[65:91] = BYTE[97:123]
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, unless one word is longer.
BLOCK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to n - 1."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def block_words(data: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where it begins."""
    up, down = powers(max(BLOCK, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * up[: len(data)], out=sums[1:])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~blank[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: str, blank: np.ndarray = SPACE) -> np.ndarray:
    """A hash of each word, in order; A-Z count as a-z, and bytes marked in ``blank`` separate words."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= BLOCK:
        return block_words(data, blank)[0]
    gaps = np.flatnonzero(blank[data])
    after = np.searchsorted(gaps, np.arange(BLOCK, len(data), BLOCK // 2))
    cuts = np.unique(np.concatenate([[0], gaps[after[after < len(gaps)]], [len(data)]]))
    return np.concatenate([block_words(data[a:b], blank)[0] for a, b in zip(cuts[:-1], cuts[1:])])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in order; none for fewer words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + len(total)]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, ascending; of fewer words, all of them as one."""
    return np.unique(shingles(words, min(size, len(words)))) if len(words) else words


def blocks(texts: Sequence[str]) -> Iterator[list[str]]:
    """Neighbouring texts that fit one block of bytes together; a longer text stands alone."""
    held, room = [], BLOCK
    for text in texts:
        most = 4 * len(text) + 1  # bytes, with the one between two texts
        if held and most > room:
            yield held
            held, room = [], BLOCK
        held.append(text)
        room -= most
    if held:
        yield held


def words_of_block(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """word_hashes of the texts of a block, laid end to end, and where each text's words end.

    Short texts cost much less when their bytes are hashed together.
    """
    if len(texts) == 1:
        words = word_hashes(texts[0])
        return words, np.array([len(words)])
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    words, at = block_words(np.frombuffer(b"\n".join(coded), np.uint8), SPACE)
    return words, np.searchsorted(at, np.cumsum([len(c) + 1 for c in coded]))


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """shingle_set of each text of a block, laid end to end, and the sets' sizes."""
    words, ends = words_of_block(texts)
    runs = shingles(words, size)
    sets = []
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        sets.append(np.sort(runs[a : b - size + 1]) if b - a >= size else shingle_set(words[a:b], size))
    members, n = np.concatenate(sets), np.array([len(s) for s in sets])
    text = np.repeat(np.arange(len(n)), n)
    new = np.ones(len(members), bool)
    new[1:] = (members[1:] != members[:-1]) | (text[1:] != text[:-1])
    return members[new], np.bincount(text[new], minlength=len(n))
