"""Hashes of words, equal in every process and quick to make for a whole text at once."""

from __future__ import annotations

import numpy as np

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once, so that memory doesn't grow with a text.
BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_OF_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


def _hash_block(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8)
    inside = ~_IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = codes[inside]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    return mix(np.add.reduceat(_OF_BYTE[letters] * powers[places], firsts))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order."""
    found, start = [], 0
    while len(text) - start > BLOCK:
        # Blocks end at white space; a word longer than a block is hashed whole.
        space = max(text.rfind(mark, start, start + BLOCK) for mark in (b" ", b"\n", b"\t"))
        if space < start:
            spaces = [at for mark in (b" ", b"\n", b"\t") if (at := text.find(mark, start + BLOCK)) >= 0]
            space = min(spaces, default=len(text))
        found.append(_hash_block(text[start:space]))
        start = space + 1
    return np.concatenate([*found, _hash_block(text[start:])])


def combine(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words at these offsets from each position where the last one still fits."""
    size = max(0, len(words) - max(offsets))
    total = np.zeros(size, np.uint64)
    for offset in offsets:
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[offset : offset + size]
    return mix(total)
