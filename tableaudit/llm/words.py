"""Word and n-gram hashes of many texts at once, as NumPy arrays.

A word is a maximal run of bytes other than ASCII white space. A-Z count as
a-z. Equal words get equal 64-bit hashes wherever they stand, so hashes made
by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in blocks of about this many bytes, which bounds the temporary arrays.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of an odd base modulo 2**64, grown when a longer buffer needs them."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(n, self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def prefix_sums(buffer: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Array ``s`` of one more entry than ``buffer``, for use with :func:`span_hashes`."""
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(codes[buffer] * _UP.upto(len(buffer)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; they depend on the spans' bytes alone."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(sums))[starts])


def _hash_buffer(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.concatenate(([False], ~_SPACE[buffer], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, span_hashes(prefix_sums(buffer, _FOLDED), starts, ends)


def blocks(texts: Sequence[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together hold about ``size`` bytes, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order."""
    for first, last in blocks(texts):
        joined = b"\n".join(texts[first:last])
        starts, hashes = _hash_buffer(np.frombuffer(joined, np.uint8))
        at = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        cuts = np.searchsorted(starts, at)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it has fewer words, none if it has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9FB21C651E98DF25) + words[k : k + len(out)]
    return mix(out + np.uint64(size))
