"""Words and word shingles of raw UTF-8 text, hashed with numpy.

A word is a run of bytes other than space and ``\\x09`` to ``\\x0D``; upper
case A-Z is folded, every other character stays as it is. Both are what
``bytes.lower()`` and ``bytes.split()`` do, so the helpers work on binary
columns (``text.cast("binary")``) and never decode a text.
"""

from __future__ import annotations

import functools

import numpy as np

#: The same words in a Java regular expression.
WORD_GAP = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null."""
    return text.lower().split() if text else []


def shingle_hashes(words: list[bytes], width: int = 5) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, in text order.

    A text with fewer words is one shingle; without words there is none.
    """
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    size = 1 << max(12, (len(joined) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[joined] * power[: len(joined)], out=sums[1:])
    ends = np.flatnonzero(joined == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))
    if len(ends) > width:
        starts, ends = starts[: len(ends) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(shingle_hashes(words_of(text), width))


def min_hash_factors(count: int, seed: int) -> np.ndarray:
    """Odd 32-bit factors, one for each MinHash permutation."""
    return np.random.default_rng(seed).integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
