"""Words and word shingles of a text as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; a longer text is cut at the next space.
SEGMENT = 1 << 20

#: Odd multipliers, one for each place of a shingle; places beyond them reuse them with a shift.
_PLACES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)

_SPACES = b" \t\n\x0b\f\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_BASE = 0x2545F4914F6CDD1D
#: A random number for each byte, the same for a capital and its small letter.
_NUMBER = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_NUMBER[65:91] = _NUMBER[97:123]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(length, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return tuple(both)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(_PLACES[0])
    return values ^ (values >> np.uint64(29))


def _segment_hashes(raw: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words, from running sums over all bytes: no loop over words."""
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(2 * SEGMENT, 1 << len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_NUMBER[raw] * powers[: len(raw)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word, in text order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    parts, low = [], 0
    while len(raw) - low > 2 * SEGMENT:
        spaces = np.flatnonzero(_IS_SPACE[raw[low + SEGMENT : low + 2 * SEGMENT]])
        if not len(spaces):  # a word of more than a segment
            spaces = np.flatnonzero(_IS_SPACE[raw[low + SEGMENT :]])
        high = low + SEGMENT + int(spaces[0]) if len(spaces) else len(raw)
        parts.append(_segment_hashes(raw[low:high]))
        low = high
    parts.append(_segment_hashes(raw[low:]))
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one shingle, a text without words none."""
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for place in range(width):
        part = words[place : place + count]
        total += (part ^ (part >> np.uint64(29 + place // len(_PLACES)))) * np.uint64(_PLACES[place % len(_PLACES)])
    return _mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
