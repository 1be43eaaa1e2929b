"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Texts are read as UTF-8 bytes.  A-Z count as a-z, and words are the runs between
the bytes 0x20 and 0x09-0x0D.  A word's hash is a difference of prefix sums, so
the cost per byte is a few array operations whatever the word lengths are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix(lower.astype(np.uint64) + np.uint64(1))
    values[space] = 0
    return values, space


_VALUES, _SPACE = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``."""
    global _UP, _DOWN
    if len(data) >= len(_UP):  # a single word longer than a block
        _UP, _DOWN = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _DOWN[starts])


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, block by block, cut between words."""
    found, start = [], 0
    while start < len(data):
        stop = min(start + _BLOCK, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(_SPACE[data[start:stop]])
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
            else:
                after = np.flatnonzero(_SPACE[data[stop:]])
                stop = stop + int(after[0]) if len(after) else len(data)
        found.append(_words(data[start:stop])[1])
        start = stop
    return np.concatenate(found)


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total * _BASE + words[i : len(words) - n + 1 + i])
    return total


def shingle_sets(texts: pa.Array, n: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``n`` words.

    A text of fewer words is one shingle; a text without words, or null, has none.
    """
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(filled, empty, space).cast(pa.large_binary())
    offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8) if len(spaced) else np.empty(0, np.uint8)
    first = 0
    while first < len(spaced):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, side="right")) - 1)
        body = data[offsets[first] : offsets[last]]
        if last == first + 1:
            words = _long_text_words(body)
            bounds = np.array([0, len(words)])
        else:
            starts, words = _words(body)
            bounds = np.searchsorted(starts, offsets[first : last + 1] - offsets[first])
        whole = _shingles(words, n) if len(words) >= n else words[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= n:
                yield np.unique(whole[a : b - n + 1])
            elif b > a:
                yield _shingles(words[a:b], b - a)
            else:
                yield words[:0]
        first = last


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for sorted distinct arrays."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    both = int(np.count_nonzero(large[at] == small))
    return 100 * both >= percent * (len(a) + len(b) - both)
