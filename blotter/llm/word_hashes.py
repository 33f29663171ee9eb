"""Hash the words of a batch of texts, and runs of consecutive words.

Words are runs of anything but ASCII white space.  A word's 64-bit hash is
the sum of a pseudo-random number for each of its bytes at its place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.chunks import SPACE, text_bytes

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finisher."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    hashes: np.ndarray
    at: np.ndarray  # n + 1 word offsets of the texts


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts (null: none); ``lower`` takes A-Z as a-z."""
    data, at = text_bytes(texts)
    inside = ~SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    first = at[:-1][at[:-1] < at[1:]]
    follows = inside[:-1].copy()
    follows[first[first > 0] - 1] = False  # the next text begins a word of its own
    begins[1:] &= ~follows
    stops[:-1] &= ~(inside[1:] & follows)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(before, lengths)
    codes = (_LOWER[data] if lower else data)[inside].astype(np.uint64)
    codes += place.astype(np.uint64) << np.uint64(8)
    hashes = np.add.reduceat(mix((codes + np.uint64(1)) * GOLDEN), before) if len(before) else np.zeros(0, np.uint64)
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, at))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words, across text boundaries."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * GOLDEN + hashes[k:n + k]
    return mix(total)
