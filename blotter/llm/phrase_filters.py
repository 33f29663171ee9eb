"""Exact counts of word n-grams in quotient filters.

An n-gram of word ids is packed into 64-bit lanes, two ids each.  The first
lane is permuted by an invertible function of all lanes, so n-grams spread
evenly and none is lost.  Its upper 16 bits are the quotient, the place in
the filter, and are never stored; the other bits are the remainder.  Filters
are sorted, so those of different tasks merge shard by shard, where a shard
is a range of quotients.  Counts take one byte, larger ones an escape.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

QUOTIENT_BITS = 16
_REST_BYTES = (64 - QUOTIENT_BITS) // 8
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_INVERSES = tuple(pow(m, -1, 1 << 64) for m in _MULTIPLIERS)


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finisher, which is invertible."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MULTIPLIERS[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MULTIPLIERS[1])
    return x ^ (x >> np.uint64(31))


def _unmix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(_INVERSES[1])
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(_INVERSES[0])
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _salt(lanes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(lanes), np.uint64)
    for lane in range(1, lanes.shape[1]):
        total = _mix(total + lanes[:, lane] + np.uint64(lane))
    return total


def pack(ids: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Permuted keys of the n-grams that start at ``at``: a row of lanes each."""
    lanes = np.zeros((len(at), (n + 1) // 2), np.uint64)
    for k in range(n):
        lanes[:, k // 2] |= ids[at + k].astype(np.uint64) << np.uint64(32 * (k % 2))
    lanes[:, 0] = _mix(lanes[:, 0] ^ _salt(lanes))
    return lanes


def unpack(keys: np.ndarray, n: int) -> np.ndarray:
    """The word ids of permuted keys: a row of n ids each."""
    lanes = keys.copy()
    lanes[:, 0] = _unmix(keys[:, 0]) ^ _salt(keys)
    return np.stack([(lanes[:, k // 2] >> np.uint64(32 * (k % 2))).astype(np.uint32) for k in range(n)], 1)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.lexsort(keys.T[::-1]) if keys.shape[1] > 1 else np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
    return keys[first], np.add.reduceat(counts, first)


class Filter(NamedTuple):
    """The n-grams of one shard: how many each quotient has, then remainders and counts in order."""

    per_quotient: bytes
    remainders: bytes
    lanes: bytes
    counts: bytes
    large_counts: bytes


def write_filters(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> dict[int, Filter]:
    """Filters by shard of sorted distinct keys."""
    quotients = (keys[:, 0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    wide = 1 << QUOTIENT_BITS - shard_bits
    edges = np.searchsorted(quotients, np.arange(0, (1 << QUOTIENT_BITS) + 1, wide))
    rest = keys[:, :1].copy().view(np.uint8)[:, :_REST_BYTES]
    return {shard: Filter(np.bincount(quotients[a:b] - shard * wide, minlength=wide).astype(np.uint32).tobytes(),
                          rest[a:b].tobytes(), keys[a:b, 1:].tobytes(), np.minimum(counts[a:b], 255).astype(np.uint8).tobytes(),
                          counts[a:b][counts[a:b] >= 255].astype(np.uint64).tobytes())
            for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a}


def read_filter(shard: int, found: Filter, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a filter."""
    per_quotient = np.frombuffer(found.per_quotient, np.uint32)
    counts = np.frombuffer(found.counts, np.uint8).astype(np.uint64)
    counts[counts == 255] = np.frombuffer(found.large_counts, np.uint64)
    keys = np.zeros((len(counts), (n + 1) // 2), np.uint64)
    low = np.zeros((len(counts), 8), np.uint8)
    low[:, :_REST_BYTES] = np.frombuffer(found.remainders, np.uint8).reshape(-1, _REST_BYTES)
    quotients = np.repeat(np.arange(len(per_quotient)) + shard * len(per_quotient), per_quotient)
    keys[:, 0] = low.view(np.uint64)[:, 0] | quotients.astype(np.uint64) << np.uint64(64 - QUOTIENT_BITS)
    keys[:, 1:] = np.frombuffer(found.lanes, np.uint64).reshape(len(counts), -1)
    return keys, counts


class Marks:
    """Which keys may be frequent: one bit for all keys with the same upper ``BITS`` bits."""

    BITS = 26

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of_shard(cls, keys: np.ndarray, shard: int, shard_bits: int) -> bytes:
        wide = 1 << cls.BITS - shard_bits
        held = np.zeros(wide, bool)
        held[(keys[:, 0] >> np.uint64(64 - cls.BITS)).astype(np.int64) - shard * wide] = True
        return np.packbits(held).tobytes()

    @classmethod
    def of_all(cls, shards: dict[int, bytes], shard_bits: int) -> Marks:
        none = bytes(1 << cls.BITS - shard_bits - 3)
        return cls(np.frombuffer(b"".join(shards.get(k, none) for k in range(1 << shard_bits)), np.uint8))

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = (keys[:, 0] >> np.uint64(64 - self.BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
