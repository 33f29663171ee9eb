"""Simple-8b coding of unsigned integers, vectorised over blocks.

Values are cut into blocks of ``BLOCK``.  A block is a run of 64-bit words;
the top four bits of a word select how many values it holds and how wide
each is, chosen greedily.  A value of 60 bits or more leaves an escape word,
and stands whole behind the words of its block.  The word and escape counts
of the blocks let all blocks be decoded side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: How many values a word holds, by selector from 0, and their width in bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
ESCAPE = 15


SMALL_BITS = np.repeat(np.arange(17), [1, *(1 << np.arange(16))]).astype(np.uint8)


class Packed(NamedTuple):
    n: int
    words: np.ndarray  # uint64: each block's words, then its escaped values
    block_words: np.ndarray  # uint16
    block_escapes: np.ndarray  # uint16


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits each value needs, exactly also beyond 53 bits."""
    if values.max() < len(SMALL_BITS):
        return SMALL_BITS[values]
    high, low = (values >> np.uint64(32)).astype(np.float64), (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, 32 + np.frexp(high)[1], np.frexp(low)[1]).astype(np.uint8)


def encode(values: np.ndarray) -> Packed:
    n, blocks = len(values), -(-len(values) // BLOCK)
    if not n:
        return Packed(0, np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, np.uint16))
    row = BLOCK + int(COUNTS[-1])  # a last word may reach beyond its block, into zeros
    padded = np.zeros((blocks, row), np.uint64)
    padded[:, :BLOCK].flat[:n] = values
    flat = padded.ravel()
    widest, had = _bits(flat), 1
    choice = np.where(widest > 60, ESCAPE, 0).astype(np.uint8)
    for selector in range(1, len(COUNTS)):
        count = int(COUNTS[selector])
        shifted = np.full_like(widest, 255)
        shifted[:len(flat) - (count - had)] = widest[count - had:]
        widest, had = np.maximum(widest, shifted), count
        np.putmask(choice, widest <= WIDTHS[selector], selector)
    step = np.ones(16, np.int64)
    step[:len(COUNTS)] = COUNTS
    begins = np.zeros(len(flat), bool)
    at = np.arange(blocks) * row
    ends = at + BLOCK
    while len(at):
        begins[at] = True
        at = at + step[choice[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    begins = np.flatnonzero(begins)
    chosen = choice[begins]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in range(len(COUNTS)):
        own = np.flatnonzero(chosen == selector)
        for k in range(int(COUNTS[selector]) if len(own) else 0):
            words[own] |= flat[begins[own] + k] << np.uint64(k * int(WIDTHS[selector]))
    block = begins // row
    block_words = np.bincount(block, minlength=blocks)
    escaped = chosen == ESCAPE
    block_escapes = np.bincount(block[escaped], minlength=blocks)
    out = np.zeros(len(words) + int(escaped.sum()), np.uint64)
    plain = _plain_words(block_words, block_escapes)
    out[plain] = words
    out[~plain] = flat[begins[escaped]]
    return Packed(n, out, block_words.astype(np.uint16), block_escapes.astype(np.uint16))


def _plain_words(block_words: np.ndarray, block_escapes: np.ndarray) -> np.ndarray:
    """Which of the stored words are words, not escaped values."""
    runs = np.stack([block_words, block_escapes], 1).ravel().astype(np.int64)
    return np.repeat(np.tile([True, False], len(block_words)), runs)


def decode(packed: Packed) -> np.ndarray:
    n, stored, block_words, block_escapes = packed
    if not n:
        return np.zeros(0, np.uint64)
    plain = _plain_words(block_words, block_escapes)
    words = stored[plain]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    step = np.ones(16, np.int64)
    step[:len(COUNTS)] = COUNTS
    before = np.cumsum(step[chosen]) - step[chosen]
    blocks = len(block_words)
    first = np.concatenate([[0], np.cumsum(block_words.astype(np.int64))[:-1]])
    block = np.repeat(np.arange(blocks), block_words)
    row = BLOCK + int(COUNTS[-1])
    at = block * row + before - before[first][block]
    flat = np.zeros(blocks * row, np.uint64)
    for selector in range(len(COUNTS)):
        own = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(int(COUNTS[selector]) if len(own) else 0):
            flat[at[own] + k] = (words[own] >> np.uint64(k * int(WIDTHS[selector]))) & mask
    flat[at[chosen == ESCAPE]] = stored[~plain]
    return flat.reshape(blocks, row)[:, :BLOCK].ravel()[:n]
