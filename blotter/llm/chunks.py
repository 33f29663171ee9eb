"""Cut a batch of texts into pieces that tokenize independently.

A tokenizer's split pattern never puts a non-space character and the white
space after it, or a letter and the punctuation after it, into one
pre-token.  So a text may be cut at every such place and its pieces
tokenized alone, with the same ids.  Pieces repeat often, so
a batch is reduced to its distinct pieces and each is tokenized once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Without the characters of special strings such as <|endoftext|>.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b"!#$%&*,.:;?")] = True


def _possible_spaces() -> np.ndarray:
    """By the last two bytes of a character: may it be white space to any
    tokenizer?  Covers the ASCII separators and every Unicode space."""
    table = np.zeros((256, 256), bool)
    table[:, [*range(9, 14), *range(28, 33)]] = True
    for code in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]:
        *_, before, last = chr(code).encode()
        table[before, last] = True
    return table.ravel()


POSSIBLE_SPACE = _possible_spaces()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array (null: empty) and its ``n + 1`` offsets."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and the ``n + 1`` piece offsets of the texts."""
    data, at = text_bytes(texts)
    cut = SPACE[data]
    pair = data.astype(np.uint16)
    pair[1:] |= pair[:-1] << 8
    cut[1:] &= ~POSSIBLE_SPACE[pair[:-1]]
    cut[1:] |= PUNCTUATION[data[1:]] & LETTER[data[:-1]]
    cut[at[:-1][at[:-1] < at[1:]]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, at)


class PieceTable:
    """Remembers what ``measure`` gave for pieces, across batches.

    ``measure`` takes a list of distinct pieces and returns an Arrow array of
    ``value_type`` with one value each.  Pieces and values are held as Arrow
    arrays, at a tenth of the memory of Python objects.  Beyond ``most``
    pieces it keeps those of the current batch alone, which bounds its memory
    and changes no result.
    """

    def __init__(self, measure: Callable[[list[str]], pa.Array], value_type: pa.DataType, most: int = 1_000_000):
        self.measure, self.most = measure, most
        self.pieces, self.values = pa.array([], pa.string()), pa.array([], value_type)

    def lookup(self, pieces: pa.Array) -> pa.Array:
        # The hash table is built over the batch's pieces, as they are fewer.
        place = pc.index_in(self.pieces, value_set=pieces).fill_null(-1).to_numpy()
        known = np.flatnonzero(place >= 0)
        at = np.full(len(pieces), -1)
        at[place[known]] = known
        new = at < 0
        missing = pieces.filter(pa.array(new))
        at[new] = len(self.pieces) + np.arange(len(missing))
        measured = [self.measure(missing[start:start + 1000].to_pylist()) for start in range(0, len(missing), 1000)]
        values = pa.concat_arrays([self.values, *measured])
        found = values.take(pa.array(at))
        if len(values) > self.most:
            self.pieces, self.values = pieces, found
        else:
            self.pieces, self.values = pa.concat_arrays([self.pieces, missing]), values
        return found


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` of all i, end to end."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 8_000_000):
    """Cut a batch into runs of rows with about ``most_bytes`` of text, so
    the arrays derived from a run stay small; a longer text is a run alone."""
    _, at = text_bytes(batch[column])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
