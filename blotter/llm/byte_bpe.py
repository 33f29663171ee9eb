"""Byte-level BPE as a reduction over a tree of text halves.

Encoding is a homomorphism from texts to token runs: the runs of two
neighbouring halves join into the run of the whole by encoding a window
around their boundary anew.  The window grows on either side until it ends
where a space follows a non-space character.  No pre-token crosses such a
place and none looks behind it, so the tokens outside the window are those
of the whole text.  Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of a leaf, and token ids of a decoded one.
LEAF = 2048
#: Characters on each side of a boundary that are tried first.
WINDOW = 48
#: How rank files of this kind split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Python's white space holds every character that any pattern takes for one.
SAFE_CUT = re.compile(r"(?<=\S)[ \n]")
#: The characters that ``\s`` stands for in patterns.
WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: White space in a row that is split off without the pattern, whose look-ahead fails on a million characters.
LONG_WHITE = 10_000


class ByteBpe:
    """Encoder and decoder for a rank file: base64 token and rank on each line."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.ranks = ranks
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(token) for token in self.tokens])

    @functools.cached_property
    def white(self):
        """Takes white space as one piece, however long."""
        import tiktoken

        return tiktoken.Encoding("white", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode_leaf(self, text: str, long_white: int = LONG_WHITE) -> np.ndarray:
        if len(text) < long_white:
            return np.array(self.leaf.encode_ordinary(text), np.int32)
        ids, done = [], 0
        for run in re.finditer(f"{WHITE}{{{long_white},}}", text):
            # The last character belongs to the word that follows, if any.
            stop = run.end() - (run.end() < len(text))
            ids += self.leaf.encode_ordinary(text[done:run.start()]) + self.white.encode_ordinary(text[run.start():stop])
            done = stop
        return np.array(ids + self.leaf.encode_ordinary(text[done:]), np.int32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF:
            return self.encode_leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, stop = self._window(text, middle)
        before = self._count(left[::-1], len(text[start:middle].encode()))
        after = self._count(right, len(text[middle:stop].encode()))
        return np.concatenate([left[:len(left) - before], self.encode_leaf(text[start:stop]), right[after:]])

    def _window(self, text: str, middle: int) -> tuple[int, int]:
        """The nearest safe cuts around the boundary, or the text's ends."""
        width = WINDOW
        while True:
            low = max(0, middle - width)
            found = [m.start() for m in SAFE_CUT.finditer(text, low, middle)]
            if found or not low:
                start = found[-1] if found else 0
                break
            width *= 2
        width = WINDOW
        while True:
            found = SAFE_CUT.search(text, middle, middle + width)
            if found or middle + width >= len(text):
                return start, found.start() if found else len(text)
            width *= 2

    def _count(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids make ``n_bytes``; a token has a byte at least."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _added(docs: DataFrame, column: str, kind: str) -> tuple[DataFrame, str]:
    """The rows without ``column``, and their schema with it at the end."""
    kept = docs.drop(column)
    return kept, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{column}` {kind}"])


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row, without special tokens.

    A null or empty text has no ids.  Rows are neither dropped nor merged;
    an existing column of that name is replaced.
    """
    ranks = _read(rank_path)
    kept, schema = _added(docs, "token_ids", "array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                runs = [coder.encode(text or "") for text in part["text"].to_pylist()]
                at = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(runs)))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null
    or empty ids give no bytes."""
    ranks = _read(rank_path)
    kept, schema = _added(rows, "decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part["token_ids"]
                values, at = ids.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
                texts = [coder.decode(values[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return kept.mapInArrow(decode, schema)
