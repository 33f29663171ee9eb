"""Count tokens per document without building token ids for the corpus.

The texts of a batch become (document, piece, frequency) with pieces that
tokenize independently.  Each distinct piece is tokenized once and only its
length kept; lengths are joined to the documents' pieces by dictionary code
and summed.  All of it happens where the text is read: nothing is shuffled.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.chunks import PieceTable, slices, split_texts


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` JSON file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(tokenizer, pieces: list[str]) -> pa.ListArray:
    """The ids of each piece.

    The pieces are encoded as one text with a special token after each, which
    the tokenizer splits off before anything else; a call per piece costs more.
    If a piece holds that token itself, or there is none, each goes alone.
    """
    plain = [(at, token.content) for at, token in tokenizer.get_added_tokens_decoder().items()
             if token.special and not (token.lstrip or token.rstrip or token.single_word)]
    if plain:
        end_id, end = plain[-1]
        ids = np.array(tokenizer.encode(end.join([*pieces, ""]), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(ids == end_id)
        if len(ends) == len(pieces):
            offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, ids[ids != end_id])
    each = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    return pa.array(each, pa.list_(pa.uint32()))


@functools.lru_cache(maxsize=2)
def _lengths(spec: str) -> PieceTable:
    tokenizer = load_tokenizer(spec)
    return PieceTable(lambda pieces: encode_pieces(tokenizer, pieces).value_lengths().cast(pa.int64()), pa.int64())


def count_batch(texts: pa.Array, spec: str) -> np.ndarray:
    """Tokens of each text; null counts as empty."""
    pieces, at = split_texts(texts)
    coded = pieces.dictionary_encode()
    lengths = _lengths(spec).lookup(coded.dictionary).to_numpy()
    codes = coded.indices.to_numpy()
    total = np.concatenate([[0], np.cumsum(lengths[codes])]) if len(codes) else np.zeros(1, np.int64)
    return np.diff(total[at])


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to every row, as the tokenizer file gives them
    without begin, end or added special tokens.  Special strings inside a
    text count as the library's default has them.

    A null or empty text has 0 tokens.  Rows are neither dropped nor merged;
    an existing column ``n_tokens`` is replaced.
    """
    spec = read_tokenizer(tokenizer_path)
    kept = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                counts = pa.array(count_batch(part[text], spec))
                yield pa.RecordBatch.from_arrays([*part.columns, counts], [*part.schema.names, "n_tokens"])

    return kept.mapInArrow(count, kept.withColumn("n_tokens", F.lit(0).cast("long")).schema)
