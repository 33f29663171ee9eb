"""Token operators against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import byte_bpe, simple8b, token_counts, token_files
from blotter.llm.chunks import PieceTable


def _library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000) | st.just(0), max_size=3000))
@settings(max_examples=60, deadline=None)
def test_simple8b_round_trip(values):
    packed = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(packed).tolist() == values


@given(st.text(st.sampled_from("ab'srlé \n\xa0.1漢"), max_size=400))
@settings(max_examples=150, deadline=None)
def test_tree_encoding_equals_the_library(text):
    coder = byte_bpe._coder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read())
    whole = coder.leaf.encode_ordinary(text)

    def tree(part):
        if len(part) <= 8:
            return coder.encode_leaf(part)
        middle = len(part) // 2
        return coder._join(part, middle, tree(part[:middle]), tree(part[middle:]))

    assert tree(text).tolist() == whole
    assert coder.encode_leaf(text, long_white=2).tolist() == whole
    assert coder.decode(np.array(whole, np.int32)) == text.encode()


def test_a_million_spaces(tokenizer_dir):
    coder = byte_bpe._coder(open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb").read())
    text = "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000
    ids = coder.encode(text)
    assert coder.decode(ids) == text.encode()
    short = "a" + " " * 1_000 + "b" + "\n" * 1_000
    assert set(ids.tolist()) == set(coder.leaf.encode_ordinary(short))


def test_encode_and_decode_documents(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    coder = byte_bpe._coder(open(path, "rb").read())
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs, path), path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.token_ids == coder.leaf.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_counts_equal_the_library(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = _library(path)
    for row in token_counts.count_tokens(odd_docs, path).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("pieces", [["the", " cat", "\n\n", " é1"], [" a<|endoftext|>", " b"], [" <|endoftext|", ">"], []])
def test_pieces_encode_as_alone(tokenizer_dir, name, pieces):
    tokenizer = _library(f"{tokenizer_dir}/{name}")
    alone = [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]
    assert token_counts.encode_pieces(tokenizer, pieces).to_pylist() == alone


def test_a_full_piece_table_gives_the_same_values():
    table = PieceTable(lambda pieces: pa.array([len(p) for p in pieces], pa.int64()), pa.int64(), most=4)
    for pieces in (["a", "bb", "ccc"], ["bb", "dddd", "eeeee"], [], ["a", "eeeee"]):
        assert table.lookup(pa.array(pieces, pa.string())).to_pylist() == [len(p) for p in pieces]
        assert len(table.pieces) <= 4


def test_token_files_hold_the_corpus_in_order(spark, odd_docs, tokenizer_dir, scratch):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = _library(path)
    token_files.write_tokens(odd_docs, f"{scratch}/tokens", path, end_id=1)
    found = {row.doc_id: row for row in token_files.read_tokens(spark, f"{scratch}/tokens").collect()}
    start = 0
    for row in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        got = found.pop(row.doc_id)
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert bytes(got.ids) == ids.tobytes()
        start += len(ids)
    assert not found


def test_repeated_and_missing_ids(spark, tokenizer_dir, scratch):
    docs = spark.createDataFrame([(3, "b"), (3, "b"), (None, "a"), (1, None)], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens", f"{tokenizer_dir}/word_bpe_49k.json", end_id=1)
    rows = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 1), (3, 3, 2), (3, 5, 2)]


@pytest.mark.parametrize("name", ["count", "encode", "files"])
def test_empty_table(spark, no_docs, tokenizer_dir, scratch, name):
    if name == "count":
        assert token_counts.count_tokens(no_docs, f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
    elif name == "encode":
        path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
        assert byte_bpe.decode_tokens(byte_bpe.encode_texts(no_docs, path), path).count() == 0
    else:
        token_files.write_tokens(no_docs, f"{scratch}/tokens", f"{tokenizer_dir}/word_bpe_49k.json", end_id=1)
        assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
