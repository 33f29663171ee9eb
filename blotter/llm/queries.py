"""The operators applied to the ``documents`` table of a folder.

Each function takes ``(spark, tables_dir)`` and returns a row per document
or pair with digests in place of texts.  Tokenizer files are read from
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    collocations,
    decontamination,
    exact_dedup,
    jaccard_join,
    licenses,
    line_dedup,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    token_files,
)
from blotter.session import scratch_path


def _read(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text by a model learnt from the labels outside the held-out fold."""
    docs = _read(spark, tables_dir).select("doc_id", "text")
    model = quality.train(docs, _read(spark, tables_dir, "labels"))
    return quality.score_texts(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text and decode it again."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_read(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    decoded = byte_bpe.decode_tokens(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of 13 words or more that a document with a smaller id has."""
    kept = substring_dedup.remove_repeats(_read(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the component of near copies that each document belongs to."""
    return jaccard_join.link_similar(_read(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id already has."""
    docs = _read(spark, tables_dir).select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines_in_order(docs, scratch_path(spark, "line-runs"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 8 shards with the mixture of sources in each."""
    text = F.coalesce("text", F.lit(""))
    path = scratch_path(spark, "sizes")
    (_read(spark, tables_dir).select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                     F.crc32(text).alias("text_crc32")).write.parquet(path))
    rows = spark.read.schema("doc_id long, source string, size long, text_crc32 long").parquet(path)
    return sharding.interleave(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every text and flag those beyond 512."""
    docs = _read(spark, tables_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as packed token ids and read the files back."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(_read(spark, tables_dir).select("doc_id", "text"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every document as kept or as a copy, range by range against one digest index."""
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))
    return exact_dedup.mark_duplicates(_read(spark, tables_dir), index, ranges=3)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item."""
    return decontamination.find_benchmark_passages(_read(spark, tables_dir), _read(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    return collocations.find_collocations(_read(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every text mentions."""
    return licenses.scan_licenses(_read(spark, tables_dir))
