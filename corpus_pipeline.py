"""Prepare a table of documents for language-model training.

``run(spark, tables_dir)`` takes ``documents`` through the stages below.
What a stage returns is written as Parquet under the shared checkpoint
folder and read back as the documents of the next, so an executor lost later
costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, decontamination, exact_dedup, jaccard_join, quality
from blotter.session import scratch_path


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python by the thousand; ten thousand long ones take much
    of an executor's memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the quality model rejects."""
    _small_batches(spark)
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_texts(docs, model).where(F.col("score") >= quality.GOOD_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each text."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index")), ranges=3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each component of near copies."""
    _small_batches(spark)
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids, and whether they decode to the text again."""
    _small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.withColumn("round_trip", same).drop("text", "decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that pass all stages, as token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
