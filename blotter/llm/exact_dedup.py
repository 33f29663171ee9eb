"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch is
reduced to one row per distinct digest, sort-merge anti-joined with the
index without moving it, and what is new is appended to the same buckets.
Only ids and digests are ever shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


class DigestIndex:
    """The first document seen of each distinct text: ``digest, keep_id, batch``.

    ``path`` must be storage that all executors share.  The number of
    buckets is fixed when the index is made and is part of its location.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, f"{path}/buckets-{buckets}", buckets
        self.table = "digest_index_" + hashlib.sha256(self.path.encode()).hexdigest()[:16]
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
                      (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'""")

    def bucketed(self) -> DataFrame:
        """For joins by digest that leave the index where it is."""
        return self.spark.table(self.table)

    def rows(self) -> DataFrame:
        """The same rows without the buckets, for joins that may split a hot digest."""
        return self.spark.read.schema("digest binary, keep_id bigint, batch string").parquet(self.path)

    def add(self, rows: DataFrame, batch: str) -> None:
        """Append the digests of ``rows`` that the index lacks, each with its smallest doc_id."""
        firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        fresh = firsts.join(self.bucketed().hint("merge"), "digest", "left_anti")
        # By bucket, so that a bucket is one file however many tasks there are.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (fresh.select("digest", "keep_id", F.lit(batch).alias("batch"))
              .repartition(bucket).write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def _doc_id_ranges(rows: DataFrame, ranges: int) -> list[Column]:
    """Conditions that cut ``rows`` into ascending doc_id ranges, rows without a doc_id in the last."""
    shares = F.array(*(F.lit(k / ranges) for k in range(1, ranges)))
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if ranges > 1 else None
    cuts, column, out = sorted(set(cuts or [])), F.col("doc_id"), []
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = F.lit(True) if low is None else column > low
        out.append(inside & (column <= high) if high is not None else inside | column.isNull())
    return out


def mark_duplicates(docs: DataFrame, index: DigestIndex, ranges: int = 1, batch: str | None = None) -> DataFrame:
    """Decide for every row of a batch whether it stays, and add the batch to ``index``.

    Returns a row per input row: ``doc_id``, ``keep_id`` (doc_id of the row
    that stays), ``group_size`` (rows of this batch with that text),
    ``kept`` and ``text_sha256``.  Of equal texts in a batch the smallest
    doc_id stays, and none where an earlier batch had the text.  Of rows
    that also share the doc_id exactly one stays; a row without a doc_id
    stays only if no equal text has one.

    The batch reaches the index as ``ranges`` doc_id ranges in ascending
    order, which changes no result.  A run that was stopped can be repeated
    under the same ``batch`` name: what it had added already is its own.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    work = scratch_path(spark, "digests")
    (docs.select(F.col("doc_id").cast("long"), F.unhex(digest(F.col("text"))).alias("digest"),
                 F.monotonically_increasing_id().alias("row"))
         .write.parquet(f"{work}/rows"))
    rows = spark.read.schema("doc_id bigint, digest binary, row bigint").parquet(f"{work}/rows")
    for inside in _doc_id_ranges(rows, ranges):
        index.add(rows.where(inside), batch)
    # Combined before the shuffle, so a text with very many copies is a few rows.
    last = F.lit((1 << 63) - 1)
    groups = rows.groupBy("digest").agg(F.min_by("row", F.coalesce("doc_id", last)).alias("first_row"), F.count(F.lit(1)).alias("group_size"))
    own = F.when(F.col("batch") == batch, F.col("first_row")).alias("keep_row")
    groups.join(index.rows(), "digest").select("digest", "group_size", "keep_id", own).write.parquet(f"{work}/labels")
    # Both sides are read from storage, so that a hot digest can be split.
    labels = spark.read.schema("digest binary, group_size bigint, keep_id bigint, keep_row bigint").parquet(f"{work}/labels")
    return rows.join(labels, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, index: DigestIndex, ranges: int = 1, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``mark_duplicates``."""
    marked = mark_duplicates(docs, index, ranges, batch)
    kept = (marked.groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
                  .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_copies")).where("_kept"))
    hashed = docs.withColumn("_own", digest(F.col("text")))
    found = hashed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")))
    # Only rows that repeat the doc_id along with the text are moved again.
    one = Window.partitionBy("doc_id", "_own").orderBy("_own")
    repeated = found.where("_copies > 1").withColumn("_n", F.row_number().over(one)).where("_n = 1")
    return found.where("_copies = 1").select(docs.columns).union(repeated.select(docs.columns))
