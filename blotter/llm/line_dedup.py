"""Remove lines that an earlier document already has.

Known lines are kept as sorted runs of line hashes in levels.  Each new
batch is merge-anti-joined with the runs, and the lines new to it become a
run of their own.  When a level is full its runs are merged into one of the
next level, so a line is rewritten a logarithmic number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import scratch_path

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN_SCHEMA = "h1 bigint, h2 bigint, owner bigint"


def line_key(line: Column) -> Column:
    """What equal lines have in common: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


class LineRuns:
    """Runs of ``(h1, h2, owner)``, sorted by the 128-bit hash of a line key;
    the owner is the doc_id that keeps the line.

    ``path`` must be storage that all executors share.  ``fan_in`` runs of a
    level are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 2):
        self.spark, self.path, self.fan_in = spark, path, fan_in
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def read(self, level: int | None = None) -> DataFrame:
        paths = [p for runs in (self.levels if level is None else [self.levels[level]]) for p in runs]
        if not paths:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*paths)

    def add(self, keys: DataFrame, level: int = 0) -> None:
        path = f"{self.path}/level-{level}/run-{self.written:06d}"
        keys.repartition("h1", "h2").sortWithinPartitions("h1", "h2").write.parquet(path)
        self.written += 1
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.add(self.read(level), level + 1)
            self.levels[level] = []


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_length: int = 10) -> DataFrame:
    """Drop each line whose key of at least ``min_length`` characters belongs
    to another document, and add the batch's own lines to ``runs``.

    A key belongs to the document of an earlier batch that had it, else to
    the smallest doc_id of this batch.  Feed batches in ascending doc_id
    order to keep each line in the smallest doc_id overall.  Adds ``n_lines``
    (before dropping), ``n_dropped`` and ``kept_text``.  A null or empty text
    is one empty line.  A row without a doc_id loses nothing and owns nothing.
    """
    spark = docs.sparkSession
    # The text's hash tells rows apart that repeat a doc_id with another text.
    marked = docs.withColumns({"_lines": F.split(F.coalesce("text", F.lit("")), "\n", -1), "_text": F.xxhash64("text")})
    key = line_key(F.col("line"))
    path = scratch_path(spark, "lines")
    (marked.where(F.col("doc_id").isNotNull())
           .select(F.col("doc_id").cast("long"), "_text", F.posexplode("_lines").alias("at", "line"))
           .where(F.length(key) >= min_length)
           .select("doc_id", "_text", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
           .write.parquet(path))
    lines = spark.read.schema("doc_id bigint, _text bigint, at int, h1 bigint, h2 bigint").parquet(path)
    own = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
    runs.add(own.join(runs.read().hint("merge"), ["h1", "h2"], "left_anti"))
    dropped = (lines.join(runs.read(), ["h1", "h2"]).where("owner <> doc_id")
                    .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of"))
                    .agg(F.collect_set("at").alias("_dropped")))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    n_lines = F.size("_lines")
    return (marked.join(dropped, (F.col("doc_id") == F.col("_id")) & (F.col("_text") == F.col("_of")), "left")
                  .withColumns({"n_lines": n_lines.cast("long"),
                                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                                "kept_text": F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)})
                  .drop("_lines", "_text", "_id", "_of", "_dropped"))


def drop_repeated_lines_in_order(docs: DataFrame, path: str, batches: int = 3, min_length: int = 10) -> DataFrame:
    """Take a whole table as ``batches`` doc_id ranges in ascending order, so
    that the smallest doc_id keeps each line."""
    runs = LineRuns(docs.sparkSession, path)
    shares = F.array(*(F.lit(k / batches) for k in range(1, batches)))
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if batches > 1 else None
    cuts = sorted(set(cuts or []))
    column, out = F.col("doc_id"), None
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = column.isNull() if low is None else column > low
        if high is not None:
            inside = (inside | (column <= high)) if low is None else inside & (column <= high)
        elif low is None:
            inside = F.lit(True)
        part = drop_repeated_lines(docs.where(inside), runs, min_length)
        out = part if out is None else out.unionByName(part)
    return out
