"""Raw CSV export files on storage, read with Spark's CSV source.

Each file's header is read first (only the first line of each file, by
``spark.read.text`` with the file path from ``_metadata``), routed to a
declared layout, and then all files of one layout are read in a single
scan against that layout's schema, bound by position.  Cells that do not
parse as their declared type become NULL (permissive mode); doubled quotes
inside quoted fields are read as one quote.  Files whose header fits no
layout are refused by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.csvtext import csv_fields, strip_line_break
from blotter.functions.dates import CHICAGO_DATE_PATTERN
from blotter.profiles import LAYOUTS, typed_column_name
from blotter.sources.exports import UnfittingHeaderError, fitting_layout


def layout_schema(layout: str) -> T.StructType:
    """The declared schema of a layout, with typed-table column names."""
    ddl = ", ".join(f"`{typed_column_name(name)}` {kind}" for name, kind in LAYOUTS[layout])
    return T.StructType.fromDDL(ddl)


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per CSV file: its path and fitting layout (NULL if none).
    Only the header line of each file is kept; the scan itself is split
    across tasks like any text read."""
    lines = (spark.read.text(paths)
                  .select(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_block_start").alias("block"), "value",
                          F.monotonically_increasing_id().alias("seq")))
    # Ids grow with row order inside a split, so the smallest id of the
    # split that starts the file marks its first line.
    first = (lines.where(F.col("block") == 0)
                  .groupBy("file_path")
                  .agg(F.min_by("value", "seq").alias("header")))
    return first.select("file_path",
                        fitting_layout(csv_fields(strip_line_break(F.col("header")))).alias("layout"))


def read_layout(spark: SparkSession, paths: list[str], layout: str,
                corrupt_column: str | None = None) -> DataFrame:
    """All ``paths`` (which share ``layout``) in one typed scan, with the
    file each row came from as ``source_path``.  With ``corrupt_column``
    the raw text of each line that does not fit the schema is kept in that
    column (NULL for good lines)."""
    schema = layout_schema(layout)
    ts_cols = [f.name for f in schema.fields if f.dataType == T.TimestampNTZType()]
    read_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in ts_cols
                                              else f.dataType) for f in schema.fields])
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if corrupt_column:
        read_schema = read_schema.add(corrupt_column, T.StringType())
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    df = reader.schema(read_schema).csv(paths)
    for c in ts_cols:
        df = df.withColumn(c, F.try_to_timestamp(F.col(c), F.lit(CHICAGO_DATE_PATTERN))
                              .cast("timestamp_ntz"))
    return df.withColumn("source_path", F.col("_metadata.file_path"))


def convert_files(spark: SparkSession, paths: list[str], out_root: str, strict: bool = True) -> DataFrame:
    """Route every file by its header and rewrite each layout's files as
    typed Parquet partitioned by source file (rewriting a file replaces only
    its own output).  Returns the routing: ``file_path, layout``."""
    routed = file_headers(spark, paths)
    # One row per file reaches the Spark driver: the routing table, never rows.
    routing = [(r["file_path"], r["layout"]) for r in routed.collect()]
    bad = sorted(p for p, layout in routing if layout is None)
    if bad and strict:
        raise UnfittingHeaderError("header fits no layout: " + ", ".join(bad))
    by_layout: dict[str, list[str]] = {}
    for path, layout in routing:
        if layout is not None:
            by_layout.setdefault(layout, []).append(path)
    for layout, files in by_layout.items():
        (read_layout(spark, files, layout)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_path").parquet(f"{out_root}/{layout}"))
    return routed


def read_converted(spark: SparkSession, out_root: str, layouts) -> DataFrame:
    frames = [spark.read.parquet(f"{out_root}/{layout}") for layout in layouts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def file_inventory(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every file under ``root`` (any depth) whose name matches ``pattern``,
    with its line count.  Files are told apart by full path, since the same
    file name repeats across folders."""
    return (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
                 .text(root)
                 .groupBy(F.col("_metadata.file_path").alias("file_path"))
                 .agg(F.count(F.lit(1)).alias("lines")))


def inferred_schema(spark: SparkSession, paths: list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """Spark's own type inference over CSV files, as ``position, name,
    type`` rows: a draft layout for a new export."""
    schema = (spark.read.option("header", True).option("escape", '"')
                   .option("inferSchema", True).option("samplingRatio", sampling_ratio)
                   .csv(paths).schema)
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "position int, name string, type string")
