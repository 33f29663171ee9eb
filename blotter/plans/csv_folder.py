"""From a folder of downloaded CSV exports to the monthly summary.

Files are read as lines, split among tasks, and every line keeps its file and
line number.  A file's header decides its layout and city, never its path.
Under the output folder are ``typed/<source>`` with the typed rows,
``malformed`` with lines set aside, ``unfitting`` with files whose header fits
no layout, and the stored layers, which a rerun brings up to date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.plans import refresh
from blotter.session import scratch_path
from blotter.sources import exports as EX


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, line_no, line`` of all files under ``folder``.

    A large file is read in blocks; a line's number is its place in the block
    after the lines of earlier blocks."""
    path = scratch_path(spark, "lines")
    text = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    (text.select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
                 F.monotonically_increasing_id().alias("at")).write.parquet(path))
    lines = spark.read.schema("file_path string, block bigint, line string, at bigint").parquet(path)
    blocks = lines.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(starts, ["file_path", "block"]).select(
        "file_path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def build_from_csv(spark: SparkSession, folder: str, root: str, files_per_source: Mapping[str, int] | None = None) -> DataFrame:
    """Build all layers of a folder of exports under ``root``; returns the monthly summary.

    ``files_per_source`` sets the number of typed files of a source by its
    key; others follow the size of their rows."""
    lines = numbered_lines(spark, folder)
    routed = EX.route_layouts(lines)
    parsed = f"{scratch_path(spark, 'parsed')}"
    EX.data_lines(lines, routed).write.parquet(parsed)
    body = spark.read.parquet(parsed)
    (body.where("malformed AND layout IS NOT NULL").select("file_path", "line_no", "line", "layout")
         .write.mode("overwrite").parquet(f"{root}/malformed"))
    routed.where("layout IS NULL").select("file_path").write.mode("overwrite").parquet(f"{root}/unfitting")
    tables = []
    for source in P.ALL_SOURCES:
        frames = [EX.typed_rows(body, layout).withColumnRenamed("source_path", "source_file") for layout in source.layouts]
        rows = frames[0]
        for frame in frames[1:]:
            rows = rows.unionByName(frame, allowMissingColumns=True)
        files = (files_per_source or {}).get(source.key)
        rows = rows.repartition(files) if files else rows.hint("rebalance")
        path = f"{root}/typed/{source.key}"
        rows.write.mode("overwrite").parquet(path)
        tables.append((source, spark.read.schema(rows.schema).parquet(path)))
    refresh.refresh_layers(spark, root, tables)
    return refresh.read_monthly_mart(spark, root)
