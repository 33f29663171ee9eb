"""The history of each report's arrest flag across exported versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.storage import exists, write_partitioned

VERSIONS = "id bigint, updated_on timestamp_ntz, flag int, source_file string"


class ArrestHistory:
    """A persistent table of report versions under ``path``, a part for each export file.

    Periods are derived from all versions in the order of their update, so
    files may be added in any order, and a file added again replaces itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, reports: DataFrame) -> None:
        """Take in the versions of whole export files."""
        # Greater is stronger where rows of one version disagree.
        flag = F.when(F.col("arrest"), 2).when(~F.col("arrest"), 1).otherwise(0)
        versions = (reports.where("id IS NOT NULL AND updated_on IS NOT NULL")
                           .groupBy("id", "updated_on", "source_file").agg(F.max(flag).alias("flag")))
        write_partitioned(versions, self.path, ["source_file"])

    def periods(self) -> DataFrame:
        """A row per report and unbroken run of versions with one arrest value:
        ``id, valid_from, valid_to, arrest, versions``.  Of files that hold the
        same version the greatest name decides."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], "id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, arrest boolean, versions bigint")
        stored = self.spark.read.schema(VERSIONS).parquet(self.path)
        versions = stored.groupBy("id", "updated_on").agg(F.max_by("flag", "source_file").alias("flag"))
        in_order = Window.partitionBy("id").orderBy("updated_on")
        turns = versions.withColumn("turn", F.coalesce((F.col("flag") != F.lag("flag").over(in_order)).cast("int"), F.lit(0)))
        runs = (turns.withColumn("run", F.sum("turn").over(in_order)).groupBy("id", "run", "flag")
                     .agg(F.min("updated_on").alias("valid_from"), F.count(F.lit(1)).alias("versions")))
        arrest = F.when(F.col("flag") == 2, True).when(F.col("flag") == 1, False)
        return runs.select("id", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("run")).alias("valid_to"),
                           arrest.alias("arrest"), "versions")
