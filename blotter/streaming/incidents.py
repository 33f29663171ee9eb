"""Structured Streaming versions of the incremental jobs.

Each source's converted export files land in a folder; a stream reads new
files as they arrive (``maxFilesPerTrigger`` bounds a micro-batch).  No
watermark is set anywhere: publishers file rows years late, and a late row
must still be conformed and counted, so repeat removal keeps its keys for
the life of the stream (use the RocksDB state store provider for large
state).  Every query has its own checkpoint folder, and every sink is
either the exactly-once file sink or an idempotent per-batch overwrite, so
a restart from the checkpoint neither loses nor double counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.functions.dates import month_start
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.operators.versions import VersionTable


def read_landing(spark: SparkSession, landing: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the export files landing in ``landing``."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(landing))


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _distinct_organized(stream: DataFrame, profile: P.SourceProfile) -> DataFrame:
    kept = O.organized(stream, profile)
    return kept.dropDuplicates(C.content_columns(kept))


def conform_stream(spark: SparkSession, profile: P.SourceProfile, landing: str, schema,
                   out_root: str, checkpoint_root: str, max_files_per_trigger: int = 1,
                   available_now: bool = True) -> None:
    """Conform a source's rows as files arrive.

    Two queries share the input: one removes exact repeats across all
    batches (streaming ``dropDuplicates`` on every column but the file
    lineage, before projection) and appends conformed rows to a file sink;
    the other appends rejected date text to a quarantine sink.
    """
    stream = read_landing(spark, landing, schema, max_files_per_trigger)
    conformed = _distinct_organized(stream, profile).select(*C.conformed_projection(profile))
    _run(conformed.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_root}/conformed/source={profile.key}")
                  .option("checkpointLocation", f"{checkpoint_root}/conform_{profile.key}"),
         available_now)
    _run(O.rejected(stream, profile).drop("source")
          .writeStream.format("parquet").outputMode("append")
          .option("path", f"{out_root}/quarantine/source={profile.key}")
          .option("checkpointLocation", f"{checkpoint_root}/quarantine_{profile.key}"),
         available_now)


def read_stream_conformed(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/conformed").select(*P.CONFORMED_COLUMNS)


def monthly_counts_stream(spark: SparkSession, profile: P.SourceProfile, landing: str, schema,
                          table_path: str, checkpoint_root: str, max_files_per_trigger: int = 1,
                          available_now: bool = True) -> None:
    """Maintain staged rows per city and month from a stream.

    The aggregate runs in complete mode (late rows update old months); each
    micro-batch overwrites the city's partition of the results table with
    the full, current counts, so replaying a batch changes nothing.
    """
    stream = read_landing(spark, landing, schema, max_files_per_trigger)
    conformed = _distinct_organized(stream, profile).select(*C.conformed_projection(profile))
    staged = C.stage(conformed, [profile])
    counts = (staged.groupBy("city", month_start(F.col("time_stamp")).alias("month"))
                    .agg(F.count(F.lit(1)).alias("records")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("city").parquet(table_path))

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
               .option("checkpointLocation", f"{checkpoint_root}/monthly_{profile.key}"),
         available_now)


def read_monthly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("city", "month", "records")


def version_stream(spark: SparkSession, landing: str, schema, table_root: str,
                   checkpoint_root: str, max_files_per_trigger: int = 1,
                   available_now: bool = True) -> VersionTable:
    """Merge each micro-batch of Chicago rows into the persistent table of
    latest versions.  The merge is idempotent, so a batch replayed after a
    restart changes nothing."""
    table = VersionTable(spark, table_root)
    stream = read_landing(spark, landing, schema, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    _run(stream.writeStream.foreachBatch(merge)
               .option("checkpointLocation", f"{checkpoint_root}/versions"),
         available_now)
    return table
