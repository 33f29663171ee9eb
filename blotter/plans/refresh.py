"""Bring stored layers up to date when export files arrive, change or go.

The layers under one root last.  Every export file has its own part of the
organized layer, named by the file and its state, so a refresh reads only new
and changed files.  It then rebuilds the conformed months in which such a
file, or an earlier state of it, has events, and writes those that differ.

Before the first write the files are noted as begun, and after the last as
complete.  A refresh that was stopped is made good by the next one, which
takes up every file that is noted in only one of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators import conform as C
from blotter.plans import marts
from blotter.plans import storage as ST
from blotter.session import scratch_path

CHANGES = "city string, month timestamp_ntz, rows_before bigint, rows_after bigint, change string"


def export_states(raw: DataFrame) -> DataFrame:
    """``source_file, export``: each export file of a stored table with a name
    for its present state, which follows the stored files that hold it."""
    files = F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = F.array_join(F.array_sort(F.collect_set("file")), "\n")
    return (raw.select("source_file", files.alias("file")).groupBy("source_file")
               .agg(F.substring(F.sha2(F.concat("source_file", F.lit("\n"), state), 256), 1, 24).alias("export")))


def _note(spark: SparkSession, root: str, note: str, exports: set[tuple[str, str]]) -> None:
    spark.createDataFrame(sorted(exports), "source string, export string").coalesce(1).write.mode("overwrite").parquet(f"{root}/exports/{note}")


def _month_key():
    return F.col("yr") * 100 + F.col("mon")


def _month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per city and month of the conformed layer, from file footers alone."""
    return ST.read_conformed(spark, root).groupBy("city", ST.partition_month().alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def _signatures(conformed: DataFrame) -> set[tuple]:
    """Per month the number of rows and a sum of row hashes: one small row a month."""
    hashes = F.sum(F.xxhash64(*P.CONFORMED_COLUMNS).cast("decimal(20,0)"))
    return {tuple(r) for r in conformed.groupBy(_month_key()).agg(F.count(F.lit(1)), hashes).collect()}


def conform_months(spark: SparkSession, root: str, profile: P.SourceProfile, months: set[int]) -> None:
    """Make the conformed ``months`` of a source those of its organized rows; equal months keep their files."""
    target = f"{root}/conformed"
    wanted = ST.conformed_for_write(ST.read_organized(spark, root, profile).where(_month_key().isin(sorted(months))), profile)
    stored = ST.read_conformed(spark, root, profile.city).where(_month_key().isin(sorted(months)))
    known = _signatures(stored)
    held = {month for month, *_ in known}
    if months - held:
        ST.write_partitioned(wanted.where(_month_key().isin(sorted(months - held))), target, ST.CONFORMED_PARTITIONS)
    if not held:
        return
    rebuilt = scratch_path(spark, "months")
    wanted.where(_month_key().isin(sorted(held))).write.parquet(rebuilt)
    rebuilt = spark.read.schema(ST.CONFORMED_LAYER_DDL).parquet(rebuilt)
    found = _signatures(rebuilt)
    differing = {month for month, *_ in found - known}
    if differing:
        ST.write_partitioned(rebuilt.where(_month_key().isin(sorted(differing))), target, ST.CONFORMED_PARTITIONS)
    ST.clear_months(spark, root, [(profile.city, m // 100, m % 100) for m in held - {month for month, *_ in found}])


def refresh_monthly_mart(spark: SparkSession, root: str, years: set[tuple[str, int]], profiles: Sequence[P.SourceProfile]) -> None:
    """Rebuild the monthly mart for whole ``(city, year)``, its partitions."""
    chosen = F.struct("city", "yr").isin([F.struct(F.lit(c).alias("city"), F.lit(y).alias("yr")) for c, y in sorted(years)])
    monthly = marts.monthly_summary_mart(C.stage(ST.read_conformed(spark, root).where(chosen), profiles))
    path = f"{root}/monthly"
    ST.write_partitioned(monthly.withColumn("yr", F.year("trunc_to_mon")), path, ("city", "yr"))
    left = {tuple(r) for r in ST.read_conformed(spark, root).where(chosen).select("city", "yr").distinct().collect()}
    for city, year in years - left:
        spark.createDataFrame([], MONTHLY_DDL).drop("city", "yr").write.mode("overwrite").parquet(f"{path}/city={city}/yr={year}")


MONTHLY_DDL = ("city string, trunc_to_mon timestamp_ntz, records bigint, youngest_victim int, avg_victim_age double, "
               "oldest_victim int, yr int")


def read_monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart that refreshes keep up to date."""
    if not ST.exists(spark, f"{root}/monthly"):
        return spark.createDataFrame([], MONTHLY_DDL).select(*marts.MONTHLY_COLUMNS)
    return spark.read.schema(MONTHLY_DDL).parquet(f"{root}/monthly").select(*marts.MONTHLY_COLUMNS)


def refresh_layers(spark: SparkSession, root: str, tables: Sequence[tuple[P.SourceProfile, DataFrame]]) -> bool:
    """Make the layers under ``root`` those of ``tables``, each source with all
    export rows that it has now; false if no export file has changed since the last refresh.

    Only lists of files and months reach the Spark driver.
    """
    states = {p.key: {r.source_file: r.export for r in export_states(raw).collect()} for p, raw in tables}
    now = {(source, export) for source, files in states.items() for export in files.values()}
    complete, begun = (ST.noted_exports(spark, root, note) for note in ("complete", "begun"))
    other = {e for e in complete if e[0] not in states}
    if now | other == complete == begun:
        return False
    _note(spark, root, "begun", begun | complete | now)
    for p, raw in tables:
        new = [(file, export) for file, export in states[p.key].items() if (p.key, export) not in complete]
        if new:
            ST.write_organized(raw.where(F.col("source_file").isin([f for f, _ in new])), p, root,
                               spark.createDataFrame(new, "source_file string, export string"))
    _note(spark, root, "current", now | other)

    uncertain = ((now ^ complete) | (begun - now)) - other
    years = set()
    for p, _ in tables:
        exports = [export for source, export in uncertain if source == p.key]
        if not (exports and p.conformable()):
            continue
        months = {r[0] for r in ST.organized_parts(spark, root, p).where(F.col("export").isin(exports)).select(_month_key()).distinct().collect()}
        if months:
            conform_months(spark, root, p, months)
            years |= {(p.city, m // 100) for m in months}
    if years:
        refresh_monthly_mart(spark, root, years, [p for p, _ in tables])
    _note(spark, root, "begun", now | other)
    _note(spark, root, "complete", now | other)
    return True


def refresh_with_changes(spark: SparkSession, root: str, tables: Sequence[tuple[P.SourceProfile, DataFrame]]) -> DataFrame:
    """``refresh_layers``, and what it changed: a row per city and month with
    conformed rows now, its rows before and after, and ``new``, ``same`` or
    ``grown`` (``shrunk`` where exports were withdrawn)."""
    path = scratch_path(spark, "month-counts")
    _month_counts(spark, root).write.parquet(path)
    refresh_layers(spark, root, tables)
    before = spark.read.schema("city string, month timestamp_ntz, rows bigint").parquet(path).withColumnRenamed("rows", "rows_before")
    rows = _month_counts(spark, root).withColumnRenamed("rows", "rows_after").join(before, ["city", "month"], "left").fillna(0, ["rows_before"])
    change = (F.when(F.col("rows_before") == 0, "new").when(F.col("rows_before") == F.col("rows_after"), "same")
               .when(F.col("rows_before") < F.col("rows_after"), "grown").otherwise("shrunk"))
    return rows.select("city", "month", "rows_before", "rows_after", change.alias("change"))
