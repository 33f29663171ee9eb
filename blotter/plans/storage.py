"""Stored layers: organized and conformed Parquet partitioned by period,
period rebuilds, a restartable conform, yearly tables and materialized
marts.

Layout under a layer root (a folder in shared storage)::

    organized/source=<key>/yr=<YYYY>/mon=<M>/     all raw columns + timestamp; invalid
                                                  dates have neither year nor month
    organized/.../export=<state>/                 the same by export file (lasting layers)
    exports/                                      which export files the layers hold
    conformed/city=<City>/yr=<YYYY>/mon=<M>/      the nine conformed columns
    ledger/                                       completed conform periods
    monthly/city=<City>/yr=<YYYY>/                the monthly mart of lasting layers
    marts/<name>/<id>/                            materialized marts, the latest in use

Every write is a dynamic partition overwrite, so rerunning a job replaces
exactly the periods it produces and leaves the rest byte-for-byte alone.
Before a partitioned write the rows are rebalanced on the partition
columns (adaptive execution splits a hot period into several tasks and
merges small ones), so each period gets a few well-sized files instead of
one file per task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators import conform as C
from blotter.operators import organize as O

LEAST_TASK_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
CONFORMED_PARTITIONS = ("city", "yr", "mon")
CONFORMED_LAYER_DDL = P.CONFORMED_DDL + ", yr int, mon int"


def write_partitioned(df: DataFrame, path: str, partitions: Iterable[str],
                      max_records_per_file: int | None = None) -> None:
    """Overwrite the partitions that ``df`` has rows for."""
    parts, conf = list(partitions), df.sparkSession.conf
    writer = (df.hint("rebalance", *parts)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    # Small inputs have many small periods; their files are written by all cores, not one.
    least = conf.get(LEAST_TASK_SIZE)
    conf.set(LEAST_TASK_SIZE, "16k")
    try:
        writer.partitionBy(*parts).parquet(path)
    finally:
        conf.set(LEAST_TASK_SIZE, least)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def input_version(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and times of
    change.  It differs as soon as a file is added, removed or rewritten."""
    jvm, seen = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:16]


# -- organized ------------------------------------------------------------------

def noted_exports(spark: SparkSession, root: str, note: str) -> set[tuple[str, str]]:
    """``(source, export)`` of the export files under a note; one entry per file."""
    path = f"{root}/exports/{note}"
    if not exists(spark, f"{path}/_SUCCESS"):
        return set()
    return {tuple(r) for r in spark.read.schema("source string, export string").parquet(path).collect()}


def write_organized(raw: DataFrame, profile: P.SourceProfile, root: str, exports: DataFrame | None = None) -> None:
    """One scan and one partitioned write of a source: kept rows by period,
    and rows with invalid date text in a partition without one.  ``exports``
    (``source_file, export``; one row per file) gives each file its own part."""
    rows, parts = O.organized_or_rejected(raw, profile), O.PARTITION_COLUMNS
    if exports is not None:
        rows, parts = rows.join(F.broadcast(exports), "source_file"), (*parts, "export")
    write_partitioned(rows, f"{root}/organized", parts)


def organized_parts(spark: SparkSession, root: str, profile: P.SourceProfile, rejected: bool = False) -> DataFrame:
    """Organized rows of one source with all partition columns, those of
    earlier states of export files too; with ``rejected``, also the rows
    without a valid date."""
    base = f"{root}/organized"
    rows = spark.read.option("basePath", base).parquet(f"{base}/source={profile.key}")
    return rows if rejected else rows.where("yr is not null")


def current_rows(spark: SparkSession, root: str, rows: DataFrame, keep_export: bool = False) -> DataFrame:
    """Without the parts of export files that have changed or gone."""
    if "export" not in rows.columns:
        return rows
    current = rows.where(F.col("export").isin([e for _, e in noted_exports(spark, root, "current")]))
    return current if keep_export else current.drop("export")


def read_organized(spark: SparkSession, root: str, profile: P.SourceProfile) -> DataFrame:
    """Organized rows of one source, with ``source``, ``yr`` and ``mon``
    taken from the partition path (so period filters prune directories)."""
    return current_rows(spark, root, organized_parts(spark, root, profile)).drop("rejected_date")


def organized_counts(spark: SparkSession, root: str) -> DataFrame:
    """Organized rows per source, year and month, from file footers alone."""
    rows = current_rows(spark, root, spark.read.parquet(f"{root}/organized").where("yr is not null"))
    return rows.groupBy("source", "yr", "mon").agg(F.count(F.lit(1)).alias("rows"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``source, source_file, text`` of the rows whose date text is invalid."""
    rows = current_rows(spark, root, spark.read.parquet(f"{root}/organized").where("yr is null"))
    return rows.select("source", "source_file", F.col("rejected_date").alias("text"))


def clear_quarantine(spark: SparkSession, root: str, profile: P.SourceProfile, export: str | None = None) -> None:
    """Overwrite a source's quarantine (or one export file's) with an empty result."""
    none = "__HIVE_DEFAULT_PARTITION__"  # how Parquet folders name a NULL partition value
    path = f"{root}/organized/source={profile.key}/yr={none}/mon={none}" + (f"/export={export}" if export else "")
    stored = organized_parts(spark, root, profile, rejected=True).drop(*O.PARTITION_COLUMNS, "export")
    spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(path)


# -- conformed ------------------------------------------------------------------

def conformed_for_write(organized_rows: DataFrame, profile: P.SourceProfile) -> DataFrame:
    return C.with_period(C.conform(organized_rows, profile))


def write_conformed(organized_rows: DataFrame, profile: P.SourceProfile, root: str) -> None:
    """Conform a source's organized rows and overwrite the periods they
    cover."""
    write_partitioned(conformed_for_write(organized_rows, profile),
                       f"{root}/conformed", CONFORMED_PARTITIONS)


def read_conformed(spark: SparkSession, root: str, city: str | None = None,
                   year: int | None = None, month: int | None = None,
                   day: int | None = None) -> DataFrame:
    """Conformed rows, optionally of one city and period.  The city, year
    and month filters are on partition columns, so only matching
    directories are listed and read."""
    if exists(spark, f"{root}/conformed"):
        df = spark.read.schema(CONFORMED_LAYER_DDL).parquet(f"{root}/conformed")
    else:
        df = spark.createDataFrame([], CONFORMED_LAYER_DDL)
    if city is not None:
        df = df.where(F.col("city") == city)
    if year is not None:
        df = df.where(F.col("yr") == year)
    if month is not None:
        df = df.where(F.col("mon") == month)
    if day is not None:
        df = df.where(F.dayofmonth("timestamp") == day)
    return df


def conformed_columns(df: DataFrame) -> DataFrame:
    return df.select(*P.CONFORMED_COLUMNS)


# -- period rebuilds ------------------------------------------------------------

def _month_range(first: str, last: str) -> list[tuple[int, int]]:
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    y, m = fy, fm
    while (y, m) <= (ly, lm):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def clear_months(spark: SparkSession, root: str, months: Iterable[tuple[str, int, int]]) -> None:
    """Overwrite conformed ``(city, year, month)`` with empty results: a
    partitioned write never touches a month that it has no rows for."""
    empty = spark.createDataFrame([], P.CONFORMED_DDL).drop("city")
    for city, year, month in months:
        empty.write.mode("overwrite").parquet(f"{root}/conformed/city={city}/yr={year}/mon={month}")


def backfill_periods(spark: SparkSession, root: str, cities: Iterable[str],
                     first: str, last: str) -> DataFrame:
    """Rebuild conformed months ``first``..``last`` (``yyyy-MM``, inclusive)
    of ``cities`` from organized data in one write job.

    Months outside the range are untouched (dynamic overwrite).  A month in
    range that now has no input but still holds conformed rows is
    overwritten with an empty result, so it ends with no rows.  Returns one
    row per city and month in range with the rows it holds after the run.
    """
    months = _month_range(first, last)
    profs = [P.profile(c) for c in cities]
    lo, hi = months[0], months[-1]
    in_range = ((F.col("yr") * 100 + F.col("mon")).between(lo[0] * 100 + lo[1], hi[0] * 100 + hi[1]))
    frames = [conformed_for_write(read_organized(spark, root, p).where(in_range), p) for p in profs]
    rebuilt = frames[0]
    for f in frames[1:]:
        rebuilt = rebuilt.unionByName(f)
    write_partitioned(rebuilt, f"{root}/conformed", CONFORMED_PARTITIONS)

    wanted = spark.createDataFrame(
        [(p.city, y, m) for p in profs for (y, m) in months], "city string, yr int, mon int")
    after = (read_conformed(spark, root).where(F.col("city").isin([p.city for p in profs]))
             .where(in_range).groupBy("city", "yr", "mon").agg(F.count(F.lit(1)).alias("rows")))
    # Months with organized input are exactly the months the rebuild wrote;
    # listing them reads partition columns only.
    produced = None
    for p in profs:
        months_in = (read_organized(spark, root, p).where(in_range)
                     .select(F.lit(p.city).alias("city"), "yr", "mon").distinct())
        produced = months_in if produced is None else produced.unionByName(months_in)
    stale = (after.join(produced, ["city", "yr", "mon"], "left_anti")
                  .select("city", "yr", "mon").collect())
    # ``stale`` lists months that became empty: at most cities x months in
    # range, a bounded list of partition keys (never rows).
    clear_months(spark, root, stale)
    final = (read_conformed(spark, root).where(F.col("city").isin([p.city for p in profs]))
             .where(in_range).groupBy("city", "yr", "mon").agg(F.count(F.lit(1)).alias("rows")))
    return (wanted.join(final, ["city", "yr", "mon"], "left")
                  .select("city", partition_month().alias("month"),
                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def available_periods(spark: SparkSession, root: str) -> DataFrame:
    """City-months with organized input, flagged when the conformed data
    already holds rows for them.  Reads only partition columns."""
    organized = organized_counts(spark, root).drop("rows")
    city_of = F.create_map(*[x for p in P.ALL_SOURCES for x in (F.lit(p.key), F.lit(p.city))])
    conformed = read_conformed(spark, root).select("city", "yr", "mon").distinct().withColumn("conformed", F.lit(True))
    return (organized.withColumn("city", city_of[F.col("source")])
                     .join(conformed, ["city", "yr", "mon"], "left")
                     .select("source", "yr", "mon",
                             F.coalesce("conformed", F.lit(False)).alias("conformed")))


# -- restartable conform ----------------------------------------------------------

class StopRequested(RuntimeError):
    """Raised by a run asked to stop early (used to exercise restarts)."""


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    if not exists(spark, path):
        return spark.createDataFrame([], "city string, yr int, mon int")
    return spark.read.parquet(path).select("city", "yr", "mon").distinct()


def resume_conform(spark: SparkSession, root: str, sources=P.CONFORMED_SOURCES,
                   stop_after_batches: int | None = None, years_per_batch: int = 4) -> DataFrame:
    """Conform every pending city-month, up to ``years_per_batch`` event
    years of one city per batch.

    A batch is a single write job (dynamic overwrite of its months).  Only
    after it commits are its months appended to the ledger, so a stop at
    any point leaves at worst a partly written batch that is absent from
    the ledger and is rewritten whole on the next run; completed months are
    skipped.  Returns rows per city and month of the conformed data.
    """
    done = _ledger(spark, root)
    batches = 0
    for p in sources:
        org = read_organized(spark, root, p)
        pending = (org.select("yr", "mon").distinct()
                      .join(done.where(F.col("city") == p.city).drop("city"), ["yr", "mon"], "left_anti"))
        # The pending list is one row per city-month: a bounded set of keys.
        years = sorted({r["yr"] for r in pending.select("yr").distinct().collect()})
        for start in range(0, len(years), years_per_batch):
            if stop_after_batches is not None and batches >= stop_after_batches:
                raise StopRequested(f"stopped after {batches} batches")
            chunk = years[start:start + years_per_batch]
            months = org.where(F.col("yr").isin(chunk))
            months = months.join(done.where((F.col("city") == p.city) & F.col("yr").isin(chunk))
                                     .select("yr", "mon"), ["yr", "mon"], "left_anti")
            out = conformed_for_write(months, p)
            write_partitioned(out, f"{root}/conformed", CONFORMED_PARTITIONS)
            (months.select(F.lit(p.city).alias("city"), "yr", "mon").distinct()
                   .withColumn("batch", F.lit(uuid.uuid4().hex))
                   .write.mode("append").parquet(f"{root}/ledger"))
            batches += 1
    return (read_conformed(spark, root).where(F.col("city").isin([p.city for p in sources]))
            .groupBy("city", partition_month().alias("month")).agg(F.count(F.lit(1)).alias("rows")))


def partition_month():
    """First instant of the month named by the ``yr`` and ``mon`` partitions."""
    return F.make_timestamp_ntz("yr", "mon", F.lit(1), F.lit(0), F.lit(0), F.lit(0))


# -- tables ----------------------------------------------------------------------

def materialize(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Replace a catalog table with ``df``; returns its rows.

    The data is written to a new folder under ``path``, and only then is the
    table pointed to it, so a write that fails leaves the old rows readable.
    Earlier folders are left to operations."""
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return point_table(df.sparkSession, table_name, folder)


def point_table(spark: SparkSession, table_name: str, folder: str) -> DataFrame:
    """Make a catalog table show the Parquet files of ``folder``."""
    if spark.catalog.tableExists(table_name) and spark.table(table_name).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table_name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.catalog.createTable(table_name, path=folder, source="parquet")
    return spark.table(table_name)


def replace_managed_table(df: DataFrame, name: str, months: list) -> None:
    """Make a managed table, partitioned by ``month``, hold ``df``, whose
    months are given.  A table that exists is overwritten month by month when
    the write commits, so its old rows stay readable if the write fails."""
    spark, rows = df.sparkSession, df.hint("rebalance", "month")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        rows.write.option("partitionOverwriteMode", "dynamic").insertInto(name, overwrite=True)
        for (month,) in spark.table(name).select("month").distinct().collect():
            if month not in months:
                spark.sql(f"ALTER TABLE {name} DROP PARTITION (month = TIMESTAMP_NTZ '{month}')")
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows.write.partitionBy("month").saveAsTable(name, format="parquet")


def publish_yearly_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register every city-year of conformed data as ``<city>_<year>_ext``
    (an external table over that year's files, dropped and recreated so it
    sees every month partition) and ``<city>_<year>_part`` (a managed copy
    partitioned by month).  Years with no data get no tables.  Returns one
    row per table with its row count."""
    conformed = read_conformed(spark, root)
    # Only city-year keys reach the Spark driver: one row per table, not rows.
    keys = (conformed.groupBy("city", "yr").agg(F.collect_set(partition_month()).alias("months"))
                     .orderBy("city", "yr").collect())
    frames = []
    for city, yr, months in keys:
        key = f"{city.lower().replace(' ', '_')}_{yr}"
        ext, part = f"{key}_ext", f"{key}_part"
        spark.sql(f"DROP TABLE IF EXISTS {ext}")
        spark.catalog.createTable(ext, path=f"{root}/conformed/city={city}/yr={yr}", source="parquet")
        spark.catalog.recoverPartitions(ext)
        year = conformed.where((F.col("city") == city) & (F.col("yr") == yr))
        replace_managed_table(year.select(*P.CONFORMED_COLUMNS, partition_month().alias("month")), part, months)
        for name, kind in ((ext, "ext"), (part, "part")):
            frames.append(spark.table(name).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
                F.lit(city).alias("city"), F.lit(yr).cast("int").alias("yr")))
    if not frames:
        return spark.createDataFrame([], "table_name string, kind string, city string, yr int, rows bigint")
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.groupBy("table_name", "kind", "city", "yr").agg(F.count(F.lit(1)).alias("rows"))
