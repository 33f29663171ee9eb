"""Return repaired rows from the quarantine to the stored layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.functions.dates import parse_event_time
from blotter.plans import refresh
from blotter.plans import storage as ST

RESULT = "city string, rejected bigint, repaired bigint, rows_before bigint, rows_after bigint"


def slashes_for_dashes(text: Column) -> Column:
    return F.replace(text, F.lit("-"), F.lit("/"))


def _return_rows(spark: SparkSession, root: str, profile: P.SourceProfile, repair: Callable[[Column], Column]) -> tuple[int, int, set[int]]:
    """Move repairable rows of the organized layer to their months; the rows
    rejected, those repaired, and the months that got some."""
    parts = ST.organized_parts(spark, root, profile, rejected=True)
    held = [c for c in ("export",) if c in parts.columns]
    rejected = ST.current_rows(spark, root, parts.where("yr IS NULL"), keep_export=True)
    parsed = parse_event_time(repair(F.col("rejected_date")), profile.date_pattern)
    read_again = (rejected.withColumn("timestamp", parsed).withColumn("yr", F.year("timestamp")).withColumn("mon", F.month("timestamp"))
                          .withColumn("rejected_date", F.when(F.col("timestamp").isNull(), F.col("rejected_date"))))
    # One small row per month and export file.
    found = read_again.groupBy("yr", "mon", *held).agg(F.count(F.lit(1)).alias("n")).collect()
    gained = [r for r in found if r.yr is not None]
    n_rejected, n_repaired = sum(r.n for r in found), sum(r.n for r in gained)
    if not gained:
        return n_rejected, 0, set()
    keys = spark.createDataFrame([(r.yr, r.mon, *(r[c] for c in held)) for r in gained],
                                 ", ".join(["yr int, mon int", *(f"{c} string" for c in held)]))
    stored = parts.join(F.broadcast(keys), ["yr", "mon", *held], "left_semi")
    ST.write_partitioned(stored.unionByName(read_again), f"{root}/organized", ("source", "yr", "mon", *held))
    # A partition without rows left is not touched by that write.
    left = {tuple(r[c] for c in held) for r in found if r.yr is None}
    for export in {tuple(r[c] for c in held) for r in gained} - left:
        ST.clear_quarantine(spark, root, profile, *export)
    return n_rejected, n_repaired, {r.yr * 100 + r.mon for r in gained}


def replay_rejected(spark: SparkSession, root: str, profiles: tuple[P.SourceProfile, ...],
                    repair: Callable[[Column], Column] = slashes_for_dashes) -> DataFrame:
    """Read rejected date text again after ``repair`` and return the rows that
    now have a date to the organized and conformed layers and the monthly mart.

    Rows that are still invalid stay in the quarantine, and only months that
    gain rows are rewritten.  Repeating a replay changes nothing; one that was
    stopped after its first write may be repeated, as conformed rows are
    distinct.  Returns a row per city with its rejected and repaired rows and
    its conformed rows before and after.
    """
    rows, years = [], set()
    for p in profiles:
        count = lambda: ST.read_conformed(spark, root, p.city).count()
        before = count()
        rejected, repaired, months = _return_rows(spark, root, p, repair)
        if months:
            refresh.conform_months(spark, root, p, months)
            years |= {(p.city, m // 100) for m in months}
        rows.append((p.city, rejected, repaired, before, count()))
    if years:
        refresh.refresh_monthly_mart(spark, root, years, profiles)
    return spark.createDataFrame(rows, RESULT)
