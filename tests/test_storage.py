"""Stored layers: partition rewrites, backfill, restartable conform and
yearly tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import profiles as P
from blotter.plans import storage as ST
from frames import assert_same_rows


def files_of(root, pattern):
    out = {}
    for path in glob.glob(f"{root}/{pattern}/*"):
        with open(path, "rb") as fh:
            out[path] = fh.read()
    return out


@pytest.fixture(scope="module")
def layers(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("layers"))
    tables = f"{data_root}/sf0.01"
    jobs.build_organized(spark, tables, root, P.ALL_SOURCES)
    jobs.build_conformed(spark, root)
    return tables, root


def test_backfill_touches_only_its_range_and_clears_empty_months(spark, layers):
    tables, root = layers
    before_outside = files_of(root, "conformed/city=Chicago/yr=2016/mon=*")
    # Plant rows in a month that has no organized input, inside the range.
    planted = ST.read_conformed(spark, root, "Chicago", 2015, 1).limit(3)
    planted = planted.drop("yr", "mon").select(*P.CONFORMED_COLUMNS).toPandas()
    spark.createDataFrame(planted).drop("city").write.mode("overwrite").parquet(
        f"{root}/conformed/city=Chicago/yr=1999/mon=1")
    out = ST.backfill_periods(spark, root, ["Chicago"], "1999-01", "2015-06")
    assert files_of(root, "conformed/city=Chicago/yr=2016/mon=*") == before_outside
    got = {(r["month"].year, r["month"].month): r["rows"] for r in out.collect()}
    assert got[(1999, 1)] == 0
    assert ST.read_conformed(spark, root, "Chicago", 1999, 1).count() == 0
    batch = jobs.conformed_incidents(spark, tables, [P.CHICAGO]).where(
        (F.year("timestamp") == 2015) & (F.month("timestamp") == 3))
    assert got[(2015, 3)] == batch.count()
    again = {(r["month"].year, r["month"].month): r["rows"]
             for r in ST.backfill_periods(spark, root, ["Chicago"], "1999-01", "2015-06").collect()}
    assert again == got


def test_resume_after_stop_equals_uninterrupted(spark, data_root, tmp_path_factory):
    tables = f"{data_root}/sf0.01"
    full = str(tmp_path_factory.mktemp("full"))
    jobs.build_organized(spark, tables, full, P.CONFORMED_SOURCES)
    expected = ST.resume_conform(spark, full)
    stopped = str(tmp_path_factory.mktemp("stopped"))
    jobs.build_organized(spark, tables, stopped, P.CONFORMED_SOURCES)
    for n in (3, 5):
        with pytest.raises(ST.StopRequested):
            ST.resume_conform(spark, stopped, stop_after_batches=n)
    # Simulate a half-written batch: junk rows in a month not yet completed.
    junk = ST.read_conformed(spark, full, "Austin", 2018, 12).limit(2).drop("city", "yr", "mon")
    junk.toPandas().to_parquet(f"{stopped}/junk.parquet")
    os.makedirs(f"{stopped}/conformed/city=Austin/yr=2018/mon=12", exist_ok=True)
    os.replace(f"{stopped}/junk.parquet", f"{stopped}/conformed/city=Austin/yr=2018/mon=12/part-junk.parquet")
    final = ST.resume_conform(spark, stopped)
    assert_same_rows(final, expected.toPandas())
    rows_full = ST.conformed_columns(ST.read_conformed(spark, full))
    rows_stopped = ST.conformed_columns(ST.read_conformed(spark, stopped))
    assert rows_full.exceptAll(rows_stopped).count() == 0
    assert rows_stopped.exceptAll(rows_full).count() == 0


def test_available_periods_and_read_period(spark, layers):
    tables, root = layers
    periods = ST.available_periods(spark, root)
    assert periods.where("source = 'san_francisco' AND conformed").count() == 0
    assert periods.where("source = 'chicago' AND NOT conformed").count() == 0
    one_day = ST.read_conformed(spark, root, "Chicago", 2015, 6, 5)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(city" in plan
    assert all(r["timestamp"].day == 5 for r in one_day.collect())


def test_yearly_tables(spark, layers):
    tables, root = layers
    out = {r["table_name"]: r for r in ST.publish_yearly_tables(spark, root).collect()}
    per_year = {(r["city"], r["yr"]): r["n"] for r in ST.read_conformed(spark, root)
                .groupBy("city", "yr").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(out) == 2 * len(per_year)
    for (city, yr), n in per_year.items():
        key = f"{city.lower().replace(' ', '_')}_{yr}"
        assert out[f"{key}_ext"]["rows"] == n and out[f"{key}_part"]["rows"] == n
        assert spark.catalog.getTable(f"{key}_part").tableType == "MANAGED"


def test_refresh_twice_changes_nothing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = {r["layer"]: r["rows"] for r in jobs.refresh_marts_end_to_end(spark, tables).collect()}
    root = jobs.current_layers(spark, tables)
    monthly_1 = spark.table("monthly_summary_mart").toPandas()
    conformed_1 = ST.conformed_columns(ST.read_conformed(spark, root)).toPandas()
    second = {r["layer"]: r["rows"] for r in jobs.refresh_marts_end_to_end(spark, tables).collect()}
    assert first == second
    assert_same_rows(spark.table("monthly_summary_mart"), monthly_1)
    assert_same_rows(ST.conformed_columns(ST.read_conformed(spark, root)), conformed_1)
    assert first["detail"] == jobs.staged_incidents(spark, tables).where("city = 'Chicago'").count()
