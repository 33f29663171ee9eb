"""Stored layers follow their input, and odd exports are read whole.

All rows here are made up for the tests or taken from the small tables."""

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import profiles as P
from blotter.sources import manifest
from blotter.sources.reports import read_source


def _write_tables(spark, source_dir, out, keep):
    for p in P.ALL_SOURCES:
        rows = read_source(spark, source_dir, p)
        (rows.where(keep) if p is P.CHICAGO else rows.limit(50)).write.mode("overwrite").parquet(f"{out}/{p.table}.parquet")


def test_layers_follow_added_and_removed_rows(spark, data_root, scratch):
    small, date = f"{data_root}/sf0.001", F.col("date")

    def june_rows():
        return jobs.read_period(spark, scratch, "Chicago", 2015, 6).count()

    _write_tables(spark, small, scratch, date.rlike("^0[56]/../2015"))
    before = june_rows()
    assert before > 0
    _write_tables(spark, small, scratch, date.rlike("^05/../2015"))
    assert june_rows() == 0
    _write_tables(spark, small, scratch, date.rlike("^0[67]/../2015"))
    assert june_rows() == before


def test_an_unfinished_build_is_not_used(spark, data_root, scratch):
    _write_tables(spark, f"{data_root}/sf0.001", scratch, F.col("date").rlike("2015"))
    root = jobs.layer_root(spark, scratch, "shared")
    jobs.build_organized(spark, scratch, root, [P.CHICAGO])
    jobs.build_conformed(spark, root, [P.CHICAGO])
    cities = {r.city for r in jobs.stage_incidents(spark, scratch).select("city").distinct().collect()}
    assert {"Chicago", "Los Angeles", "Austin"} >= cities and len(cities) > 1


@pytest.mark.parametrize("title", ["Crimes", "  Crimes with outer spaces "])
def test_manifest_is_replaced_whole(spark, scratch, title):
    columns = "city string, dataset string, result_id string, homepage_url string, download_url string"
    both = spark.createDataFrame([("Austin", title, "a", "h", "d"), ("Chicago", title, "b", "h", "d")], columns)
    assert manifest.round_trip(spark, both, scratch).count() == 2
    rows = manifest.round_trip(spark, both.where("city = 'Austin'"), scratch).collect()
    assert [r.dataset for r in rows] == [title]
