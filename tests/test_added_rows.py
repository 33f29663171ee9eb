"""A city added by mapping, repaired rows, and marts released after tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.functions.streets import street_after
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.operators.added_city import MissingColumnsError, mapped_source
from blotter.plans import refresh, releases, replay
from blotter.plans import storage as ST
from blotter.sources.reports import read_source
from frames import assert_same_rows


def _exports(spark, data_root, profile, years):
    return read_source(spark, f"{data_root}/sf0.001", profile).where(F.col("source_file").rlike(years))


def test_repaired_rows_return(spark, data_root, scratch):
    raw = _exports(spark, data_root, P.CHICAGO, "201[5-6]")
    # Made up for the test: an export with dates that can be repaired, one equal to a good row, and one that cannot.
    good = raw.where("date LIKE '0_/%'").limit(3).withColumn("source_file", F.lit("x_2016"))
    dashed = good.withColumn("date", F.replace("date", F.lit("/"), F.lit("-")))
    moved = dashed.limit(1).withColumn("date", F.lit("02-03-2016 01:00:00 PM"))
    raw = raw.union(dashed).union(moved).union(moved.withColumn("source_file", F.lit("y_2016")))
    raw = raw.union(moved.withColumn("date", F.lit("02-31-2016 01:00:00 PM")))
    path = f"{scratch}/raw"
    raw.write.parquet(path)
    raw = spark.read.parquet(path)
    root = f"{scratch}/layers"
    refresh.refresh_layers(spark, root, [(P.CHICAGO, raw)])
    kept_out = O.rejected(raw, P.CHICAGO).where(F.col("text").rlike("31-2016"))
    found = replay.replay_rejected(spark, root, (P.CHICAGO,)).first()
    mended = raw.withColumn("date", F.replace("date", F.lit("-"), F.lit("/")))
    expected = C.conform(O.organized(mended, P.CHICAGO), P.CHICAGO)
    assert_same_rows(ST.conformed_columns(ST.read_conformed(spark, root)), expected.toPandas())
    assert found.rejected == O.rejected(raw, P.CHICAGO).count() and found.repaired >= 5
    assert 1 <= found.rows_after - found.rows_before <= found.repaired
    left = ST.read_quarantine(spark, root)
    assert left.count() == found.rejected - found.repaired and kept_out.exceptAll(left).count() == 0
    again = replay.replay_rejected(spark, root, (P.CHICAGO,)).first()
    assert (again.rejected, again.repaired, again.rows_after) == (left.count(), 0, found.rows_after)


def test_added_city(spark, data_root, scratch):
    raw = read_source(spark, f"{data_root}/sf0.001", P.SAN_FRANCISCO).where("date LIKE '%/2015'")
    columns = {"id": "pdid", "type": "category"}
    with pytest.raises(MissingColumnsError, match="no column nowhere, which"):
        mapped_source(P.SAN_FRANCISCO, raw, columns | {"area": "nowhere"}, "address", street_after("/"), (2015, 2015))
    added = mapped_source(P.SAN_FRANCISCO, raw, columns, "address", street_after(" Block of "), (2015, 2015))
    austin = _exports(spark, data_root, P.AUSTIN, "2015")
    refresh.refresh_layers(spark, scratch, [(added, raw), (P.AUSTIN, austin)])
    stored = ST.conformed_columns(ST.read_conformed(spark, scratch))
    assert_same_rows(stored.where("city = 'Austin'"), C.conform(O.organized(austin, P.AUSTIN), P.AUSTIN).toPandas())
    city = stored.where("city = 'San Francisco'")
    assert city.count() == raw.drop("source_file").distinct().count()
    assert city.where("street LIKE '% Block of %' OR victim_age <> 9999 OR area IS NOT NULL").count() == 0
    monthly = refresh.read_monthly_mart(spark, scratch).where("city = 'San Francisco'")
    assert monthly.agg(F.sum("records")).first()[0] == city.count()


def test_street_after(spark):
    texts = ["1 Block of A Block of B", "A / B", " Block of ", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(street_after(" Block of ")(F.col("t"))).collect()
    assert [r[0] for r in found] == ["A Block of B", "A / B", "", None]


def test_marts_wait_for_their_tests(spark, scratch):
    # Made up for the test: a repeated id fails the tests of the monthly mart.
    row = ("7", dt.datetime(2015, 1, 2), "Los Angeles", "A ST", "t", "d", "s", "1", 30)
    chicago = ("8", dt.datetime(2015, 1, 2), "Chicago", "A ST", "t", "d", "true", "1", 9999)
    ddl = "id string, time_stamp timestamp_ntz, city string, street string, type string, description string, status string, area string, victim_age int"
    names = {"monthly": "released_monthly_test", "detail": "released_detail_test"}

    def release(rows, **options):
        staged = spark.createDataFrame(rows, ddl)
        return {r.mart: tuple(r)[1:] for r in releases.release_marts(spark, staged, scratch, names, **options).collect()}

    assert release([row, chicago], tested=False) == {"monthly": (0, True, 2), "detail": (0, True, 1)}
    assert release([row, row, chicago, chicago]) == {"monthly": (1, False, 2), "detail": (0, True, 2)}
    assert release([row, chicago, chicago]) == {"monthly": (0, True, 3), "detail": (0, True, 2)}
