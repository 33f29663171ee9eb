"""Streams over files written by the test equal the batch jobs, survive a
restart from their checkpoint, and never drop late rows."""

from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.operators.versions import merge
from blotter.plans import reports
from blotter.streaming import incidents as S

CHI_DDL = ("source_file string, id bigint, case_number string, date string, block string, "
           "primary_type string, description string, arrest boolean, beat string, "
           "updated_on timestamp_ntz")


def batches(spark):
    """Three arrivals of invented Chicago rows: a repeat across batches, a
    row dated years before the others, a bad date and a NULL date."""
    import datetime as dt
    t = dt.datetime(2019, 1, 1)
    return [
        [("f1", 1, "HA1", "01/02/2015 10:00:00 AM", "012XX W A ST", "THEFT", "X", True, "0111", t),
         ("f1", 2, "HA2", "01/03/2015 10:00:00 AM", "012XX W A ST", "THEFT", "X", False, "0111", t)],
        [("f2", 1, "HA1", "01/02/2015 10:00:00 AM", "012XX W A ST", "THEFT", "X", True, "0111",
          dt.datetime(2020, 1, 1)),
         ("f2", 3, "HA3", "02/30/2015 10:00:00 AM", "X", "THEFT", "X", None, "0111", t),
         ("f2", 4, "HA4", None, "X", "THEFT", "X", None, "0111", t)],
        [("f3", 1, "HA1", "01/02/2015 10:00:00 AM", "012XX W A ST", "THEFT", "X", True, "0111", t),
         ("f3", 5, "HA5", "06/01/2003 10:00:00 AM", None, "BATTERY", "Y", None, "0222", t)],
    ]


def land(spark, folder, rows, i):
    spark.createDataFrame(rows, CHI_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{i}")


def test_conform_stream_restarts_and_matches_batch(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], CHI_DDL).schema
    all_rows = []
    for i, rows in enumerate(batches(spark)):
        all_rows += rows
        land(spark, landing, rows, i)
        # A fresh run each time: restarts from the checkpoint.
        S.conform_stream(spark, P.CHICAGO, f"{landing}/*", schema, out, ckpt)
    streamed = S.read_stream_conformed(spark, out)
    batch = C.conform(O.organized(spark.createDataFrame(all_rows, CHI_DDL), P.CHICAGO), P.CHICAGO)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r["text"] for r in quarantine] == ["02/30/2015 10:00:00 AM"]


def test_monthly_counts_stream_counts_late_rows(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], CHI_DDL).schema
    all_rows = []
    for i, rows in enumerate(batches(spark)):
        all_rows += rows
        land(spark, landing, rows, i)
        S.monthly_counts_stream(spark, P.CHICAGO, f"{landing}/*", schema, table, ckpt)
    got = {(r["city"], r["month"].year, r["month"].month): r["records"]
           for r in S.read_monthly_counts(spark, table).collect()}
    staged = C.stage(C.conform(O.organized(spark.createDataFrame(all_rows, CHI_DDL), P.CHICAGO),
                               P.CHICAGO))
    exp = {(r["city"], r["yr"], r["mon"]): r["records"]
           for r in reports.counts_per_month(staged).collect()}
    assert got == exp and got[("Chicago", 2003, 6)] == 1


def test_version_stream_replay_changes_nothing(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], CHI_DDL).schema
    all_rows = []
    for i, rows in enumerate(batches(spark)):
        all_rows += rows
        land(spark, landing, rows, i)
    table = S.version_stream(spark, f"{landing}/*", schema, f"{scratch}/t", ckpt)
    table.merge(spark.createDataFrame(batches(spark)[0], CHI_DDL))
    expected = merge(None, spark.createDataFrame(all_rows, CHI_DDL))
    got = table.read()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where(F.col("id") == 1).first()["source_file"] == "f2"
