"""Arrest history, near repeats and late rows against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators.arrest_history import ArrestHistory
from blotter.operators.near_repeats import in_reached_blocks, near_repeats
from blotter.plans.source_reports import late_row_impact

START = dt.datetime(2015, 12, 1)


def _periods(rows):
    versions = defaultdict(dict)
    for file, key, updated, arrest in rows:
        if key is not None and updated is not None:
            rank = (file, {True: 2, False: 1, None: 0}[arrest])
            versions[key][updated] = max(versions[key].get(updated, ("", 0)), rank)
    out = []
    for key, found in versions.items():
        runs = []
        for updated, (_, flag) in sorted(found.items()):
            if runs and runs[-1][1] == flag:
                runs[-1][2] += 1
            else:
                runs.append([updated, flag, 1])
        ends = [r[0] for r in runs[1:]] + [None]
        out += [(key, a, end, {2: True, 1: False, 0: None}[f], n) for (a, f, n), end in zip(runs, ends)]
    return sorted(out, key=str)


def test_arrest_history_in_any_order(spark, scratch):
    rng = random.Random(1)
    # Made up for the test: versions of few reports in four files.
    rows = [(f"f/{rng.randrange(4)}", rng.choice([1, 2, 3, 4, None]), rng.choice([None, *(START + dt.timedelta(d) for d in range(9))]),
             rng.choice([True, False, None])) for _ in range(200)]
    reports = spark.createDataFrame(rows, "source_file string, id bigint, updated_on timestamp_ntz, arrest boolean")
    history = ArrestHistory(spark, f"{scratch}/a")
    assert history.periods().count() == 0
    for files in (["f/3"], ["f/0", "f/2"], ["f/3"], ["f/1"]):
        history.add(reports.where(F.col("source_file").isin(files)))
    assert sorted(map(tuple, history.periods().collect()), key=str) == _periods(rows)


def test_near_repeats_equal_all_pairs(spark):
    rng = random.Random(3)
    # Made up for the test: a crowded place, cell borders, limits hit exactly, ties and missing places.
    spots = [(0.0, 0.0), (0.0, 0.0), (1000.0, 0.0), (707.2, 707.0), (600.0, 800.0), (600.0, 800.1), (-999.0, 3.0), (5000.0, 5000.0), (None, 1.0),
             (float("nan"), 1.0), (float("inf"), 1.0)]
    rows = [(START + dt.timedelta(hours=rng.choice([0, 336, 337, rng.randrange(3000)])), rng.choice(["A", "B", None]), *rng.choice(spots)) for _ in range(260)]
    rows += [(START + dt.timedelta(days=200), "far", 0.0, 0.0), (START + dt.timedelta(days=214), "far", 600.0, 800.0)]
    found = near_repeats(spark.createDataFrame(rows, "timestamp timestamp_ntz, primary_type string, x_coordinate float, y_coordinate float"))
    kept = {(t, k, float(np.float32(x)), float(np.float32(y))) for t, k, x, y in rows if x is not None and abs(x) < float("inf")}
    expected = defaultdict(lambda: [0, 0])
    for t, k, x, y in kept:
        near = any(k == k2 and dt.timedelta(0) < t - t2 <= dt.timedelta(14) and (x - x2) ** 2 + (y - y2) ** 2 <= 1e6 for t2, k2, x2, y2 in kept)
        expected[k, t.year][0] += 1
        expected[k, t.year][1] += near
    assert {(r.primary_type, r.yr): [r.offenses, r.near_repeats] for r in found.collect()} == expected
    assert expected["far", 2016] == [2, 1]


def test_offenses_are_sent_to_few_blocks(spark):
    places = spark.range(4000).selectExpr("id * 7919 % 20011 + 0.5D AS x", "id * 104729 % 30011 - 9000.5D AS y", "id * 1299709 % 5003 AS t")
    sent = in_reached_blocks(places, [("x", 10, 10, 20), ("y", 10, 10, 20), ("t", 7, 0, 14)])
    each = [r.n for r in sent.groupBy("x", "y", "t").agg(F.count("*").alias("n")).collect()]
    assert len(each) == 4000 and max(each) <= 8
    assert sent.where("x_block * 20 > x + 10 OR (x_block + 1) * 20 <= x - 10 OR t_block * 14 > t OR (t_block + 1) * 14 <= t - 7").count() == 0


def test_late_rows(spark):
    rows = [("c/x_2015_a", 1, START), ("c/x_2016", 1, START), ("c/x_2016", 2, START), ("2016/none", 3, START), ("c/12345_2016", 4, START),
            ("c/2016", 5, dt.datetime(2016, 1, 1)), ("c/2016", 6, dt.datetime(1999, 1, 1))]
    organized = spark.createDataFrame(rows, "source_file string, id int, timestamp timestamp_ntz")
    found = {r.month: (r.records, r.late_records) for r in late_row_impact(organized, P.CHICAGO).collect()}
    assert found == {START: (4, 2), dt.datetime(2016, 1, 1): (1, 0)}
