"""Lasting layers follow export files that arrive, change and go."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.plans import marts, refresh
from blotter.plans import storage as ST
from blotter.sources.reports import read_source
from frames import assert_same_rows

SOURCES = (P.CHICAGO, P.AUSTIN)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [(p, read_source(spark, f"{data_root}/sf0.001", p).where("source_file RLIKE '201[5-7]'")) for p in SOURCES]


def _without(tables, year):
    return [(p, raw.where(~F.col("source_file").contains(year))) for p, raw in tables]


def _files(root, part="conformed"):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/{part}/**/*.parquet", recursive=True)}


def _assert_fresh(spark, root, tables):
    """The layers are those of a build from the given rows alone."""
    fresh = [C.conform(O.organized(raw, p), p) for p, raw in tables]
    rows = fresh[0].unionByName(fresh[1])
    assert_same_rows(ST.conformed_columns(ST.read_conformed(spark, root)), rows.toPandas())
    assert_same_rows(refresh.read_monthly_mart(spark, root), marts.monthly_summary_mart(C.stage(rows)).toPandas())
    rejected = sum(O.rejected(raw, p).count() for p, raw in tables)
    assert ST.read_quarantine(spark, root).count() == rejected


def test_deliveries(spark, tables, scratch):
    first = _without(tables, "2016")
    refresh.refresh_layers(spark, scratch, first)
    _assert_fresh(spark, scratch, first)
    before = _files(scratch)
    changes = refresh.refresh_with_changes(spark, scratch, tables).collect()
    _assert_fresh(spark, scratch, tables)
    same = [r for r in changes if r.change == "same"]
    assert same and {r.change for r in changes} == {"same", "new", "grown"}
    after = _files(scratch)
    for r in same:
        part = f"/city={r.city}/yr={r.month.year}/mon={r.month.month}/"
        assert {f: t for f, t in before.items() if part in f} == {f: t for f, t in after.items() if part in f}

    # Nothing new: nothing is written.
    everything = _files(scratch, "*")
    assert not refresh.refresh_layers(spark, scratch, tables)
    assert _files(scratch, "*") == everything

    # A withdrawn delivery takes its months along.
    refresh.refresh_layers(spark, scratch, first)
    _assert_fresh(spark, scratch, first)


@pytest.mark.parametrize("step", ["write_organized", "write_partitioned", "clear_months"])
def test_a_stopped_refresh_is_made_good(spark, tables, scratch, monkeypatch, step):
    refresh.refresh_layers(spark, scratch, _without(tables, "2016"))
    calls, real = [], getattr(ST, step)

    def stop_at_second(*args, **kwargs):
        calls.append(step)
        if len(calls) == (1 if step == "clear_months" else 2):
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(ST, step, stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_layers(spark, scratch, tables)
    monkeypatch.undo()
    # The next refresh meets yet another set of files.
    last = _without(tables, "2015")
    refresh.refresh_layers(spark, scratch, last)
    _assert_fresh(spark, scratch, last)
