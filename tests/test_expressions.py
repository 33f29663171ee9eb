"""Hand-derived cases for the date and street expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.dates import (AUSTIN_DATE_PATTERN, CHICAGO_DATE_PATTERN,
                                     SAN_FRANCISCO_DATE_PATTERN, month_start,
                                     parse_event_time)
from blotter.functions.labels import arrest_label, boolean_text, sentinel_to_null
from blotter.functions.streets import (fill_missing, street_by_anchor, street_by_position,
                                       street_strip_markers)

# input, by position, by anchor, strip markers  (None = NULL input)
STREET_CASES = [
    ("012XX W MADISON ST", "MADISON ST", "MADISON ST", "MADISON ST"),
    ("1400 W  7TH     ST", "7TH ST", "7TH ST", "7TH ST"),
    ("700 BROADWAY", "700 BROADWAY", "BROADWAY", "BROADWAY"),
    ("VERMONT AV", "VERMONT AV", "AV", "AV"),
    ("100 AVENUE E", "E", "", ""),
    ("6TH ST 200", "200", "", ""),
    ("500 w main st", "main st", "w main st", "w main st"),
    ("5 S N ST", "N ST", "N ST", "N ST"),
    ("1200 N IH 35 SVRD SB", "IH 35 SVRD SB", "IH 35 SVRD SB", "IH 35"),
    ("IH 35 NB", "NB", "NB", ""),
    ("10 EBONY LN", "LN", "EBONY LN", "LN"),
    ("", "", "", ""),
    ("   ", "   ", "", ""),
    ("\tONE\t", "\tONE\t", "ONE", "ONE"),
    (None, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
]


def test_street_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in STREET_CASES], "a string")
    filled = fill_missing(F.col("a"))
    got = df.select(street_by_position(filled).alias("p"), street_by_anchor(filled).alias("b"),
                    street_strip_markers(filled).alias("c")).collect()
    for case, row in zip(STREET_CASES, got):
        assert (row["p"], row["b"], row["c"]) == case[1:], case[0]


DATE_CASES = [
    ("01/01/2001 12:00:00 AM", CHICAGO_DATE_PATTERN, dt.datetime(2001, 1, 1, 0, 0)),
    ("01/01/2001 12:00:00 PM", CHICAGO_DATE_PATTERN, dt.datetime(2001, 1, 1, 12, 0)),
    ("03/14/2021 02:30:00 AM", CHICAGO_DATE_PATTERN, dt.datetime(2021, 3, 14, 2, 30)),
    ("02/30/2001 01:00:00 PM", CHICAGO_DATE_PATTERN, None),
    ("11-20/2006 12:30:00 AM", CHICAGO_DATE_PATTERN, None),
    (" 01/01/2001 12:00:00 PM", CHICAGO_DATE_PATTERN, None),
    ("1-Jan-15", AUSTIN_DATE_PATTERN, dt.datetime(2015, 1, 1)),
    ("31-DEC-18", AUSTIN_DATE_PATTERN, dt.datetime(2018, 12, 31)),
    ("29-Feb-15", AUSTIN_DATE_PATTERN, None),
    ("03/04/2015", SAN_FRANCISCO_DATE_PATTERN, dt.datetime(2015, 3, 4)),
    (None, SAN_FRANCISCO_DATE_PATTERN, None),
]


@pytest.mark.parametrize("text,pattern,expected", DATE_CASES)
def test_parse_event_time(spark, text, pattern, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_event_time(F.col("t"), pattern).alias("ts")).first()["ts"]
    assert got == expected


def test_parse_is_wall_clock_in_any_session_zone(spark):
    df = spark.createDataFrame([("03/14/2021 02:30:00 AM",)], "t string")
    got = df.select(parse_event_time(F.col("t"), CHICAGO_DATE_PATTERN).alias("ts"),
                    month_start(parse_event_time(F.col("t"), CHICAGO_DATE_PATTERN)).alias("m")).first()
    assert got["ts"] == dt.datetime(2021, 3, 14, 2, 30)
    assert got["m"] == dt.datetime(2021, 3, 1)


def test_labels(spark):
    df = spark.createDataFrame([(True, 20), (False, 9999), (None, 0)], "a boolean, age int")
    got = df.select(arrest_label(boolean_text(F.col("a"))).alias("l"),
                    sentinel_to_null(F.col("age")).alias("age")).collect()
    assert [(r["l"], r["age"]) for r in got] == [("arrested", 20), ("no arrest", None), (None, 0)]


def test_whole_token_marker_option(spark):
    from blotter.functions.streets import street_strip_marker_tokens
    df = spark.createDataFrame([("10 EBONY LN",), ("1200 N IH 35 SVRD SB",), ("IH 35 NB",)], "a string")
    got = [r[0] for r in df.select(street_strip_marker_tokens(F.col("a"))).collect()]
    assert got == ["EBONY LN", "IH 35", ""]
