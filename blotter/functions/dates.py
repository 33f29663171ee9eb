"""Date and period expressions.

Publishers write event times as zone-less wall-clock text.  They are parsed
with Spark's strict datetime patterns (an impossible day such as 02/30 or a
wrong separator gives NULL, the whole text must match, month names match in
any case, ``yy`` means 2000-2099) and kept as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime patterns of the publishers' date text.
CHICAGO_DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"
LOS_ANGELES_DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"
AUSTIN_DATE_PATTERN = "d-MMM-yy"
SAN_FRANCISCO_DATE_PATTERN = "MM/dd/yyyy"


def parse_event_time(text: Column, pattern: str) -> Column:
    """Wall-clock ``timestamp_ntz`` of ``text`` in ``pattern``; NULL when the
    text is NULL or not an existing date in the pattern."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month, as ``timestamp_ntz``.

    Truncates through ``date`` so the result never depends on the session
    time zone."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return ts.cast("date")


def period_key(ts: Column) -> Column:
    """The ``YYYY/MM`` key of a timestamp's month."""
    return F.date_format(ts, "yyyy/MM")


def iso_weekday(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(ts) + 1
