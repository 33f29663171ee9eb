"""Converted rows to organized rows.

Organizing parses the date text of every row into a wall-clock
``timestamp`` and tags it with its partition: source, event year ``yr`` and
month ``mon`` of that timestamp (never the publisher's own year column).
Rows with NULL date text are dropped; rows whose text is not a valid date
in the source's pattern are rejected into a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.profiles import LINEAGE_COLUMN, SourceProfile

PARTITION_COLUMNS = ("source", "yr", "mon")


def with_event_time(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Raw rows plus the parsed ``timestamp`` (NULL when missing or invalid).

    The parse is produced by a generator (``inline`` of a one-element
    array) rather than a projection.  Filters on a generator's output stay
    above it, so the date text is parsed exactly once per row; with a plain
    projection the optimizer would inline the parse into every pushed-down
    filter (validity, staged years, periods) and evaluate it several times.
    """
    parsed = F.struct(profile.event_time().alias("timestamp"))
    return raw.select("*", F.inline(F.array(parsed)))


def organized_or_rejected(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """All rows with date text, in one pass: raw columns, the date text
    replaced by ``timestamp``, plus ``source``, ``yr`` and ``mon``.  Text that
    is not a valid date stays in ``rejected_date``, without a period."""
    text = F.col(profile.date_column)
    return (with_event_time(raw, profile).where(text.isNotNull())
            .withColumn("rejected_date", F.when(F.col("timestamp").isNull(), text)).drop(profile.date_column)
            .withColumn("source", F.lit(profile.key))
            .withColumn("yr", F.year("timestamp"))
            .withColumn("mon", F.month("timestamp")))


def organized(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Kept rows: all raw columns, the date text replaced by ``timestamp``,
    plus ``source``, ``yr`` and ``mon``."""
    parsed = with_event_time(raw, profile).where(F.col("timestamp").isNotNull())
    return (parsed.drop(profile.date_column)
                  .withColumn("source", F.lit(profile.key))
                  .withColumn("yr", F.year("timestamp"))
                  .withColumn("mon", F.month("timestamp")))


def rejected(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Rows whose date text is present but not a valid date: the quarantine
    holds the source, the file and the bad text."""
    text = F.col(profile.date_column)
    return (raw.where(text.isNotNull() & profile.event_time().isNull())
               .select(F.lit(profile.key).alias("source"),
                       F.col(LINEAGE_COLUMN).alias("source_file"),
                       text.alias("text")))


def event_text_status(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Every row's date text with its parse: ``source, source_file, text, ts,
    valid``.  NULL text is left out."""
    text = F.col(profile.date_column)
    ts = profile.event_time()
    return (raw.where(text.isNotNull())
               .select(F.lit(profile.key).alias("source"),
                       F.col(LINEAGE_COLUMN).alias("source_file"),
                       text.alias("text"),
                       ts.alias("ts"),
                       ts.isNotNull().alias("valid")))


def partition_counts(organized_rows: DataFrame) -> DataFrame:
    """Kept rows per source, event year and month, repeats counted."""
    return (organized_rows.groupBy(*PARTITION_COLUMNS)
                          .agg(F.count(F.lit(1)).alias("rows")))


def layer_counts(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """One row: raw rows, NULL-date rows, rejected rows and kept rows, in a
    single pass."""
    text = F.col(profile.date_column)
    ts = F.col("timestamp")
    return with_event_time(raw.select(profile.date_column), profile).agg(
        F.count(F.lit(1)).alias("converted"),
        F.count_if(text.isNull()).alias("null_date"),
        F.count_if(text.isNotNull() & ts.isNull()).alias("rejected"),
        F.count_if(ts.isNotNull()).alias("organized"),
    ).withColumn("source", F.lit(profile.key))


class InvalidDateError(ValueError):
    """Raised in strict mode when date text does not parse."""


def require_valid_dates(raw: DataFrame, profile: SourceProfile) -> None:
    """Strict mode: raise an error with the number of rejected rows per
    export file (one count per file reaches the Spark driver)."""
    per_file = (rejected(raw, profile).groupBy("source_file").count()
                .orderBy("source_file").collect())
    if per_file:
        detail = ", ".join(f"{r['source_file']}: {r['count']}" for r in per_file)
        raise InvalidDateError(f"{profile.key}: date text that is not a valid "
                               f"{profile.date_pattern!r} date in {detail}")
