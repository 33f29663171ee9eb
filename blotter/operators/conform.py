"""Organized rows to the shared nine-column incident schema, and staging.

Exact repeats are removed on the wide organized row (every column but the
file lineage) *before* projection, so two reports that differ only in a
column the conformed schema drops both survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.organize import PARTITION_COLUMNS
from blotter.profiles import (CONFORMED_COLUMNS, CONFORMED_SOURCES, EXTRA_COLUMNS,
                              LINEAGE_COLUMN, STAGED_COLUMNS, SourceProfile)


class NoConformMappingError(ValueError):
    """Raised when a source without a column mapping is asked to conform."""


def content_columns(df: DataFrame) -> list[str]:
    """Columns that make two rows the same report: all but the file lineage
    and the partition tags (which are functions of the timestamp)."""
    skip = {LINEAGE_COLUMN, *PARTITION_COLUMNS}
    return [c for c in df.columns if c not in skip]


def distinct_reports(df: DataFrame) -> DataFrame:
    """Rows equal in every column except the file lineage count once
    (NULL equals NULL).  Map-side partial aggregation collapses repeats
    before the shuffle."""
    return df.select(*content_columns(df)).distinct()


def distinct_with_lineage(df: DataFrame) -> DataFrame:
    """Distinct reports keeping a ``source_file`` from one of the copies (the
    smallest path, so the choice is repeatable)."""
    keys = content_columns(df)
    return df.groupBy(*keys).agg(F.min(LINEAGE_COLUMN).alias(LINEAGE_COLUMN))


def _require_mapping(profile: SourceProfile) -> None:
    if not profile.conformable():
        raise NoConformMappingError(
            f"source {profile.key!r} has no conformed column mapping; "
            "supply one in its profile before conforming it")


def conformed_projection(profile: SourceProfile) -> list[Column]:
    _require_mapping(profile)
    m = profile.mapping
    return [
        m["id"]().cast("string").alias("id"),
        F.col("timestamp").alias("timestamp"),
        F.lit(profile.city).alias("city"),
        m["street"]().alias("street"),
        m["type"]().cast("string").alias("type"),
        m["description"]().cast("string").alias("description"),
        m["status"]().cast("string").alias("status"),
        m["area"]().cast("string").alias("area"),
        m["victim_age"]().cast("int").alias("victim_age"),
    ]


def extra_projection(profile: SourceProfile) -> list[Column]:
    """The extra columns, NULL where the source has none."""
    return [(F.col(profile.extra[name]) if name in profile.extra else F.lit(None)).cast(kind).alias(name)
            for name, kind in EXTRA_COLUMNS.items()]


def conform(organized_rows: DataFrame, profile: SourceProfile, extra: bool = False) -> DataFrame:
    """Distinct organized rows of one source in the conformed schema; with
    ``extra``, place, coordinates, domestic flag, weapon and victim follow."""
    _require_mapping(profile)
    columns = conformed_projection(profile) + (extra_projection(profile) if extra else [])
    return distinct_reports(organized_rows).select(*columns)


def with_period(conformed: DataFrame) -> DataFrame:
    """Conformed rows plus their ``yr`` and ``mon`` storage partition."""
    return (conformed.withColumn("yr", F.year("timestamp"))
                     .withColumn("mon", F.month("timestamp")))


def staged_year_filter(profiles=CONFORMED_SOURCES, city_col: str = "city",
                       ts_col: str = "timestamp") -> Column:
    """True for rows whose event year is in their city's staged range."""
    cond = F.lit(False)
    for p in profiles:
        if p.staged_years is None:
            continue
        lo, hi = p.staged_years
        cond = cond | ((F.col(city_col) == F.lit(p.city))
                       & F.year(ts_col).between(lo, hi))
    return cond


def stage(conformed: DataFrame, profiles=CONFORMED_SOURCES) -> DataFrame:
    """The staged view: configured years only, ``timestamp`` published as
    ``time_stamp``, ``type`` and ``description`` lower-cased (not trimmed),
    identifiers as text."""
    return (conformed.where(staged_year_filter(profiles))
                     .select(F.col("id").cast("string").alias("id"),
                             F.col("timestamp").alias("time_stamp"),
                             "city", "street",
                             F.lower("type").alias("type"),
                             F.lower("description").alias("description"),
                             F.col("status").cast("string").alias("status"),
                             F.col("area").cast("string").alias("area"),
                             F.col("victim_age").cast("int").alias("victim_age")))


def select_conformed(df: DataFrame) -> DataFrame:
    """Just the nine conformed columns, in order."""
    return df.select(*CONFORMED_COLUMNS)


def select_staged(df: DataFrame) -> DataFrame:
    """Just the nine staged columns, in order."""
    return df.select(*STAGED_COLUMNS)
