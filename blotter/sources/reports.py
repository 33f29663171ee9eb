"""Readers for the typed report tables and the stored organized layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from blotter.profiles import ALL_SOURCES, SourceProfile


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One typed table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_source(spark: SparkSession, tables_dir: str, profile: SourceProfile) -> DataFrame:
    """The converted rows of one publisher."""
    return read_table(spark, tables_dir, profile.table)


def read_sources(spark: SparkSession, tables_dir: str,
                 profiles=ALL_SOURCES) -> dict[str, DataFrame]:
    return {p.key: read_source(spark, tables_dir, p) for p in profiles}


def union_all(frames) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))
