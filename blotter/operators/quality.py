"""Data-quality checks: uniqueness, NULL counts, declared tests and
reconciliation of row counts between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.incidents_sql import WITH_CONFORMED


def _rows():
    return F.count(F.lit(1))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their
    count.  Partial aggregation collapses a hot value before the shuffle."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value"))
              .agg(_rows().alias("occurrences"))
              .where(F.col("occurrences") > 1))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULLs of every column, from one aggregate pass, returned
    long: one row per column (empty text is not NULL)."""
    cols = df.columns
    aggs = [_rows().alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return (wide.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("p"))
                .select(F.lit(table_name).alias("table_name"), F.col("p.column_name"),
                        "rows", F.col("p.nulls")))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Number of rows where ``column`` is NULL, as a one-row frame; no row
    when there are none (the test passes)."""
    return (df.agg(F.count_if(F.col(column).isNull()).alias("occurrences"))
              .where(F.col("occurrences") > 0))


def declared_test_failures(staged: DataFrame, monthly: DataFrame) -> DataFrame:
    """Failures of the declared tests: unique ids on staged Austin and Los
    Angeles rows, non-NULL Los Angeles ids and non-NULL month in the
    monthly mart.  Passing tests give no rows."""
    def unique(city: str, model: str) -> DataFrame:
        rows = staged.where(F.col("city") == city)
        return repeated_values(rows, "id").select(
            F.lit(model).alias("model"), F.lit("id").alias("column_name"),
            F.lit("unique").alias("test"), F.col("value").cast("string").alias("value"),
            "occurrences")

    def not_null(df: DataFrame, model: str, column: str) -> DataFrame:
        return null_rows(df, column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit("not_null").alias("test"), F.lit(None).cast("string").alias("value"),
            "occurrences")

    la = staged.where(F.col("city") == "Los Angeles")
    return (unique("Austin", "stg_austin")
            .unionByName(unique("Los Angeles", "stg_los_angeles"))
            .unionByName(not_null(la, "stg_los_angeles", "id"))
            .unionByName(not_null(monthly, "monthly", "trunc_to_mon")))


PROFILED_COLUMNS = ("id", "city", "street", "type", "description", "status", "area", "victim_age")

# Values that mean "missing" without being NULL, per column.
SENTINELS = {"street": "UNKNOWN", "victim_age": "9999"}


def column_profile(conformed: DataFrame) -> DataFrame:
    """Per city, event year and column: rows, NULLs, sentinel values, empty
    strings and exact distinct non-NULL values.  Values are unpivoted to
    text, reduced to one row per distinct value (combining map-side), then
    summed per column, which is how an exact distinct count scales."""
    long = (conformed.select(F.col("city").alias("group_city"), F.year("timestamp").alias("yr"),
                             *[F.col(c).cast("string").alias(c) for c in PROFILED_COLUMNS])
                     .unpivot(["group_city", "yr"], list(PROFILED_COLUMNS), "column_name", "value")
                     .withColumnRenamed("group_city", "city"))
    per_value = long.groupBy("city", "yr", "column_name", "value").agg(_rows().alias("n"))
    sentinel = F.lit(False)
    for column, value in SENTINELS.items():
        sentinel = sentinel | ((F.col("column_name") == column) & (F.col("value") == value))
    return (per_value.groupBy("city", "yr", "column_name")
                     .agg(F.sum("n").alias("rows"),
                          F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                          F.sum(F.when(sentinel, F.col("n")).otherwise(0)).alias("sentinels"),
                          F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
                          F.count("value").alias("distinct_values")))


def _profile_select(column: str) -> str:
    return (f"SELECT city, CAST(year(\"timestamp\") AS INTEGER) AS yr, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS value FROM conformed")


NULL_PROFILE_SQL = WITH_CONFORMED + """, long AS (
""" + "\nUNION ALL ".join(_profile_select(c) for c in PROFILED_COLUMNS) + """)
SELECT city, yr, column_name, count(*) AS "rows",
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE (column_name = 'street' AND value = 'UNKNOWN')
                           OR (column_name = 'victim_age' AND value = '9999')) AS sentinels,
       count(*) FILTER (WHERE value = '') AS empties,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY ALL"""
