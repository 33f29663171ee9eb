"""The two reporting marts built from staged incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import month_start
from blotter.functions.labels import arrest_label, sentinel_to_null
from blotter.operators.incidents_sql import WITH_STAGED

DETAIL_COLUMNS = ("id", "time_stamp", "yr", "mon", "trunc_to_mon", "street",
                  "area", "type", "description", "arrest_status")
MONTHLY_COLUMNS = ("city", "trunc_to_mon", "records", "youngest_victim",
                   "avg_victim_age", "oldest_victim")


def incident_detail_mart(staged: DataFrame, city: str = "Chicago") -> DataFrame:
    """One row per staged row of ``city`` (repeats kept, no limit) with
    period columns and a readable arrest label."""
    ts = F.col("time_stamp")
    return (staged.where(F.col("city") == F.lit(city))
                  .select("id", "time_stamp",
                          F.year(ts).alias("yr"), F.month(ts).alias("mon"),
                          month_start(ts).alias("trunc_to_mon"),
                          "street", "area", "type", "description",
                          arrest_label(F.col("status")).alias("arrest_status")))


def monthly_summary_mart(staged: DataFrame) -> DataFrame:
    """Per city and month: staged rows and the youngest, mean and oldest
    victim age (the 9999 sentinel read as NULL; zero and negative ages
    count).  One shuffle on (city, month) after map-side partial
    aggregation; empty months have no row."""
    age = sentinel_to_null(F.col("victim_age"))
    return (staged.select("city", month_start(F.col("time_stamp")).alias("trunc_to_mon"),
                          age.alias("age"))
                  .groupBy("city", "trunc_to_mon")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.min("age").alias("youngest_victim"),
                       F.avg("age").alias("avg_victim_age"),
                       F.max("age").alias("oldest_victim")))


def preview(mart: DataFrame, order_by=("city", "trunc_to_mon"), n: int = 100) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in a total order."""
    return mart.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


DETAIL_SQL_SELECT = """
SELECT id, time_stamp, CAST(year(time_stamp) AS INTEGER) AS yr,
       CAST(month(time_stamp) AS INTEGER) AS mon,
       CAST(date_trunc('month', time_stamp) AS TIMESTAMP) AS trunc_to_mon,
       street, area, type, description,
       CASE WHEN status = 'true' THEN 'arrested' WHEN status = 'false' THEN 'no arrest' END
         AS arrest_status
FROM staged WHERE city = 'Chicago'"""

INCIDENT_DETAIL_SQL = WITH_STAGED + DETAIL_SQL_SELECT

MONTHLY_SQL_SELECT = """
SELECT city, CAST(date_trunc('month', time_stamp) AS TIMESTAMP) AS trunc_to_mon,
       count(*) AS records,
       min(nullif(victim_age, 9999)) AS youngest_victim,
       avg(nullif(victim_age, 9999)) AS avg_victim_age,
       max(nullif(victim_age, 9999)) AS oldest_victim
FROM staged GROUP BY 1, 2"""

MONTHLY_SUMMARY_SQL = WITH_STAGED + MONTHLY_SQL_SELECT

PREVIEW_SQL = (WITH_STAGED + ", monthly AS (" + MONTHLY_SQL_SELECT + ")\n"
               "SELECT * FROM monthly ORDER BY city, trunc_to_mon LIMIT 100")
