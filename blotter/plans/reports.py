"""Report queries over staged incidents and the marts.

Every report is a grouped aggregate (partial aggregation map-side, one
shuffle on a low-cardinality key) optionally followed by a window over the
already-aggregated rows, which are small: at most one row per city and
month, year, day or street.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import day_of, iso_weekday, month_start
from blotter.functions.labels import AGE_SENTINEL
from blotter.functions.streets import MISSING_STREET
from blotter.operators.incidents_sql import WITH_CONFORMED, WITH_STAGED
from blotter.plans.marts import DETAIL_SQL_SELECT, MONTHLY_SQL_SELECT


def _rows():
    return F.count(F.lit(1))


def _month_index(ts_col: str = "trunc_to_mon"):
    """Months since year 0, so calendar-month windows can use ranges."""
    return F.year(ts_col) * 12 + F.month(ts_col)


# -- counts -----------------------------------------------------------------

def counts_per_year(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("city", F.year("time_stamp").alias("yr"))
                  .agg(_rows().alias("records")))


def counts_per_month(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("city", F.year("time_stamp").alias("yr"),
                           F.month("time_stamp").alias("mon"))
                  .agg(_rows().alias("records")))


def count_by_day_of_month(conformed: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return (conformed.groupBy("city", F.year(ts).alias("yr"), F.month(ts).alias("mon"),
                              F.dayofmonth(ts).alias("dom"))
                     .agg(_rows().alias("records")))


def day_hour_trend(staged: DataFrame) -> DataFrame:
    ts = F.col("time_stamp")
    return (staged.groupBy("city", iso_weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
                  .agg(_rows().alias("records")))


def busiest_days(conformed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` dates with the most rows per city, ties to the earlier date."""
    per_day = (conformed.groupBy("city", day_of(F.col("timestamp")).alias("day"))
                        .agg(_rows().alias("records")))
    w = Window.partitionBy("city").orderBy(F.col("records").desc(), F.col("day").asc())
    return (per_day.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= k)
                   .select("city", "rank", "day", "records"))


# -- breakdowns ---------------------------------------------------------------

def breakdown_by_area(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("city", F.year("time_stamp").alias("yr"), "area")
                  .agg(_rows().alias("records")))


def breakdown_by_type(staged: DataFrame) -> DataFrame:
    return staged.groupBy("city", "type", "description").agg(_rows().alias("records"))


def breakdown_by_street(staged: DataFrame) -> DataFrame:
    return staged.groupBy("city", "street").agg(_rows().alias("records"))


def breakdown_by_arrest_status(detail: DataFrame) -> DataFrame:
    return detail.groupBy("trunc_to_mon", "arrest_status").agg(_rows().alias("records"))


def arrest_rate_by_type_year(detail: DataFrame) -> DataFrame:
    status = F.col("arrest_status")
    return (detail.groupBy("type", "yr")
                  .agg(_rows().alias("records"),
                       F.count_if(status == F.lit("arrested")).alias("arrests"),
                       F.count(status).alias("known"))
                  .withColumn("arrest_rate",
                              F.when(F.col("known") > 0,
                                     F.col("arrests") / F.col("known"))))


def monthly_type_share(staged: DataFrame) -> DataFrame:
    per_type = (staged.groupBy("city", month_start(F.col("time_stamp")).alias("month"), "type")
                      .agg(_rows().alias("records")))
    total = F.sum("records").over(Window.partitionBy("city", "month"))
    return per_type.withColumn("share", F.col("records") / total)


def top_streets_per_city_year(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest streets per city and year ('UNKNOWN' and '' left
    out), ties by street in binary order.  A hot street is collapsed by the
    partial aggregate before the shuffle, so its size does not matter."""
    counted = (staged.where(~F.col("street").isin(MISSING_STREET, ""))
                     .groupBy("city", F.year("time_stamp").alias("yr"), "street")
                     .agg(_rows().alias("records")))
    w = Window.partitionBy("city", "yr").orderBy(F.col("records").desc(), F.col("street").asc())
    return (counted.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= k)
                   .select("city", "yr", "rank", "street", "records"))


def street_first_last_seen(staged: DataFrame) -> DataFrame:
    ts = F.col("time_stamp")
    return (staged.groupBy("city", "street")
                  .agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
                       F.count_distinct(day_of(ts)).alias("days"),
                       _rows().alias("records")))


def victim_age_bands(staged: DataFrame, city: str = "Los Angeles") -> DataFrame:
    age = F.col("victim_age")
    band = (F.when(age.isNull() | (age == AGE_SENTINEL), "unknown")
             .when(age <= 0, "zero_or_less")
             .when(age <= 17, "1-17").when(age <= 24, "18-24")
             .when(age <= 34, "25-34").when(age <= 44, "35-44")
             .when(age <= 54, "45-54").when(age <= 64, "55-64")
             .otherwise("65+"))
    return (staged.where(F.col("city") == city)
                  .groupBy(F.year("time_stamp").alias("yr"), band.alias("band"))
                  .agg(_rows().alias("records")))


# -- month and year series over the marts ------------------------------------

def cross_city_monthly(monthly: DataFrame,
                       cities=(("Chicago", "chicago"), ("Los Angeles", "los_angeles"),
                               ("Austin", "austin"))) -> DataFrame:
    """Monthly records side by side, over the months every city has."""
    cols = [F.sum(F.when(F.col("city") == city, F.col("records"))).alias(name)
            for city, name in cities]
    wide = monthly.groupBy("trunc_to_mon").agg(*cols)
    every = None
    for _, name in cities:
        cond = F.col(name).isNotNull()
        every = cond if every is None else every & cond
    return wide.where(every)


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Change from the previous *calendar* month (not the previous row)."""
    w = Window.partitionBy("city").orderBy("trunc_to_mon")
    idx = _month_index()
    prev_idx = F.lag(idx).over(w)
    prev = F.when(prev_idx == idx - 1, F.lag("records").over(w))
    return (monthly.select("city", "trunc_to_mon", "records")
                   .withColumn("prev_records", prev)
                   .withColumn("change", F.col("records") - F.col("prev_records")))


def rolling_12_month_counts(monthly: DataFrame) -> DataFrame:
    w = (Window.partitionBy("city").orderBy(_month_index())
               .rangeBetween(-11, 0))
    return (monthly.select("city", "trunc_to_mon", "records")
                   .withColumn("rolling_12", F.sum("records").over(w))
                   .withColumn("months_present", F.count(F.lit(1)).over(w).cast("int")))


def year_to_date_counts(monthly: DataFrame) -> DataFrame:
    w = (Window.partitionBy("city", F.year("trunc_to_mon")).orderBy("trunc_to_mon")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select("city", "trunc_to_mon", "records")
                   .withColumn("ytd", F.sum("records").over(w)))


def monthly_count_anomalies(monthly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of a month against the same city's twelve preceding calendar
    months, for months whose twelve predecessors are all present."""
    w = Window.partitionBy("city").orderBy(_month_index()).rangeBetween(-12, -1)
    scored = (monthly.select("city", "trunc_to_mon", "records")
                     .withColumn("n_12", F.count(F.lit(1)).over(w))
                     .withColumn("mean_12", F.avg("records").over(w))
                     .withColumn("std_12", F.stddev_pop("records").over(w))
                     .where(F.col("n_12") == 12))
    z = F.when(F.col("std_12") != 0,
               (F.col("records") - F.col("mean_12")) / F.col("std_12"))
    return (scored.withColumn("z", z)
                  .withColumn("flagged", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))
                  .select("city", "trunc_to_mon", "records", "mean_12", "std_12", "z", "flagged"))


def year_over_year_change(per_year: DataFrame) -> DataFrame:
    prev = per_year.select("city", (F.col("yr") + 1).alias("yr"),
                           F.col("records").alias("prev_records"))
    return (per_year.join(prev, ["city", "yr"], "left")
                    .withColumn("change", F.col("records") - F.col("prev_records"))
                    .withColumn("pct_change", F.col("change") / F.col("prev_records") * 100.0)
                    .select("city", "yr", "records", "prev_records", "change", "pct_change"))


# -- SQL restatements over the same tables -----------------------------------

COUNTS_PER_YEAR_SQL = WITH_STAGED + """
SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, count(*) AS records FROM staged GROUP BY ALL"""

COUNTS_PER_MONTH_SQL = WITH_STAGED + """
SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, CAST(month(time_stamp) AS INTEGER) AS mon,
       count(*) AS records FROM staged GROUP BY ALL"""

COUNT_BY_DAY_OF_MONTH_SQL = WITH_CONFORMED + """
SELECT city, CAST(year("timestamp") AS INTEGER) AS yr, CAST(month("timestamp") AS INTEGER) AS mon,
       CAST(day("timestamp") AS INTEGER) AS dom, count(*) AS records FROM conformed GROUP BY ALL"""

DAY_HOUR_TREND_SQL = WITH_STAGED + """
SELECT city, CAST(isodow(time_stamp) AS INTEGER) AS weekday, CAST(hour(time_stamp) AS INTEGER) AS hour,
       count(*) AS records FROM staged GROUP BY ALL"""

BUSIEST_DAYS_SQL = WITH_CONFORMED + """
SELECT city, CAST(rank AS INTEGER) AS rank, day, records FROM (
  SELECT city, day, records,
         row_number() OVER (PARTITION BY city ORDER BY records DESC, day ASC) AS rank
  FROM (SELECT city, CAST("timestamp" AS DATE) AS day, count(*) AS records
        FROM conformed GROUP BY ALL)) WHERE rank <= 20"""

BREAKDOWN_BY_AREA_SQL = WITH_STAGED + """
SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, area, count(*) AS records FROM staged GROUP BY ALL"""

BREAKDOWN_BY_TYPE_SQL = WITH_STAGED + """
SELECT city, type, description, count(*) AS records FROM staged GROUP BY ALL"""

BREAKDOWN_BY_STREET_SQL = WITH_STAGED + """
SELECT city, street, count(*) AS records FROM staged GROUP BY ALL"""

BREAKDOWN_BY_ARREST_STATUS_SQL = WITH_STAGED + ", detail AS (" + DETAIL_SQL_SELECT + """)
SELECT trunc_to_mon, arrest_status, count(*) AS records FROM detail GROUP BY ALL"""

ARREST_RATE_BY_TYPE_YEAR_SQL = WITH_STAGED + ", detail AS (" + DETAIL_SQL_SELECT + """)
SELECT type, yr, count(*) AS records,
       count(*) FILTER (WHERE arrest_status = 'arrested') AS arrests,
       count(arrest_status) AS known,
       CASE WHEN count(arrest_status) > 0
            THEN (count(*) FILTER (WHERE arrest_status = 'arrested'))::DOUBLE / count(arrest_status) END
         AS arrest_rate
FROM detail GROUP BY ALL"""

MONTHLY_TYPE_SHARE_SQL = WITH_STAGED + """
SELECT city, month, type, records, records::DOUBLE / sum(records) OVER (PARTITION BY city, month) AS share
FROM (SELECT city, CAST(date_trunc('month', time_stamp) AS TIMESTAMP) AS month, type,
             count(*) AS records FROM staged GROUP BY ALL)"""

TOP_STREETS_PER_CITY_YEAR_SQL = WITH_STAGED + """
SELECT city, yr, CAST(rank AS INTEGER) AS rank, street, records FROM (
  SELECT city, yr, street, records,
         row_number() OVER (PARTITION BY city, yr ORDER BY records DESC, street ASC) AS rank
  FROM (SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, street, count(*) AS records
        FROM staged WHERE street NOT IN ('UNKNOWN', '') GROUP BY ALL)) WHERE rank <= 10"""

STREET_FIRST_LAST_SEEN_SQL = WITH_STAGED + """
SELECT city, street, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
       count(DISTINCT CAST(time_stamp AS DATE)) AS days, count(*) AS records
FROM staged GROUP BY ALL"""

VICTIM_AGE_BANDS_SQL = WITH_STAGED + """
SELECT CAST(year(time_stamp) AS INTEGER) AS yr,
       CASE WHEN victim_age IS NULL OR victim_age = 9999 THEN 'unknown'
            WHEN victim_age <= 0 THEN 'zero_or_less'
            WHEN victim_age <= 17 THEN '1-17' WHEN victim_age <= 24 THEN '18-24'
            WHEN victim_age <= 34 THEN '25-34' WHEN victim_age <= 44 THEN '35-44'
            WHEN victim_age <= 54 THEN '45-54' WHEN victim_age <= 64 THEN '55-64'
            ELSE '65+' END AS band,
       count(*) AS records
FROM staged WHERE city = 'Los Angeles' GROUP BY ALL"""

_WITH_MONTHLY = WITH_STAGED + ", monthly AS (" + MONTHLY_SQL_SELECT + ")\n"

CROSS_CITY_MONTHLY_SQL = _WITH_MONTHLY + """
SELECT * FROM (
  SELECT trunc_to_mon,
         sum(records) FILTER (WHERE city = 'Chicago')::BIGINT AS chicago,
         sum(records) FILTER (WHERE city = 'Los Angeles')::BIGINT AS los_angeles,
         sum(records) FILTER (WHERE city = 'Austin')::BIGINT AS austin
  FROM monthly GROUP BY trunc_to_mon)
WHERE chicago IS NOT NULL AND los_angeles IS NOT NULL AND austin IS NOT NULL"""

MONTH_OVER_MONTH_CHANGE_SQL = _WITH_MONTHLY + """
SELECT m.city, m.trunc_to_mon, m.records, p.records AS prev_records, m.records - p.records AS change
FROM monthly m LEFT JOIN monthly p
  ON p.city = m.city AND p.trunc_to_mon = m.trunc_to_mon - INTERVAL 1 MONTH"""

ROLLING_12_MONTH_COUNTS_SQL = _WITH_MONTHLY + """
SELECT m.city, m.trunc_to_mon, m.records, sum(p.records)::BIGINT AS rolling_12,
       CAST(count(*) AS INTEGER) AS months_present
FROM monthly m JOIN monthly p
  ON p.city = m.city AND p.trunc_to_mon BETWEEN m.trunc_to_mon - INTERVAL 11 MONTH AND m.trunc_to_mon
GROUP BY m.city, m.trunc_to_mon, m.records"""

YEAR_TO_DATE_COUNTS_SQL = _WITH_MONTHLY + """
SELECT m.city, m.trunc_to_mon, m.records, sum(p.records)::BIGINT AS ytd
FROM monthly m JOIN monthly p
  ON p.city = m.city AND year(p.trunc_to_mon) = year(m.trunc_to_mon) AND p.trunc_to_mon <= m.trunc_to_mon
GROUP BY m.city, m.trunc_to_mon, m.records"""

MONTHLY_COUNT_ANOMALIES_SQL = _WITH_MONTHLY + """
SELECT city, trunc_to_mon, records, mean_12, std_12,
       CASE WHEN std_12 <> 0 THEN (records - mean_12) / std_12 END AS z,
       coalesce(abs(CASE WHEN std_12 <> 0 THEN (records - mean_12) / std_12 END) > 3, false) AS flagged
FROM (
  SELECT m.city, m.trunc_to_mon, m.records, count(*) AS n, avg(p.records) AS mean_12,
         stddev_pop(p.records) AS std_12
  FROM monthly m JOIN monthly p
    ON p.city = m.city AND p.trunc_to_mon BETWEEN m.trunc_to_mon - INTERVAL 12 MONTH
                                           AND m.trunc_to_mon - INTERVAL 1 MONTH
  GROUP BY m.city, m.trunc_to_mon, m.records)
WHERE n = 12"""

YEAR_OVER_YEAR_CHANGE_SQL = WITH_STAGED + """, per_year AS (
  SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, count(*) AS records FROM staged GROUP BY ALL)
SELECT c.city, c.yr, c.records, p.records AS prev_records, c.records - p.records AS change,
       (c.records - p.records)::DOUBLE / p.records * 100 AS pct_change
FROM per_year c LEFT JOIN per_year p ON p.city = c.city AND p.yr = c.yr - 1"""


def arrests_by_beat_month(detail: DataFrame) -> DataFrame:
    """Chicago incidents and arrests per beat and month, from the detail
    mart: where and when arrests are made."""
    status = F.col("arrest_status")
    return (detail.groupBy(F.col("area").alias("beat"), "trunc_to_mon")
                  .agg(_rows().alias("records"),
                       F.count_if(status == F.lit("arrested")).alias("arrests")))


ARRESTS_BY_BEAT_MONTH_SQL = WITH_STAGED + ", detail AS (" + DETAIL_SQL_SELECT + """)
SELECT area AS beat, trunc_to_mon, count(*) AS records,
       count(*) FILTER (WHERE arrest_status = 'arrested') AS arrests
FROM detail GROUP BY ALL"""
