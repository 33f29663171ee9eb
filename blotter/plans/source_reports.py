"""Reports over raw or organized rows of individual sources.

These answer questions about the exports themselves (files, dates, years,
coordinates, repeats) and about source columns the conformed schema drops
(domestic flag, premises, modus-operandi codes, weapons, clearance).
Inputs are the typed tables; "kept" rows are those organizing keeps, and
"exact repeats counted once" means rows equal in every column but the file
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import AUSTIN_DATE_PATTERN, month_start, parse_event_time
from blotter.functions.streets import tokens
from blotter.operators.conform import distinct_reports
from blotter.operators.incidents_sql import (WITH_ORGANIZED, day_month_year,
                                             month_day_year, twelve_hour_time)
from blotter.operators.organize import organized, with_event_time
from blotter.profiles import LINEAGE_COLUMN, SourceProfile


def _rows():
    return F.count(F.lit(1))


def source_file_inventory(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Rows and NULL-date rows per export file (files are distinct by full
    path)."""
    return (raw.groupBy(F.lit(profile.key).alias("source"), F.col(LINEAGE_COLUMN).alias("source_file"))
               .agg(_rows().alias("rows"),
                    F.count_if(F.col(profile.date_column).isNull()).alias("null_dates")))


def distinct_years(raw: DataFrame, profile: SourceProfile,
                   year_column: str | None = None) -> DataFrame:
    """Kept rows per year of the parsed event time ('event'), and per the
    publisher's own year column ('column') when there is one."""
    kept = organized(raw, profile)
    event = (kept.groupBy(F.lit(profile.key).alias("source"), F.lit("event").alias("basis"),
                          F.col("yr"))
                 .agg(_rows().alias("rows")))
    if year_column is None:
        return event
    column = (kept.where(F.col(year_column).isNotNull())
                  .groupBy(F.lit(profile.key).alias("source"), F.lit("column").alias("basis"),
                           F.col(year_column).cast("int").alias("yr"))
                  .agg(_rows().alias("rows")))
    return event.unionByName(column)


def row_counts(raw: DataFrame, profile: SourceProfile, year: int, month: int, day: int) -> DataFrame:
    """Kept rows overall, within one month and on one day, in one pass."""
    kept = organized(raw, profile)
    ts = F.col("timestamp")
    in_month = (F.col("yr") == year) & (F.col("mon") == month)
    return kept.agg(_rows().alias("total"),
                    F.count_if(in_month).alias("in_month"),
                    F.count_if(in_month & (F.dayofmonth(ts) == day)).alias("on_day")
                    ).select(F.lit(profile.key).alias("source"), "total", "in_month", "on_day")


def coordinate_quality(raw: DataFrame, source: str, lat: str, lon: str,
                       lat_range: tuple[float, float], lon_range: tuple[float, float]) -> DataFrame:
    """Missing, zero and out-of-area coordinates per export file."""
    la, lo = F.col(lat), F.col(lon)
    missing = la.isNull() | lo.isNull()
    zero = (la == 0) & (lo == 0)
    inside = la.between(*lat_range) & lo.between(*lon_range)
    return (raw.groupBy(F.lit(source).alias("source"), F.col(LINEAGE_COLUMN).alias("source_file"))
               .agg(_rows().alias("rows"),
                    F.count_if(missing).alias("missing"),
                    F.count_if(~missing & zero).alias("zero"),
                    F.count_if(~missing & ~zero & ~inside).alias("outside")))


def late_filed_rows(raw: DataFrame, profile: SourceProfile, year_column: str | None) -> DataFrame:
    """Rows whose event year differs from the year their file covers, and
    rows whose publisher year disagrees with the date."""
    kept = organized(raw, profile)
    file_year = F.regexp_extract(F.col(LINEAGE_COLUMN), r"(\d{4})", 1).try_cast("int")
    late = F.col("yr") != file_year
    if year_column is None:
        mismatch = F.lit(0).cast("bigint")
    else:
        yc = F.col(year_column)
        mismatch = F.count_if(yc.isNotNull() & (yc != F.col("yr")))
    return (kept.groupBy(F.lit(profile.key).alias("source"), F.col(LINEAGE_COLUMN).alias("source_file"),
                         F.col("yr"))
                .agg(F.count_if(late).alias("late_rows"), mismatch.alias("year_mismatch"))
                .where((F.col("late_rows") > 0) | (F.col("year_mismatch") > 0)))


def case_number_reuse(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Case numbers covering two or more distinct report ids."""
    ts = F.col("timestamp")
    rows = raw.where(F.col("case_number").isNotNull() & F.col("id").isNotNull())
    return (with_event_time(rows, profile)
               .groupBy("case_number")
               .agg(F.count_distinct("id").alias("ids"), _rows().alias("rows"),
                    F.min(ts).alias("first_date"), F.max(ts).alias("last_date"))
               .where(F.col("ids") >= 2))


def domestic_share_by_beat(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    rows = distinct_reports(organized(raw, profile)).withColumn("yr", F.year("timestamp"))
    dom = F.col("domestic")
    return (rows.groupBy("beat", "yr")
                .agg(_rows().alias("records"), F.count_if(dom).alias("domestic"),
                     F.count(dom).alias("_known"))
                .withColumn("share", F.when(F.col("_known") > 0, F.col("domestic") / F.col("_known")))
                .drop("_known"))


def geo_grid_density(raw: DataFrame, profile: SourceProfile, lat: str, lon: str) -> DataFrame:
    """Rows per 0.01-degree cell and event year (exact repeats once; NULL or
    (0, 0) coordinates left out)."""
    rows = distinct_reports(organized(raw, profile))
    la, lo = F.col(lat), F.col(lon)
    keep = la.isNotNull() & lo.isNotNull() & ~((la == 0) & (lo == 0))
    return (rows.where(keep)
                .groupBy(F.lit(profile.city).alias("city"), F.year("timestamp").alias("yr"),
                         F.floor(la.cast("double") * 100).cast("int").alias("cell_lat"),
                         F.floor(lo.cast("double") * 100).cast("int").alias("cell_lon"))
                .agg(_rows().alias("records")))


def mocode_frequency(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Reports containing each modus-operandi code per event year; a code
    repeated within a report counts once."""
    rows = distinct_reports(organized(raw, profile))
    codes = F.array_distinct(tokens(F.col("mocodes")))
    return (rows.select(F.year("timestamp").alias("yr"), F.explode(codes).alias("mocode"))
                .groupBy("yr", "mocode").agg(_rows().alias("reports")))


def reporting_lag(raw: DataFrame, profile: SourceProfile, reported_column: str = "date_rptd") -> DataFrame:
    """Days from occurrence to report per event year and area."""
    rows = distinct_reports(organized(raw, profile))
    reported = parse_event_time(F.col(reported_column), profile.date_pattern)
    lag = F.datediff(reported.cast("date"), F.col("timestamp").cast("date"))
    return (rows.select(F.year("timestamp").alias("yr"), "area_name", lag.alias("lag"))
                .groupBy("yr", "area_name")
                .agg(F.count("lag").alias("records"),
                     F.count_if(F.col("lag") == 0).alias("same_day"),
                     F.count_if(F.col("lag") > 30).alias("over_30"),
                     F.avg("lag").alias("mean_lag"),
                     F.max("lag").alias("max_lag")))


def premises_breakdown(raw: DataFrame, profile: SourceProfile, column: str) -> DataFrame:
    rows = distinct_reports(organized(raw, profile))
    return (rows.groupBy(F.lit(profile.city).alias("city"), F.col(column).alias("premises"))
                .agg(_rows().alias("records")))


def victim_demographics(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    rows = distinct_reports(organized(raw, profile))
    age = F.col("vict_age")
    return (rows.groupBy(F.year("timestamp").alias("yr"), "vict_sex", "vict_descent")
                .agg(_rows().alias("records"),
                     F.avg(F.when(age > 0, age)).alias("mean_age")))


def weapon_usage(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    rows = distinct_reports(organized(raw, profile))
    return (rows.groupBy("weapon_used_cd", "weapon_desc", "crm_cd_desc")
                .agg(_rows().alias("records")))


def clearance_trend(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Clearance outcomes per report month with the mean days to clear."""
    rows = distinct_reports(organized(raw, profile))
    cleared = parse_event_time(F.col("clearance_date"), AUSTIN_DATE_PATTERN)
    days = F.datediff(cleared.cast("date"), F.col("timestamp").cast("date"))
    return (rows.groupBy(month_start(F.col("timestamp")).alias("month"), "clearance_status")
                .agg(_rows().alias("records"), F.avg(days).alias("mean_days")))


def resolution_breakdown(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    rows = distinct_reports(organized(raw, profile))
    return (rows.groupBy(F.year("timestamp").alias("yr"), "pddistrict", "resolution")
                .agg(_rows().alias("records")))


def multi_offense_incidents(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Incidents with two or more distinct offense rows.  Every output is a
    distinct count, a set or a minimum, so exact repeats cannot change it
    and no repeat-removal shuffle is needed.  The category set per incident
    is bounded by the category vocabulary and is combined map-side, so a
    very large incident never gathers its rows in one task."""
    return (raw.groupBy("incidntnum")
                .agg(F.count_distinct("pdid").alias("offenses"),
                     F.array_join(F.array_sort(F.collect_set("category")), ", ").alias("categories"),
                     F.min(F.try_to_date(F.col(profile.date_column), profile.date_pattern))
                      .alias("first_date"))
                .where(F.col("offenses") >= 2))


def sf_history_summary(kept: DataFrame) -> DataFrame:
    """Kept San Francisco rows per event month and category."""
    return (kept.groupBy("yr", "mon", "category")
                .agg(_rows().alias("rows"),
                     F.count_distinct("incidntnum").alias("incidents"),
                     F.count_if(F.col("resolution") != F.lit("NONE")).alias("resolved")))


def duplicate_rate_by_month(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Share of kept rows that are exact repeats, per event month: a first
    aggregate collapses copies (combining map-side), a second sums per
    month."""
    kept = organized(raw, profile)
    content = [c for c in kept.columns if c not in (LINEAGE_COLUMN, "source", "yr", "mon")]
    copies = kept.groupBy(*content).agg(_rows().alias("_n"))
    return (copies.groupBy(F.lit(profile.key).alias("source"),
                           month_start(F.col("timestamp")).alias("month"))
                  .agg(F.sum("_n").alias("rows"), _rows().alias("distinct_rows"))
                  .withColumn("repeat_rate", 1 - F.col("distinct_rows") / F.col("rows")))


def dedupe_summary(raw: DataFrame, source: str) -> DataFrame:
    """Input rows, distinct rows (all columns but the lineage) and removed
    rows of one raw table."""
    content = [c for c in raw.columns if c != LINEAGE_COLUMN]
    copies = raw.groupBy(*content).agg(_rows().alias("_n"))
    return (copies.agg(F.sum("_n").alias("input_rows"), _rows().alias("distinct_rows"))
                  .select(F.lit(source).alias("source"),
                          F.coalesce(F.col("input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
                          "distinct_rows")
                  .withColumn("removed_rows", F.col("input_rows") - F.col("distinct_rows")))


def approx_distinct_streets(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct streets per city and month
    (relative standard deviation ``rsd``), with the exact row count.  At 2%
    an error above 5% is a 2.5-sigma event (about 1% of groups), and small
    groups are counted almost exactly by the sketch's small-range
    correction."""
    return (staged.groupBy("city", month_start(F.col("time_stamp")).alias("month"))
                  .agg(_rows().alias("records"),
                       F.approx_count_distinct("street", rsd).alias("distinct_streets")))


def approx_victim_age_quantiles(staged: DataFrame, city: str = "Los Angeles",
                                accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of positive, recorded victim ages per
    month, from Greenwald-Khanna summaries (rank error 1/accuracy)."""
    age = F.col("victim_age")
    rows = staged.where((F.col("city") == city) & age.isNotNull() & (age != 9999) & (age > 0))
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return (rows.groupBy(month_start(F.col("time_stamp")).alias("month"))
                .agg(_rows().alias("ages"), q.alias("_q"))
                .select("month", "ages", F.col("_q")[0].cast("int").alias("p50"),
                        F.col("_q")[1].cast("int").alias("p90")))


# -- SQL restatements over the same tables -------------------------------------

SOURCE_FILE_INVENTORY_SQL = """
SELECT 'chicago' AS source, source_file, count(*) AS "rows", count(*) FILTER (WHERE date IS NULL) AS null_dates
FROM chicago_reports GROUP BY ALL
UNION ALL SELECT 'los_angeles', source_file, count(*), count(*) FILTER (WHERE date_occ IS NULL) FROM la_reports GROUP BY ALL
UNION ALL SELECT 'austin', source_file, count(*), count(*) FILTER (WHERE go_report_date IS NULL) FROM austin_reports GROUP BY ALL
UNION ALL SELECT 'san_francisco', source_file, count(*), count(*) FILTER (WHERE date IS NULL) FROM sf_reports GROUP BY ALL"""

DISTINCT_YEARS_SQL = WITH_ORGANIZED + """
SELECT source, 'event' AS basis, CAST(year(ts) AS INTEGER) AS yr, count(*) AS "rows"
FROM (SELECT source, ts FROM chicago_org UNION ALL SELECT source, ts FROM la_org
      UNION ALL SELECT source, ts FROM austin_org UNION ALL SELECT source, ts FROM sf_org)
GROUP BY ALL
UNION ALL
SELECT 'chicago', 'column', CAST(year AS INTEGER), count(*) FROM chicago_org WHERE year IS NOT NULL GROUP BY ALL"""

ROW_COUNTS_SQL = WITH_ORGANIZED + """
SELECT source, count(*) AS total,
       count(*) FILTER (WHERE year(ts) = 2015 AND month(ts) = 1) AS in_month,
       count(*) FILTER (WHERE CAST(ts AS DATE) = DATE '2015-01-01') AS on_day
FROM (SELECT source, ts FROM chicago_org UNION ALL SELECT source, ts FROM la_org
      UNION ALL SELECT source, ts FROM austin_org UNION ALL SELECT source, ts FROM sf_org)
GROUP BY source"""

COORDINATE_QUALITY_SQL = """
WITH c AS (
  SELECT 'chicago' AS source, source_file, latitude AS la, longitude AS lo, 41.6 AS a1, 42.1 AS a2, -88.0 AS o1, -87.5 AS o2 FROM chicago_reports
  UNION ALL SELECT 'los_angeles', source_file, lat, lon, 33.6, 34.4, -118.7, -118.1 FROM la_reports
  UNION ALL SELECT 'san_francisco', source_file, y, x, 37.6, 37.9, -122.6, -122.3 FROM sf_reports)
SELECT source, source_file, count(*) AS "rows",
       count(*) FILTER (WHERE la IS NULL OR lo IS NULL) AS missing,
       count(*) FILTER (WHERE la IS NOT NULL AND lo IS NOT NULL AND la = 0 AND lo = 0) AS zero,
       count(*) FILTER (WHERE la IS NOT NULL AND lo IS NOT NULL AND NOT (la = 0 AND lo = 0)
                        AND NOT (la BETWEEN a1 AND a2 AND lo BETWEEN o1 AND o2)) AS outside
FROM c GROUP BY ALL"""

LATE_FILED_ROWS_SQL = WITH_ORGANIZED + """
SELECT * FROM (
  SELECT source, source_file, CAST(year(ts) AS INTEGER) AS yr,
         count(*) FILTER (WHERE year(ts) <> CAST(regexp_extract(source_file, '(\\d{4})', 1) AS INTEGER)) AS late_rows,
         count(*) FILTER (WHERE year IS NOT NULL AND year <> year(ts)) AS year_mismatch
  FROM chicago_org GROUP BY ALL
  UNION ALL
  SELECT source, source_file, CAST(year(ts) AS INTEGER),
         count(*) FILTER (WHERE year(ts) <> CAST(regexp_extract(source_file, '(\\d{4})', 1) AS INTEGER)),
         0
  FROM austin_org GROUP BY ALL)
WHERE late_rows > 0 OR year_mismatch > 0"""

CASE_NUMBER_REUSE_SQL = f"""
SELECT case_number, count(DISTINCT id) AS ids, count(*) AS "rows",
       min({twelve_hour_time('date')}) AS first_date, max({twelve_hour_time('date')}) AS last_date
FROM chicago_reports WHERE case_number IS NOT NULL AND id IS NOT NULL
GROUP BY case_number HAVING count(DISTINCT id) >= 2"""

DOMESTIC_SHARE_BY_BEAT_SQL = WITH_ORGANIZED + """
SELECT beat, CAST(year(ts) AS INTEGER) AS yr, count(*) AS records,
       count(*) FILTER (WHERE domestic) AS domestic,
       CASE WHEN count(domestic) > 0 THEN (count(*) FILTER (WHERE domestic))::DOUBLE / count(domestic) END AS share
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org) GROUP BY ALL"""

GEO_GRID_DENSITY_SQL = WITH_ORGANIZED + """
SELECT city, yr, cell_lat, cell_lon, count(*) AS records FROM (
  SELECT 'Chicago' AS city, CAST(year(ts) AS INTEGER) AS yr,
         CAST(floor(CAST(latitude AS DOUBLE) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(longitude AS DOUBLE) * 100) AS INTEGER) AS cell_lon
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
  UNION ALL
  SELECT 'Los Angeles', CAST(year(ts) AS INTEGER), CAST(floor(CAST(lat AS DOUBLE) * 100) AS INTEGER),
         CAST(floor(CAST(lon AS DOUBLE) * 100) AS INTEGER)
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org)
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
GROUP BY ALL"""

MOCODE_FREQUENCY_SQL = WITH_ORGANIZED + """
SELECT yr, mocode, count(*) AS reports FROM (
  SELECT CAST(year(ts) AS INTEGER) AS yr,
         unnest(list_distinct(list_filter(string_split_regex(mocodes, '\\s+'), lambda x: x <> ''))) AS mocode
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org) WHERE mocodes IS NOT NULL)
GROUP BY ALL"""

REPORTING_LAG_SQL = WITH_ORGANIZED + f"""
SELECT yr, area_name, count(lag) AS records, count(*) FILTER (WHERE lag = 0) AS same_day,
       count(*) FILTER (WHERE lag > 30) AS over_30, avg(lag) AS mean_lag, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT CAST(year(ts) AS INTEGER) AS yr, area_name,
             date_diff('day', CAST(ts AS DATE), CAST({twelve_hour_time('date_rptd')} AS DATE)) AS lag
      FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org))
GROUP BY ALL"""

PREMISES_BREAKDOWN_SQL = WITH_ORGANIZED + """
SELECT 'Chicago' AS city, location_description AS premises, count(*) AS records
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org) GROUP BY ALL
UNION ALL
SELECT 'Los Angeles', premis_desc, count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org) GROUP BY ALL"""

VICTIM_DEMOGRAPHICS_SQL = WITH_ORGANIZED + """
SELECT CAST(year(ts) AS INTEGER) AS yr, vict_sex, vict_descent, count(*) AS records,
       avg(vict_age) FILTER (WHERE vict_age > 0) AS mean_age
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org) GROUP BY ALL"""

WEAPON_USAGE_SQL = WITH_ORGANIZED + """
SELECT weapon_used_cd, weapon_desc, crm_cd_desc, count(*) AS records
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org) GROUP BY ALL"""

CLEARANCE_TREND_SQL = WITH_ORGANIZED + f"""
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS month, clearance_status, count(*) AS records,
       avg(date_diff('day', CAST(ts AS DATE), CAST({day_month_year('clearance_date')} AS DATE))) AS mean_days
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM austin_org) GROUP BY ALL"""

RESOLUTION_BREAKDOWN_SQL = WITH_ORGANIZED + """
SELECT CAST(year(ts) AS INTEGER) AS yr, pddistrict, resolution, count(*) AS records
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sf_org) GROUP BY ALL"""

MULTI_OFFENSE_INCIDENTS_SQL = f"""
SELECT incidntnum, count(DISTINCT pdid) AS offenses,
       array_to_string(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), ', ') AS categories,
       CAST(min({month_day_year('date')}) AS DATE) AS first_date
FROM sf_reports GROUP BY incidntnum HAVING count(DISTINCT pdid) >= 2"""

_COPIES = " UNION ALL ".join(
    f"SELECT source, CAST(date_trunc('month', ts) AS TIMESTAMP) AS month, n FROM "
    f"(SELECT *, count(*) AS n FROM (SELECT * EXCLUDE (source_file) FROM {cte}) GROUP BY ALL)"
    for cte in ("chicago_org", "la_org", "austin_org", "sf_org"))

DUPLICATE_RATE_BY_MONTH_SQL = WITH_ORGANIZED + f"""
SELECT source, month, sum(n)::BIGINT AS "rows", count(*) AS distinct_rows,
       1 - count(*) / sum(n) AS repeat_rate
FROM ({_COPIES}) GROUP BY ALL"""


def clearance_time_by_district(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Austin reports per district and report year: how many were cleared
    (a clearance date that parses) and the mean and longest days taken."""
    rows = distinct_reports(organized(raw, profile))
    cleared = parse_event_time(F.col("clearance_date"), AUSTIN_DATE_PATTERN)
    days = F.datediff(cleared.cast("date"), F.col("timestamp").cast("date"))
    return (rows.groupBy("go_district", F.year("timestamp").alias("yr"))
                .agg(_rows().alias("records"), F.count(days).alias("cleared"),
                     F.avg(days).alias("mean_days"), F.max(days).alias("max_days")))


CLEARANCE_TIME_BY_DISTRICT_SQL = WITH_ORGANIZED + f"""
SELECT go_district, yr, count(*) AS records, count(d) AS cleared, avg(d) AS mean_days,
       CAST(max(d) AS INTEGER) AS max_days
FROM (SELECT go_district, CAST(year(ts) AS INTEGER) AS yr,
             date_diff('day', CAST(ts AS DATE), CAST({day_month_year('clearance_date')} AS DATE)) AS d
      FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM austin_org))
GROUP BY ALL"""


def late_row_impact(organized: DataFrame, profile: SourceProfile) -> DataFrame:
    """Per month, staged rows and those that came only in exports of later
    years than their own.  Repeats of a row keep the earliest year of their
    files through the aggregate that removes them; a file's year is the first
    four-digit number in its name, and a file without one is never late."""
    name = F.substring_index(LINEAGE_COLUMN, "/", -1)
    year = F.regexp_extract(name, r"(?<![0-9])([0-9]{4})(?![0-9])", 1).try_cast("int")
    content = [c for c in organized.columns if c not in (LINEAGE_COLUMN, "source", "yr", "mon")]
    rows = organized.groupBy(*content).agg(F.min(F.coalesce(year, F.lit(0))).alias("first_export"))
    low, high = profile.staged_years
    late = F.count_if(F.col("first_export") > F.year("timestamp"))
    return (rows.where(F.year("timestamp").between(low, high))
                .groupBy(F.lit(profile.city).alias("city"), month_start(F.col("timestamp")).alias("month"))
                .agg(F.count(F.lit(1)).alias("records"), late.alias("late_records"))
                .withColumn("late_share", F.col("late_records") / F.col("records")))
