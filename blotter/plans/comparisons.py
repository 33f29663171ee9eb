"""Reports that set incidents beside residents, street corners, hours of the
day and the offense names in use today.

Each takes distinct rows, reduces them to counts before anything else is
joined or ranked, and leaves joins and windows to the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.incidents_sql import WITH_ORGANIZED, WITH_STAGED


def _rows() -> Column:
    return F.count(F.lit(1))


# -- rates ----------------------------------------------------------------------

def _rate(amount: Column, divisor: Column) -> Column:
    """NULL unless the divisor is finite and above 0 (NaN sorts above infinity)."""
    return F.when((divisor > 0) & (divisor.cast("double") < float("inf")), amount / divisor)


def incident_rates(staged: DataFrame, census: DataFrame) -> DataFrame:
    """Yearly incidents per 1,000 residents and per square mile, for each
    reporting area and each city as a whole.

    A year is measured by its city's last census up to then.  Areas of that
    census without incidents count 0; areas in no census, and rows without an
    area, have no rates.
    """
    census = census.select("city", "census_year", "area", "residents", "square_miles").distinct()
    counts = staged.groupBy("city", F.year("time_stamp").alias("yr"), "area").agg(_rows().alias("records"))
    censuses = census.groupBy("city").agg(F.collect_set("census_year").alias("held"))
    last = F.array_max(F.filter("held", lambda year: year <= F.col("yr")))
    years = (counts.select("city", "yr").distinct().join(censuses, "city")
                   .select("city", "yr", last.alias("census_year")))
    measured = years.join(census, ["city", "census_year"]).drop("census_year")
    areas = counts.join(measured, ["city", "yr", "area"], "full")
    totals = areas.groupingSets([["city", "yr", "area"], ["city", "yr"]], "city", "yr", "area").agg(
        F.when(F.grouping("area") == 1, "city").otherwise("area").alias("scope"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.sum("residents").alias("residents"), F.sum("square_miles").alias("square_miles"))
    return totals.select("scope", "city", "yr", "area", "records", "residents", "square_miles",
                         _rate(F.col("records") * 1000, F.col("residents")).alias("per_1000"),
                         _rate(F.col("records"), F.col("square_miles")).alias("per_square_mile"))


INCIDENT_RATES_SQL = WITH_STAGED + """, counts AS (
  SELECT city, CAST(year(time_stamp) AS INTEGER) AS yr, area, count(*) AS records FROM staged GROUP BY ALL),
years AS (
  SELECT city, yr, (SELECT max(census_year) FROM area_census c WHERE c.city = y.city AND census_year <= yr) AS census_year
  FROM (SELECT DISTINCT city, yr FROM counts) y),
measured AS (SELECT y.city, y.yr, c.area, residents, square_miles FROM years y JOIN area_census c USING (city, census_year)),
areas AS (
  SELECT coalesce(n.city, m.city) AS city, coalesce(n.yr, m.yr) AS yr, coalesce(n.area, m.area) AS area,
         coalesce(records, 0) AS records, residents, square_miles
  FROM counts n FULL JOIN measured m ON n.city = m.city AND n.yr = m.yr AND n.area = m.area),
totals AS (
  SELECT 'area' AS scope, * FROM areas
  UNION ALL
  SELECT 'city', city, yr, NULL, sum(records), sum(residents), sum(square_miles) FROM areas GROUP BY city, yr)
SELECT scope, city, yr, area, CAST(records AS BIGINT) AS records, CAST(residents AS BIGINT) AS residents, square_miles,
       CASE WHEN residents > 0 THEN records * 1000 / residents END AS per_1000,
       CASE WHEN square_miles > 0 AND isfinite(square_miles) THEN records / square_miles END AS per_square_mile
FROM totals"""


# -- offense names ----------------------------------------------------------------

def names_by_year(reports: DataFrame) -> DataFrame:
    """Distinct Chicago reports per offense code, name and year, with the
    first and last event."""
    return (reports.groupBy("iucr", "primary_type", F.year("timestamp").alias("yr"))
                   .agg(_rows().alias("records"), F.min("timestamp").alias("first_event"),
                        F.max("timestamp").alias("last_event")))


def code_names(by_year: DataFrame) -> DataFrame:
    """The names that each offense code has had, each with its first and last event."""
    return (by_year.where("iucr IS NOT NULL AND primary_type IS NOT NULL").groupBy("iucr", "primary_type")
                   .agg(F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")))


def trend_by_current_type(by_year: DataFrame) -> DataFrame:
    """Reports per year under the name their offense code had last.

    Of names with equally late events the smallest counts.  Reports without
    a code, or whose code never had a name, stay under their own.
    """
    latest = (Window.partitionBy("iucr").orderBy(F.col("primary_type").isNull(), F.desc("last_event"), "primary_type")
                    .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    own = F.col("primary_type")
    current = F.when(F.col("iucr").isNull(), own).otherwise(F.first("primary_type").over(latest))
    renamed = F.when(~own.eqNullSafe(F.col("current_type")), F.col("records")).otherwise(0)
    return (by_year.withColumn("current_type", current).groupBy("current_type", "yr")
                   .agg(F.sum("records").alias("records"), F.sum(renamed).alias("renamed")))


TREND_BY_CURRENT_TYPE_SQL = WITH_ORGANIZED + """, rows AS (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org),
latest AS (
  SELECT iucr, primary_type AS name FROM rows WHERE iucr IS NOT NULL AND primary_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY iucr ORDER BY ts DESC, primary_type) = 1),
named AS (
  SELECT coalesce(name, primary_type) AS current_type, primary_type, CAST(year(ts) AS INTEGER) AS yr
  FROM rows LEFT JOIN latest USING (iucr))
SELECT current_type, yr, count(*) AS records,
       count(*) FILTER (WHERE primary_type IS DISTINCT FROM current_type) AS renamed
FROM named GROUP BY ALL"""


# -- corners ----------------------------------------------------------------------

def _one_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D ]+", " "))


def los_angeles_corner() -> tuple[Column, Column]:
    """The address without its house number, and the cross street."""
    return F.regexp_replace(_one_spaced(F.col("location")), r"^[0-9]+( |\z)", ""), _one_spaced(F.col("cross_street"))


def san_francisco_corner() -> tuple[Column, Column]:
    """The streets on either side of the address's only slash."""
    parts = F.split("address", "/")
    side = lambda at: _one_spaced(F.when(F.size(parts) == 2, F.get(parts, F.lit(at))))
    return side(0), side(1)


def corner_incidents(reports: DataFrame, city: str, corner: tuple[Column, Column]) -> DataFrame:
    """Distinct reports per pair of streets, whichever is written first."""
    one, other = corner
    return (reports.select(one.alias("one"), other.alias("other")).where("one <> '' AND other <> ''")
                   .groupBy(F.lit(city).alias("city"), F.least("one", "other").alias("street_a"),
                            F.greatest("one", "other").alias("street_b"))
                   .agg(_rows().alias("records")))


_SPACES = r"'[\x09-\x0D ]+'"
CORNER_INCIDENTS_SQL = WITH_ORGANIZED + rf""", streets AS (
  SELECT 'Los Angeles' AS city, location AS one, cross_street AS other
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org)
  UNION ALL
  SELECT 'San Francisco', split_part(address, '/', 1), split_part(address, '/', 2)
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sf_org) WHERE len(string_split(address, '/')) = 2),
spaced AS (
  SELECT city, trim(regexp_replace(one, {_SPACES}, ' ', 'g')) AS one, trim(regexp_replace(other, {_SPACES}, ' ', 'g')) AS other
  FROM streets),
named AS (
  SELECT city, other, CASE WHEN city <> 'Los Angeles' OR NOT regexp_full_match(split_part(one, ' ', 1), '[0-9]+') THEN one
                           WHEN contains(one, ' ') THEN one[strpos(one, ' ') + 1:] ELSE '' END AS one
  FROM spaced)
SELECT city, least(one, other) AS street_a, greatest(one, other) AS street_b, count(*) AS records
FROM named WHERE one <> '' AND other <> '' GROUP BY ALL"""


# -- hours ------------------------------------------------------------------------

def hour_of_number(column: str) -> Column:
    """The hour of a number ``hhmm`` without leading zeros; NULL if it is no time of day."""
    time = F.col(column)
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.floor(time / 100).cast("int"))


def hour_of_text(column: str) -> Column:
    """The hour of a text ``HH:mm``; NULL if it is no time of day."""
    time = F.col(column)
    return F.when(time.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.substring(time, 1, 2).cast("int"))


def hours_by_offense_type(reports: DataFrame, city: str, offense: str, hour: Column) -> DataFrame:
    """Distinct reports per offense type and hour, with the hour's share of
    those whose hour is known."""
    counts = (reports.groupBy(F.lit(city).alias("city"), F.col(offense).alias("type"), hour.alias("hour"))
                     .agg(_rows().alias("records")))
    known = F.sum(F.when(F.col("hour").isNotNull(), F.col("records"))).over(Window.partitionBy("city", "type"))
    return counts.withColumn("share", F.when(F.col("hour").isNotNull(), F.col("records") / known))


HOURS_BY_OFFENSE_TYPE_SQL = WITH_ORGANIZED + """, timed AS (
  SELECT 'Chicago' AS city, primary_type AS type, hour(ts) AS hour FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org)
  UNION ALL
  SELECT 'Los Angeles', crm_cd_desc, hour(CASE WHEN time_occ BETWEEN 0 AND 9999 THEN try_strptime(format('{:04d}', time_occ), '%H%M') END)
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org)
  UNION ALL
  SELECT 'San Francisco', category, hour(CASE WHEN regexp_full_match("time", '[0-9]{2}:[0-9]{2}') THEN try_strptime("time", '%H:%M') END)
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sf_org)),
counts AS (SELECT city, type, CAST(hour AS INTEGER) AS hour, count(*) AS records FROM timed GROUP BY ALL)
SELECT *, CASE WHEN hour IS NOT NULL THEN records / sum(records) FILTER (WHERE hour IS NOT NULL) OVER (PARTITION BY city, type) END AS share
FROM counts"""
