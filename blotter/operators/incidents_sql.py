"""The organized, conformed and staged layers restated as plain SQL.

These constants let an independent SQL engine (DuckDB) recompute what the
DataFrame operators produce, over the typed report tables registered as
views under their own names.  Each constant is a ``WITH`` chain; report
queries append their final ``SELECT``.
"""

from __future__ import annotations

# Validity of date text, matched as a whole before parsing.
_TWELVE_HOUR_SHAPE = r"'\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]'"
_DAY_MONTH_YEAR_SHAPE = r"'\d{1,2}-[A-Za-z]{3}-\d{2}'"
_DATE_SHAPE = r"'\d{2}/\d{2}/\d{4}'"


def twelve_hour_time(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, {_TWELVE_HOUR_SHAPE}) "
            f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)")


def day_month_year(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, {_DAY_MONTH_YEAR_SHAPE}) "
            f"THEN try_strptime(upper({col}), '%d-%b-%y') END)")


def month_day_year(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, {_DATE_SHAPE}) "
            f"THEN try_strptime({col}, '%m/%d/%Y') END)")


def _tokens(col: str) -> str:
    return f"list_filter(string_split_regex({col}, '\\s+'), lambda tk: tk <> '')"


def street_by_position_sql(col: str) -> str:
    t = _tokens(col)
    return f"(CASE WHEN len({t}) >= 3 THEN array_to_string(({t})[3:], ' ') ELSE {col} END)"


def street_by_anchor_sql(col: str) -> str:
    t = _tokens(col)
    d = (f"coalesce(list_position(list_transform({t}, lambda tk: tk IN ('N','E','W','S')), true), 0)")
    g = (f"coalesce(list_position(list_transform({t}, lambda tk: regexp_full_match(tk, '[0-9]+')), true), 0)")
    return (f"(CASE WHEN {d} > 0 THEN array_to_string(({t})[{d} + 1:], ' ') "
            f"WHEN {g} > 0 THEN array_to_string(({t})[{g} + 1:], ' ') "
            f"WHEN len({t}) > 0 THEN ({t})[len({t})] ELSE '' END)")


def street_strip_markers_sql(col: str) -> str:
    stripped = col
    for marker in (" NB", " EB", " WB", " SB", " SVRD"):
        stripped = f"replace({stripped}, '{marker}', '')"
    return street_by_anchor_sql(stripped)


ORGANIZED_CTES = f"""
chicago_org AS (
  SELECT * EXCLUDE (date), {twelve_hour_time('date')} AS ts, 'chicago' AS source
  FROM chicago_reports WHERE {twelve_hour_time('date')} IS NOT NULL),
la_org AS (
  SELECT * EXCLUDE (date_occ), {twelve_hour_time('date_occ')} AS ts, 'los_angeles' AS source
  FROM la_reports WHERE {twelve_hour_time('date_occ')} IS NOT NULL),
austin_org AS (
  SELECT * EXCLUDE (go_report_date), {day_month_year('go_report_date')} AS ts, 'austin' AS source
  FROM austin_reports WHERE {day_month_year('go_report_date')} IS NOT NULL),
sf_org AS (
  SELECT * EXCLUDE (date), {month_day_year('date')} AS ts, 'san_francisco' AS source
  FROM sf_reports WHERE {month_day_year('date')} IS NOT NULL)"""

CONFORMED_CTES = ORGANIZED_CTES + f""",
chicago_conf AS (
  SELECT case_number AS id, ts AS "timestamp", 'Chicago' AS city,
         {street_by_position_sql("coalesce(block, 'UNKNOWN')")} AS street,
         primary_type AS type, description,
         CASE WHEN arrest THEN 'true' WHEN NOT arrest THEN 'false' END AS status,
         beat AS area, 9999 AS victim_age
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_org)),
la_conf AS (
  SELECT CAST(dr_no AS VARCHAR) AS id, ts AS "timestamp", 'Los Angeles' AS city,
         {street_by_anchor_sql("coalesce(location, 'UNKNOWN')")} AS street,
         crm_cd_desc AS type, crm_cd_desc AS description, status_desc AS status,
         CAST(rpt_dist_no AS VARCHAR) AS area, CAST(vict_age AS INTEGER) AS victim_age
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_org)),
austin_conf AS (
  SELECT CAST(go_primary_key AS VARCHAR) AS id, ts AS "timestamp", 'Austin' AS city,
         {street_strip_markers_sql("coalesce(go_location, 'UNKNOWN')")} AS street,
         highest_nibrs_ucr_offense_description AS type,
         go_highest_offense_desc AS description, clearance_status AS status,
         go_district AS area, 9999 AS victim_age
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM austin_org)),
conformed AS (
  SELECT * FROM chicago_conf UNION ALL SELECT * FROM la_conf UNION ALL SELECT * FROM austin_conf)"""

STAGED_CTES = CONFORMED_CTES + """,
staged AS (
  SELECT id, "timestamp" AS time_stamp, city, street, lower(type) AS type,
         lower(description) AS description, status, area, victim_age
  FROM conformed
  WHERE (city = 'Chicago' AND year("timestamp") BETWEEN 2001 AND 2021)
     OR (city = 'Los Angeles' AND year("timestamp") BETWEEN 2010 AND 2021)
     OR (city = 'Austin' AND year("timestamp") BETWEEN 2015 AND 2018))"""

WITH_ORGANIZED = "WITH " + ORGANIZED_CTES + "\n"
WITH_CONFORMED = "WITH " + CONFORMED_CTES + "\n"
WITH_STAGED = "WITH " + STAGED_CTES + "\n"

ORGANIZED_PARTITION_COUNTS_SQL = WITH_ORGANIZED + """
SELECT source, CAST(year(ts) AS INTEGER) AS yr, CAST(month(ts) AS INTEGER) AS mon,
       count(*) AS "rows"
FROM (SELECT source, ts FROM chicago_org UNION ALL SELECT source, ts FROM la_org
      UNION ALL SELECT source, ts FROM austin_org UNION ALL SELECT source, ts FROM sf_org)
GROUP BY ALL"""

CONFORMED_ROWS_SQL = WITH_CONFORMED + "SELECT * FROM conformed"

STAGED_ROWS_SQL = WITH_STAGED + "SELECT * FROM staged"

READ_PERIOD_SQL = WITH_CONFORMED + """
SELECT * FROM conformed
WHERE city = 'Chicago' AND year("timestamp") = 2015 AND month("timestamp") = 6"""

PARSE_STREETS_SQL = f"""
SELECT 'chicago' AS source, coalesce(block, 'UNKNOWN') AS address,
       {street_by_position_sql("coalesce(block, 'UNKNOWN')")} AS street FROM chicago_reports
UNION ALL
SELECT 'los_angeles', coalesce(location, 'UNKNOWN'),
       {street_by_anchor_sql("coalesce(location, 'UNKNOWN')")} FROM la_reports
UNION ALL
SELECT 'austin', coalesce(go_location, 'UNKNOWN'),
       {street_strip_markers_sql("coalesce(go_location, 'UNKNOWN')")} FROM austin_reports"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT 'chicago' AS source, source_file, date AS text, {twelve_hour_time('date')} AS ts,
       {twelve_hour_time('date')} IS NOT NULL AS valid
FROM chicago_reports WHERE date IS NOT NULL
UNION ALL
SELECT 'los_angeles', source_file, date_occ, {twelve_hour_time('date_occ')},
       {twelve_hour_time('date_occ')} IS NOT NULL FROM la_reports WHERE date_occ IS NOT NULL
UNION ALL
SELECT 'austin', source_file, go_report_date, {day_month_year('go_report_date')},
       {day_month_year('go_report_date')} IS NOT NULL FROM austin_reports WHERE go_report_date IS NOT NULL
UNION ALL
SELECT 'san_francisco', source_file, date, {month_day_year('date')},
       {month_day_year('date')} IS NOT NULL FROM sf_reports WHERE date IS NOT NULL"""

DEDUPE_REPORTS_SQL = """
SELECT source, input_rows, distinct_rows, input_rows - distinct_rows AS removed_rows FROM (
  SELECT 'chicago' AS source, (SELECT count(*) FROM chicago_reports) AS input_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM chicago_reports)) AS distinct_rows
  UNION ALL SELECT 'los_angeles', (SELECT count(*) FROM la_reports),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM la_reports))
  UNION ALL SELECT 'austin', (SELECT count(*) FROM austin_reports),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM austin_reports))
  UNION ALL SELECT 'san_francisco', (SELECT count(*) FROM sf_reports),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sf_reports)))"""

STAGED_MONTHLY_COUNTS_SQL = WITH_STAGED + """
SELECT city, CAST(date_trunc('month', time_stamp) AS TIMESTAMP) AS month, count(*) AS records
FROM staged GROUP BY ALL"""
