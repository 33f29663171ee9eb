"""Each job against an independent SQL statement of the same result,
computed by DuckDB over the same typed tables."""

import pytest

from blotter import jobs
from blotter.operators import incidents_sql as ISQL
from blotter.operators import quality
from blotter.operators import versions
from blotter.sources import manifest
from blotter.plans import comparisons as CP
from blotter.plans import marts, reports
from blotter.plans import source_reports as SR
from frames import assert_same_rows, duck

CASES = {
    "monthly_summary": (jobs.monthly_summary, marts.MONTHLY_SUMMARY_SQL),
    "incident_detail": (jobs.incident_detail, marts.INCIDENT_DETAIL_SQL),
    "preview_monthly": (jobs.preview_monthly, marts.PREVIEW_SQL),
    "counts_per_year": (jobs.counts_per_year, reports.COUNTS_PER_YEAR_SQL),
    "counts_per_month": (jobs.counts_per_month, reports.COUNTS_PER_MONTH_SQL),
    "count_by_day_of_month": (jobs.count_by_day_of_month, reports.COUNT_BY_DAY_OF_MONTH_SQL),
    "day_hour_trend": (jobs.day_hour_trend, reports.DAY_HOUR_TREND_SQL),
    "busiest_days": (jobs.busiest_days, reports.BUSIEST_DAYS_SQL),
    "breakdown_by_area": (jobs.breakdown_by_area, reports.BREAKDOWN_BY_AREA_SQL),
    "breakdown_by_type": (jobs.breakdown_by_type, reports.BREAKDOWN_BY_TYPE_SQL),
    "breakdown_by_street": (jobs.breakdown_by_street, reports.BREAKDOWN_BY_STREET_SQL),
    "breakdown_by_arrest_status": (jobs.breakdown_by_arrest_status, reports.BREAKDOWN_BY_ARREST_STATUS_SQL),
    "arrest_rate_by_type_year": (jobs.arrest_rate_by_type_year, reports.ARREST_RATE_BY_TYPE_YEAR_SQL),
    "monthly_type_share": (jobs.monthly_type_share, reports.MONTHLY_TYPE_SHARE_SQL),
    "top_streets_per_city_year": (jobs.top_streets_per_city_year, reports.TOP_STREETS_PER_CITY_YEAR_SQL),
    "street_first_last_seen": (jobs.street_first_last_seen, reports.STREET_FIRST_LAST_SEEN_SQL),
    "victim_age_bands": (jobs.victim_age_bands, reports.VICTIM_AGE_BANDS_SQL),
    "cross_city_monthly": (jobs.cross_city_monthly, reports.CROSS_CITY_MONTHLY_SQL),
    "month_over_month_change": (jobs.month_over_month_change, reports.MONTH_OVER_MONTH_CHANGE_SQL),
    "rolling_12_month_counts": (jobs.rolling_12_month_counts, reports.ROLLING_12_MONTH_COUNTS_SQL),
    "year_to_date_counts": (jobs.year_to_date_counts, reports.YEAR_TO_DATE_COUNTS_SQL),
    "monthly_count_anomalies": (jobs.monthly_count_anomalies, reports.MONTHLY_COUNT_ANOMALIES_SQL),
    "year_over_year_change": (jobs.year_over_year_change, reports.YEAR_OVER_YEAR_CHANGE_SQL),
    "source_file_inventory": (jobs.source_file_inventory, SR.SOURCE_FILE_INVENTORY_SQL),
    "distinct_years": (jobs.distinct_years, SR.DISTINCT_YEARS_SQL),
    "row_counts": (jobs.row_counts, SR.ROW_COUNTS_SQL),
    "coordinate_quality": (jobs.coordinate_quality, SR.COORDINATE_QUALITY_SQL),
    "late_filed_rows": (jobs.late_filed_rows, SR.LATE_FILED_ROWS_SQL),
    "case_number_reuse": (jobs.case_number_reuse, SR.CASE_NUMBER_REUSE_SQL),
    "domestic_share_by_beat": (jobs.domestic_share_by_beat, SR.DOMESTIC_SHARE_BY_BEAT_SQL),
    "geo_grid_density": (jobs.geo_grid_density, SR.GEO_GRID_DENSITY_SQL),
    "mocode_frequency": (jobs.mocode_frequency, SR.MOCODE_FREQUENCY_SQL),
    "reporting_lag": (jobs.reporting_lag, SR.REPORTING_LAG_SQL),
    "premises_breakdown": (jobs.premises_breakdown, SR.PREMISES_BREAKDOWN_SQL),
    "victim_demographics": (jobs.victim_demographics, SR.VICTIM_DEMOGRAPHICS_SQL),
    "weapon_usage": (jobs.weapon_usage, SR.WEAPON_USAGE_SQL),
    "clearance_trend": (jobs.clearance_trend, SR.CLEARANCE_TREND_SQL),
    "resolution_breakdown": (jobs.resolution_breakdown, SR.RESOLUTION_BREAKDOWN_SQL),
    "multi_offense_incidents": (jobs.multi_offense_incidents, SR.MULTI_OFFENSE_INCIDENTS_SQL),
    "duplicate_rate_by_month": (jobs.duplicate_rate_by_month, SR.DUPLICATE_RATE_BY_MONTH_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "clearance_time_by_district": (jobs.clearance_time_by_district, SR.CLEARANCE_TIME_BY_DISTRICT_SQL),
    "arrests_by_beat_month": (jobs.arrests_by_beat_month, reports.ARRESTS_BY_BEAT_MONTH_SQL),
    "organized_partition_counts": (jobs.organized_partition_counts, ISQL.ORGANIZED_PARTITION_COUNTS_SQL),
    "conformed_incidents": (jobs.conformed_incidents, ISQL.CONFORMED_ROWS_SQL),
    "staged_incidents": (jobs.staged_incidents, ISQL.STAGED_ROWS_SQL),
    "parse_streets": (jobs.parse_streets, ISQL.PARSE_STREETS_SQL),
    "parse_event_times": (jobs.parse_event_times, ISQL.PARSE_EVENT_TIMES_SQL),
    "dedupe_reports": (jobs.dedupe_reports, ISQL.DEDUPE_REPORTS_SQL),
    "upsert_latest_report_versions": (jobs.upsert_latest_report_versions, versions.LATEST_VERSIONS_SQL),
    "incident_rates": (jobs.incident_rates, CP.INCIDENT_RATES_SQL),
    "trend_by_current_type": (jobs.trend_by_current_type, CP.TREND_BY_CURRENT_TYPE_SQL),
    "corner_incidents": (jobs.corner_incidents, CP.CORNER_INCIDENTS_SQL),
    "hours_by_offense_type": (jobs.hours_by_offense_type, CP.HOURS_BY_OFFENSE_TYPE_SQL),
    "manifest_io": (jobs.manifest_io, manifest.DOWNLOADS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, tables):
    job, sql = CASES[name]
    folder = f"{data_root}/{tables}"
    assert_same_rows(job(spark, folder), duck(folder, sql))
