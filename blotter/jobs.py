"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the typed tables as
``<name>.parquet``.  Jobs that only report build their input lazily from
those tables (organize -> conform -> stage) so Catalyst sees one plan from
scan to result; jobs that maintain stored layers write under the shared
checkpoint folder (see :mod:`blotter.session`).
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profiles as P
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.functions.streets import fill_missing, street_after
from blotter.operators import added_city as AC
from blotter.operators import components as CC
from blotter.operators import model as M
from blotter.operators import near_repeats as NR
from blotter.operators import quality as Q
from blotter.operators import sketches as SK
from blotter.operators import versions as V
from blotter.operators.arrest_history import ArrestHistory
from blotter.operators.versions import VersionTable
from blotter.plans import comparisons as CP
from blotter.plans import csv_folder as CF
from blotter.plans import marts, reports
from blotter.plans import refresh as RF
from blotter.plans import replay as RP
from blotter.plans import source_reports as SR
from blotter.plans import storage as ST
from blotter.session import configure, scratch_path, work_path
from blotter.sources import catalog as CAT
from blotter.sources import downloads as DL
from blotter.sources import exports as EX
from blotter.sources import manifest as MF
from blotter.sources.reports import read_source, read_table, union_all


def job(fn):
    """Mark a function as a job: it applies blotter's session settings
    (UTC wall-clock parsing, adaptive execution, dynamic partition
    overwrite) before building its plan."""
    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, tables_dir, *args, **kwargs)
    return run


# -- shared inputs ------------------------------------------------------------

def organized_rows(spark: SparkSession, tables_dir: str, profile: P.SourceProfile) -> DataFrame:
    return O.organized(read_source(spark, tables_dir, profile), profile)


def distinct_organized(spark: SparkSession, tables_dir: str, profile: P.SourceProfile) -> DataFrame:
    """Kept rows of a source with exact repeats counted once."""
    return C.distinct_reports(organized_rows(spark, tables_dir, profile))


def conformed_incidents(spark: SparkSession, tables_dir: str,
                        sources=P.CONFORMED_SOURCES) -> DataFrame:
    return union_all(C.conform(organized_rows(spark, tables_dir, p), p) for p in sources)


def stored_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows from the stored layers, brought up to date first."""
    return ST.conformed_columns(ST.read_conformed(spark, current_layers(spark, tables_dir)))


def staged_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stage(stored_conformed(spark, tables_dir))


def detail_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.incident_detail_mart(staged_incidents(spark, tables_dir))


def monthly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_summary_mart(staged_incidents(spark, tables_dir))


# -- marts and reports ----------------------------------------------------------

@job
def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: staged rows and victim-age statistics, in one
    plan from the tables to the result, without stored layers."""
    return marts.monthly_summary_mart(C.stage(conformed_incidents(spark, tables_dir)))


@job
def incident_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail row per staged Chicago incident."""
    return detail_mart(spark, tables_dir)


@job
def preview_monthly(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` monthly rows ordered by city and month."""
    return marts.preview(monthly_mart(spark, tables_dir), n=n)


@job
def counts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city and event year (counts, not rates)."""
    return reports.counts_per_year(staged_incidents(spark, tables_dir))


@job
def counts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city, year and month; months without rows are absent."""
    return reports.counts_per_month(staged_incidents(spark, tables_dir))


@job
def count_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed incidents per city, year, month and day of month."""
    return reports.count_by_day_of_month(stored_conformed(spark, tables_dir))


@job
def day_hour_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city, ISO weekday (1 Monday) and hour of day."""
    return reports.day_hour_trend(staged_incidents(spark, tables_dir))


@job
def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 dates with the most conformed incidents per city, ties to the earlier date."""
    return reports.busiest_days(stored_conformed(spark, tables_dir))


@job
def breakdown_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city, year and reporting area (beat, district)."""
    return reports.breakdown_by_area(staged_incidents(spark, tables_dir))


@job
def breakdown_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city, offense type and description."""
    return reports.breakdown_by_type(staged_incidents(spark, tables_dir))


@job
def breakdown_by_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged incidents per city and parsed street."""
    return reports.breakdown_by_street(staged_incidents(spark, tables_dir))


@job
def breakdown_by_arrest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago detail rows per month and arrest outcome."""
    return reports.breakdown_by_arrest_status(detail_mart(spark, tables_dir))


@job
def arrest_rate_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago arrest rate per offense type and year (arrests over known outcomes)."""
    return reports.arrest_rate_by_type_year(detail_mart(spark, tables_dir))


@job
def monthly_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offense type's share of a city's incidents per month."""
    return reports.monthly_type_share(staged_incidents(spark, tables_dir))


@job
def top_streets_per_city_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest parsed streets per city and year."""
    return reports.top_streets_per_city_year(staged_incidents(spark, tables_dir))


@job
def street_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last incident, distinct days and rows per city and street."""
    return reports.street_first_last_seen(staged_incidents(spark, tables_dir))


@job
def victim_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Los Angeles staged rows per year and victim-age band."""
    return reports.victim_age_bands(staged_incidents(spark, tables_dir))


@job
def cross_city_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly records of the three cities side by side, over shared months."""
    return reports.cross_city_monthly(monthly_mart(spark, tables_dir))


@job
def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in monthly records from the previous calendar month."""
    return reports.month_over_month_change(monthly_mart(spark, tables_dir))


@job
def rolling_12_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records over the trailing twelve calendar months, month by month."""
    return reports.rolling_12_month_counts(monthly_mart(spark, tables_dir))


@job
def year_to_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records from January through each month, per city."""
    return reports.year_to_date_counts(monthly_mart(spark, tables_dir))


@job
def monthly_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score of a month against the twelve preceding months; |z| > 3 flagged."""
    return reports.monthly_count_anomalies(monthly_mart(spark, tables_dir))


@job
def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly records per city against the previous year, with percent change."""
    return reports.year_over_year_change(counts_per_year(spark, tables_dir))


@job
def organized_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows per source, event year and month (without writing)."""
    return union_all(O.partition_counts(organized_rows(spark, tables_dir, p).select(*O.PARTITION_COLUMNS))
                     for p in P.ALL_SOURCES)


# -- source-level reports ---------------------------------------------------------

_YEAR_COLUMN = {"chicago": "year"}

# Inclusive latitude and longitude bounds of each city's area.
CITY_BOUNDS = {
    "chicago": ("latitude", "longitude", (41.6, 42.1), (-88.0, -87.5)),
    "los_angeles": ("lat", "lon", (33.6, 34.4), (-118.7, -118.1)),
    "san_francisco": ("y", "x", (37.6, 37.9), (-122.6, -122.3)),
}


def _raw(spark: SparkSession, tables_dir: str, profile: P.SourceProfile) -> DataFrame:
    return read_source(spark, tables_dir, profile)


@job
def source_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL-date rows per export file of every source."""
    return union_all(SR.source_file_inventory(_raw(spark, tables_dir, p), p) for p in P.ALL_SOURCES)


@job
def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years present per source by event time, and for Chicago by the publisher's year."""
    return union_all(SR.distinct_years(_raw(spark, tables_dir, p), p, _YEAR_COLUMN.get(p.key))
                     for p in P.ALL_SOURCES)


@job
def row_counts(spark: SparkSession, tables_dir: str, year: int = 2015, month: int = 1,
               day: int = 1) -> DataFrame:
    """Kept rows per source overall, within one month and on one day."""
    return union_all(SR.row_counts(_raw(spark, tables_dir, p), p, year, month, day)
                     for p in P.ALL_SOURCES)


@job
def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, zero and out-of-area coordinates per source and export file."""
    frames = []
    for key, (lat, lon, lat_rng, lon_rng) in CITY_BOUNDS.items():
        prof = P.profile(key)
        frames.append(SR.coordinate_quality(_raw(spark, tables_dir, prof), key, lat, lon,
                                            lat_rng, lon_rng))
    return union_all(frames)


@job
def late_filed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed in another year's export, and Chicago rows whose year column disagrees."""
    return union_all(SR.late_filed_rows(_raw(spark, tables_dir, p), p, _YEAR_COLUMN.get(p.key))
                     for p in (P.CHICAGO, P.AUSTIN))


@job
def case_number_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago case numbers that cover two or more distinct report ids."""
    return SR.case_number_reuse(_raw(spark, tables_dir, P.CHICAGO), P.CHICAGO)


@job
def domestic_share_by_beat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct Chicago reports flagged domestic per beat and year."""
    return SR.domestic_share_by_beat(_raw(spark, tables_dir, P.CHICAGO), P.CHICAGO)


@job
def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports per 0.01-degree cell and year (Chicago, Los Angeles)."""
    return union_all(SR.geo_grid_density(_raw(spark, tables_dir, p), p, lat, lon)
                     for p, lat, lon in ((P.CHICAGO, "latitude", "longitude"),
                                         (P.LOS_ANGELES, "lat", "lon")))


@job
def mocode_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Los Angeles reports containing each modus-operandi code, per year."""
    return SR.mocode_frequency(_raw(spark, tables_dir, P.LOS_ANGELES), P.LOS_ANGELES)


@job
def reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from occurrence to report for Los Angeles, per year and area."""
    return SR.reporting_lag(_raw(spark, tables_dir, P.LOS_ANGELES), P.LOS_ANGELES)


@job
def premises_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports per premises description (Chicago, Los Angeles)."""
    return (SR.premises_breakdown(_raw(spark, tables_dir, P.CHICAGO), P.CHICAGO, "location_description")
              .unionByName(SR.premises_breakdown(_raw(spark, tables_dir, P.LOS_ANGELES),
                                                 P.LOS_ANGELES, "premis_desc")))


@job
def victim_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Los Angeles reports per year, victim sex and descent, with mean age."""
    return SR.victim_demographics(_raw(spark, tables_dir, P.LOS_ANGELES), P.LOS_ANGELES)


@job
def weapon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Los Angeles reports per weapon and crime description."""
    return SR.weapon_usage(_raw(spark, tables_dir, P.LOS_ANGELES), P.LOS_ANGELES)


@job
def clearance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Austin clearance outcomes per report month with mean days to clear."""
    return SR.clearance_trend(_raw(spark, tables_dir, P.AUSTIN), P.AUSTIN)


@job
def clearance_time_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Austin clearance counts and days to clear per district and year."""
    return SR.clearance_time_by_district(_raw(spark, tables_dir, P.AUSTIN), P.AUSTIN)


@job
def arrests_by_beat_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago incidents and arrests per beat and month."""
    return reports.arrests_by_beat_month(detail_mart(spark, tables_dir))


@job
def resolution_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """San Francisco incidents per year, police district and resolution."""
    return SR.resolution_breakdown(_raw(spark, tables_dir, P.SAN_FRANCISCO), P.SAN_FRANCISCO)


@job
def multi_offense_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """San Francisco incidents with several offense rows and their categories."""
    return SR.multi_offense_incidents(_raw(spark, tables_dir, P.SAN_FRANCISCO), P.SAN_FRANCISCO)


@job
def duplicate_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept rows that are exact repeats, per source and month."""
    return union_all(SR.duplicate_rate_by_month(_raw(spark, tables_dir, p), p) for p in P.ALL_SOURCES)


@job
def dedupe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, distinct and removed rows per source (without writing)."""
    return union_all(SR.dedupe_summary(_raw(spark, tables_dir, p), p.key) for p in P.ALL_SOURCES)


@job
def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL date text with its parsed time and validity."""
    return union_all(O.event_text_status(_raw(spark, tables_dir, p), p) for p in P.ALL_SOURCES)


@job
def parse_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address (NULL filled) with the street its source's rule derives."""
    frames = []
    for p, column in ((P.CHICAGO, "block"), (P.LOS_ANGELES, "location"), (P.AUSTIN, "go_location")):
        address = fill_missing(F.col(column))
        frames.append(_raw(spark, tables_dir, p).select(
            F.lit(p.key).alias("source"), address.alias("address"),
            p.mapping["street"]().alias("street")))
    return union_all(frames)


@job
def approx_distinct_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct streets per city and month."""
    return SR.approx_distinct_streets(staged_incidents(spark, tables_dir))


@job
def approx_victim_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of Los Angeles victim age per month."""
    return SR.approx_victim_age_quantiles(staged_incidents(spark, tables_dir))


@job
def incident_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly incidents per resident and square mile, for each city and reporting area."""
    return CP.incident_rates(staged_incidents(spark, tables_dir), read_table(spark, tables_dir, "area_census"))


@job
def trend_by_current_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago reports per year under today's offense names; the names that
    each code has had are stored beside."""
    root = layer_root(spark, tables_dir, "offense_names")
    CP.names_by_year(distinct_organized(spark, tables_dir, P.CHICAGO)).write.mode("overwrite").parquet(f"{root}/by_year")
    by_year = spark.read.parquet(f"{root}/by_year")
    CP.code_names(by_year).write.mode("overwrite").parquet(f"{root}/codes")
    return CP.trend_by_current_type(by_year)


@job
def corner_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports per street corner of Los Angeles and San Francisco."""
    corners = ((P.LOS_ANGELES, CP.los_angeles_corner()), (P.SAN_FRANCISCO, CP.san_francisco_corner()))
    return union_all(CP.corner_incidents(distinct_organized(spark, tables_dir, p), p.city, corner) for p, corner in corners)


@job
def hours_by_offense_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports per offense type and hour of day (Chicago, Los Angeles, San Francisco)."""
    hours = ((P.CHICAGO, "primary_type", F.hour("timestamp")), (P.LOS_ANGELES, "crm_cd_desc", CP.hour_of_number("time_occ")),
             (P.SAN_FRANCISCO, "category", CP.hour_of_text("time")))
    return union_all(CP.hours_by_offense_type(distinct_organized(spark, tables_dir, p), p.city, offense, hour)
                     for p, offense, hour in hours)


# -- quality ------------------------------------------------------------------------

@job
def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULLs of every column of every report table, one pass per table."""
    return union_all(Q.null_counts(_raw(spark, tables_dir, p), p.table) for p in P.ALL_SOURCES)


@job
def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated non-NULL report ids in raw and staged data, per city."""
    frames = []
    for p in P.CONFORMED_SOURCES:
        raw_ids = _raw(spark, tables_dir, p).select(F.col(p.id_column).cast("string").alias("id"))
        frames.append(Q.repeated_values(raw_ids, "id").select(
            F.lit("raw").alias("layer"), F.lit(p.city).alias("city"),
            F.col("value").alias("id"), "occurrences"))
    staged = staged_incidents(spark, tables_dir)
    frames.append(staged.where(F.col("id").isNotNull())
                        .groupBy("city", "id").agg(F.count(F.lit(1)).alias("occurrences"))
                        .where(F.col("occurrences") > 1)
                        .select(F.lit("staged").alias("layer"), "city", "id", "occurrences"))
    return union_all(frames)


@job
def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, sentinels, empty strings and distinct values per conformed column, city and year."""
    return Q.column_profile(stored_conformed(spark, tables_dir))


@job
def run_declared_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the declared unique and not-null tests on staged data and the monthly mart."""
    staged = staged_incidents(spark, tables_dir)
    return Q.declared_test_failures(staged, marts.monthly_summary_mart(staged))


@job
def reconcile_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer and source: converted = null_date + rejected +
    organized, and organized = conformed + duplicates."""
    frames = []
    for p in P.CONFORMED_SOURCES:
        raw = _raw(spark, tables_dir, p)
        counts = O.layer_counts(raw, p)
        conformed = C.conform(O.organized(raw, p), p)
        # One pass over the conformed rows gives both counts, so the
        # repeat-removal shuffle runs once per source.
        layer_n = conformed.groupBy(F.lit(p.key).alias("source")).agg(
            F.count(F.lit(1)).alias("conformed"),
            F.count_if(C.staged_year_filter([p])).alias("staged"))
        frames.append(counts.join(layer_n, "source", "left").fillna(0, ["conformed", "staged"]))
    out = union_all(frames)
    return out.select("source", "converted", "null_date", "rejected", "organized",
                      (F.col("organized") - F.col("conformed")).alias("duplicates"),
                      "conformed", "staged")


# -- stored layers ----------------------------------------------------------------

def lasting_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job keeps what outlasts changes of the tables in ``tables_dir``."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "lasting", digest, name)


def current_layers(spark: SparkSession, tables_dir: str) -> str:
    """The root of the stored layers that all jobs share, after taking in
    export files that are new, changed or gone."""
    root = lasting_root(spark, tables_dir, "layers")
    RF.refresh_layers(spark, root, [(p, read_source(spark, tables_dir, p)) for p in P.ALL_SOURCES])
    return root


def layer_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job that starts afresh keeps its layers: keyed by the input
    folder and the state of its report files, so runs over different inputs
    never mix and no row or month is left over from before."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    version = ST.input_version(spark, [f"{tables_dir}/{p.table}.parquet" for p in P.ALL_SOURCES])
    return work_path(spark, "layers", digest, version, name)


def build_organized(spark: SparkSession, tables_dir: str, root: str,
                    sources=P.ALL_SOURCES) -> None:
    for p in sources:
        ST.write_organized(read_source(spark, tables_dir, p), p, root)


def build_conformed(spark: SparkSession, root: str, sources=P.CONFORMED_SOURCES) -> None:
    for p in sources:
        ST.write_conformed(ST.read_organized(spark, root, p), p, root)


def stored_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows over the stored conformed layer; also published as one
    temporary view per city (``stg_<city>``) and one over all cities."""
    staged = C.stage(ST.read_conformed(spark, root))
    staged.createOrReplaceTempView("stg_incidents")
    for p in P.CONFORMED_SOURCES:
        staged.where(F.col("city") == p.city).createOrReplaceTempView(f"stg_{p.key}")
    return staged


@job
def organize_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the organized layer (partitioned by source, event year and
    month, rejects quarantined) and report its rows per partition."""
    root = layer_root(spark, tables_dir, "shared")
    build_organized(spark, tables_dir, root)
    return ST.organized_counts(spark, root)


@job
def organize_sf_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organize the historical San Francisco file (all columns, names
    normalized, partitioned by event year and month) and summarize it per
    month and category."""
    root = layer_root(spark, tables_dir, "sf_history")
    ST.write_organized(read_source(spark, tables_dir, P.SAN_FRANCISCO), P.SAN_FRANCISCO, root)
    return SR.sf_history_summary(ST.read_organized(spark, root, P.SAN_FRANCISCO))


@job
def conform_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed layer, with the months of new or changed exports rewritten."""
    return stored_conformed(spark, tables_dir)


@job
def stage_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish staged views (one per city) over the stored conformed
    layer."""
    return C.select_staged(stored_staged(spark, current_layers(spark, tables_dir)))


@job
def incident_detail_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the Chicago detail mart as a table, replaced each run."""
    root = layer_root(spark, tables_dir, "marts")
    return ST.materialize(detail_mart(spark, tables_dir), f"{root}/incident_detail",
                          "incident_detail_mart")


@job
def monthly_summary_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the monthly mart as a table, replaced each run."""
    root = layer_root(spark, tables_dir, "marts")
    return ST.materialize(monthly_mart(spark, tables_dir), f"{root}/monthly_summary",
                          "monthly_summary_mart")


@job
def preview_detail(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the Chicago detail mart in a total order."""
    order = ("time_stamp", "id", "street", "area", "type", "description", "arrest_status")
    return marts.preview(detail_mart(spark, tables_dir), order, n)


@job
def conform_with_extra_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows with place, coordinates, domestic flag, weapon and
    victim, stored by city, year and month like the nine columns alone."""
    layers, root = current_layers(spark, tables_dir), layer_root(spark, tables_dir, "extra")
    rows = union_all(C.conform(ST.read_organized(spark, layers, p), p, extra=True) for p in P.CONFORMED_SOURCES)
    ST.write_partitioned(C.with_period(rows), f"{root}/conformed", ST.CONFORMED_PARTITIONS)
    return spark.read.schema(C.with_period(rows).schema).parquet(f"{root}/conformed").select(*rows.columns)


@job
def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take new, changed and withdrawn export files into the stored layers
    and report each month's rows before and after."""
    tables = [(p, read_source(spark, tables_dir, p)) for p in P.ALL_SOURCES]
    return RF.refresh_with_changes(spark, lasting_root(spark, tables_dir, "layers"), tables)


@job
def csv_folder_to_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of CSV exports in any declared layout to the monthly summary
    of every city."""
    return CF.build_from_csv(spark, folder, lasting_root(spark, folder, "csv"))


@job
def late_row_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per city and month that only later exports delivered."""
    root = current_layers(spark, tables_dir)
    return union_all(SR.late_row_impact(ST.read_organized(spark, root, p), p) for p in P.CONFORMED_SOURCES)


@job
def near_repeat_offenses(spark: SparkSession, tables_dir: str, feet: float = 1000, days: int = 14) -> DataFrame:
    """How often a Chicago offense follows another of its type nearby, per type and year."""
    return NR.near_repeats(organized_rows(spark, tables_dir, P.CHICAGO), feet, days)


@job
def keep_arrest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the Chicago exports to the persistent arrest history and return its periods."""
    history = ArrestHistory(spark, f"{lasting_root(spark, tables_dir, 'arrest-history')}/versions")
    history.add(read_source(spark, tables_dir, P.CHICAGO))
    return history.periods()


@job
def replay_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair Chicago and Los Angeles dates written with dashes and return
    their rows to the conformed data, in new layers that leave the shared ones alone."""
    root, sources = scratch_path(spark, "replay"), (P.CHICAGO, P.LOS_ANGELES)
    RF.refresh_layers(spark, root, [(p, read_source(spark, tables_dir, p)) for p in sources])
    return RP.replay_rejected(spark, root, sources)


@job
def conform_san_francisco(spark: SparkSession, tables_dir: str) -> DataFrame:
    """San Francisco's incidents in the shared schema, conformed, staged and
    summarized beside the other cities in layers of their own."""
    raw = read_source(spark, tables_dir, P.SAN_FRANCISCO)
    columns = {"id": "pdid", "type": "category", "description": "descript", "status": "resolution", "area": "pddistrict"}
    added = AC.mapped_source(P.SAN_FRANCISCO, raw, columns, "address", street_after(" Block of "), staged_years=(2003, 2018))
    root = lasting_root(spark, tables_dir, "with-san-francisco")
    RF.refresh_layers(spark, root, [(added, raw), *((p, read_source(spark, tables_dir, p)) for p in P.CONFORMED_SOURCES)])
    return ST.conformed_columns(ST.read_conformed(spark, root, added.city))


@job
def read_period(spark: SparkSession, tables_dir: str, city: str = "Chicago", year: int = 2015,
                month: int | None = 6, day: int | None = None) -> DataFrame:
    """Conformed rows of one city in a year (and month, and day)."""
    root = current_layers(spark, tables_dir)
    return ST.conformed_columns(ST.read_conformed(spark, root, city, year, month, day))


@job
def backfill_periods(spark: SparkSession, tables_dir: str,
                     cities=("Chicago", "Los Angeles", "Austin"),
                     first: str = "2015-01", last: str = "2016-12") -> DataFrame:
    """Rebuild a range of conformed months from the organized layer."""
    root = current_layers(spark, tables_dir)
    return ST.backfill_periods(spark, root, cities, first, last)


@job
def available_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organized city-months and whether the stored conformed data holds
    them."""
    root = current_layers(spark, tables_dir)
    return ST.available_periods(spark, root)


@job
def resume_conform_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform every pending city-month with a durable ledger, so a stopped
    run restarts where it left off."""
    root = layer_root(spark, tables_dir, "resume")
    build_organized(spark, tables_dir, root, P.CONFORMED_SOURCES)
    return ST.resume_conform(spark, root)


@job
def publish_yearly_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External and month-partitioned tables per city and year over the
    stored conformed layer."""
    root = current_layers(spark, tables_dir)
    return ST.publish_yearly_tables(spark, root)


@job
def refresh_marts_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the organized and conformed layers up to date, stage them and
    replace both marts; declared tests run at the end.  Returns rows per
    layer."""
    root = current_layers(spark, tables_dir)
    staged = stored_staged(spark, root)
    detail = ST.materialize(marts.incident_detail_mart(staged), f"{root}/marts/incident_detail",
                            "incident_detail_mart")
    monthly = ST.materialize(RF.read_monthly_mart(spark, root), f"{root}/marts/monthly_summary",
                             "monthly_summary_mart")
    failures = Q.declared_test_failures(staged, monthly)
    failures.write.mode("overwrite").parquet(f"{root}/tests")
    organized = ST.organized_counts(spark, root).agg(F.lit("organized").alias("layer"), F.sum("rows").alias("rows"))
    layers = [
        ST.read_conformed(spark, root).select(F.lit("conformed").alias("layer")),
        staged.select(F.lit("staged").alias("layer")),
        detail.select(F.lit("detail").alias("layer")),
        monthly.select(F.lit("monthly").alias("layer")),
    ]
    return organized.union(union_all(layers).groupBy("layer").agg(F.count(F.lit(1)).alias("rows")))


@job
def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each source's distinct rows (keeping a source_file from one of
    the copies) and report input, distinct and removed rows."""
    root = layer_root(spark, tables_dir, "dedupe")
    frames = []
    for p in P.ALL_SOURCES:
        raw = read_source(spark, tables_dir, p)
        path = f"{root}/distinct/source={p.key}"
        C.distinct_with_lineage(raw).write.mode("overwrite").parquet(path)
        distinct_n = spark.read.parquet(path).groupBy(F.lit(p.key).alias("source")).agg(
            F.count(F.lit(1)).alias("distinct_rows"))
        input_n = raw.groupBy(F.lit(p.key).alias("source")).agg(F.count(F.lit(1)).alias("input_rows"))
        frames.append(input_n.join(distinct_n, "source", "left").fillna(0, ["distinct_rows"]))
    return (union_all(frames)
            .withColumn("removed_rows", F.col("input_rows") - F.col("distinct_rows"))
            .select("source", "input_rows", "distinct_rows", "removed_rows"))


# -- exports, manifest and catalog pages ---------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


@job
def route_export_layouts(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each export file's layout by its header; strict mode raises an error
    naming every file that fits none."""
    routed = EX.route_layouts(_lines(spark, tables_dir))
    if strict:
        EX.require_fitting(routed)
    return routed


@job
def convert_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite every fitting export file as typed Parquet (malformed lines
    to a side output, unfitting files listed) and summarize each file."""
    root = layer_root(spark, tables_dir, "convert")
    lines = _lines(spark, tables_dir)
    routed = EX.route_layouts(lines)
    EX.write_converted(lines, routed, root)
    return EX.conversion_summary(lines, routed)


@job
def export_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, short, long, open-quote lines and header fit per export file."""
    return EX.line_defects(_lines(spark, tables_dir))


@job
def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names per file and position, normalized the project's way."""
    return EX.header_names(_lines(spark, tables_dir))


@job
def schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type per header position over each file's well-formed lines."""
    return EX.infer_schema(_lines(spark, tables_dir))


@job
def dataset_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names, city keys and raw and converted paths from manifest titles."""
    return MF.dataset_slugs(read_table(spark, tables_dir, "portal_manifest"))


@job
def manifest_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the manifest as CSV and JSON, read both back, compare them and
    return (file name, URL) pairs."""
    root = layer_root(spark, tables_dir, "manifest")
    return MF.round_trip(spark, read_table(spark, tables_dir, "portal_manifest"), root)


@job
def extract_catalog_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset result (id, title, link) of the stored catalog pages."""
    return CAT.extract_links(read_table(spark, tables_dir, "catalog_pages"))


@job
def diff_manifest_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets that are new, gone, the same or changed in the stored catalog pages."""
    return DL.diff_with_catalog(read_table(spark, tables_dir, "portal_manifest"), read_table(spark, tables_dir, "catalog_pages"))


@job
def audit_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every dataset of the manifest arrived whole; what to download
    again is written beside, with its address."""
    manifest = read_table(spark, tables_dir, "portal_manifest")
    audited = DL.audit(manifest, _lines(spark, tables_dir))
    again = f"{layer_root(spark, tables_dir, 'downloads')}/again"
    DL.to_download_again(audited, manifest).write.mode("overwrite").parquet(again)
    return audited


# -- versions, case links, sketches and the arrest model ----------------------------

@job
def upsert_latest_report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the Chicago exports into a persistent id-keyed table of latest
    versions and return the table.

    "Latest wins" is associative, commutative and idempotent, so merging
    every arrived file in one job gives exactly the table that merging them
    one at a time in any order gives, with one pass over the data instead of
    one full-table rewrite per file.  The stream version merges per
    micro-batch into the same kind of table."""
    root = lasting_root(spark, tables_dir, "versions")
    table = VersionTable(spark, f"{root}/table")
    final = table.merge(read_source(spark, tables_dir, P.CHICAGO))
    if final is None:
        return spark.createDataFrame([], V.VERSION_DDL)
    return final


@job
def link_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chicago (id, case number) pairs grouped into connected cases."""
    return CC.link_case_records(read_source(spark, tables_dir, P.CHICAGO))


@job
def approx_top_blocks(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Blocks holding at least ``min_share`` of their event year's kept
    Chicago rows, found and counted with a Count-Min sketch."""
    kept = organized_rows(spark, tables_dir, P.CHICAGO)
    hh = SK.heavy_hitters(kept, "yr", "block", min_share)
    return hh.select(F.col("yr").cast("int").alias("yr"), "block", "est_records",
                     F.col("group_rows").alias("year_rows"))


@job
def arrest_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on event years up to 2019, save and reload the model, and
    score 2020-2022: ``id, case_number, p_arrest``."""
    root = layer_root(spark, tables_dir, "arrest_model")
    rows = distinct_organized(spark, tables_dir, P.CHICAGO).where(F.col("arrest").isNotNull())
    feats = M.features(rows)
    scored = M.train_save_score(feats, f"{root}/model")
    return scored.select("id", "case_number", "p_arrest")
