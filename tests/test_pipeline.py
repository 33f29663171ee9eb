"""Laws of the organize -> conform -> stage -> marts pipeline on rows made
up in the test and on the shared tables."""

import datetime as dt

from pyspark.sql import functions as F

from blotter import jobs
from blotter import profiles as P
from blotter.operators import conform as C
from blotter.operators import organize as O
from blotter.plans import marts
from blotter.sources.reports import read_source

CHI_DDL = ("source_file string, id bigint, case_number string, date string, block string, "
           "primary_type string, description string, arrest boolean, beat string, ward int, year int")


def chicago_rows(spark, rows):
    return spark.createDataFrame(rows, CHI_DDL)


def test_exact_repeats_removed_before_projection(spark):
    rows = [  # invented reports
        ("f1", 1, "HA1", "01/02/2015 10:00:00 AM", "012XX W MADISON ST", "THEFT", "X", True, "0111", 1, 2015),
        ("f2", 1, "HA1", "01/02/2015 10:00:00 AM", "012XX W MADISON ST", "THEFT", "X", True, "0111", 1, 2015),
        ("f1", 2, "HA2", "01/03/2015 10:00:00 AM", "012XX W MADISON ST", "THEFT", "X", False, "0111", 1, 2015),
        ("f1", 2, "HA2", "01/03/2015 10:00:00 AM", "012XX W MADISON ST", "THEFT", "X", False, "0111", 2, 2015),
        ("f1", 3, "HA3", None, "X", "THEFT", "X", None, "0111", 1, 2015),
        ("f1", 4, "HA4", "02/30/2015 10:00:00 AM", "X", "THEFT", "X", None, "0111", 1, 2015),
        ("f1", 5, "HA5", "01/01/2011 10:00:00 AM", None, "THEFT", "X", None, "0111", 1, 2010),
    ]
    raw = chicago_rows(spark, rows)
    conformed = C.conform(O.organized(raw, P.CHICAGO), P.CHICAGO)
    got = sorted((r["id"], r["status"], r["street"]) for r in conformed.collect())
    assert got == [("HA1", "true", "MADISON ST"), ("HA2", "false", "MADISON ST"),
                   ("HA2", "false", "MADISON ST"), ("HA5", None, "UNKNOWN")]
    assert [r["text"] for r in O.rejected(raw, P.CHICAGO).collect()] == ["02/30/2015 10:00:00 AM"]
    kept = O.organized(raw, P.CHICAGO).where(F.col("case_number") == "HA5").first()
    assert (kept["yr"], kept["mon"], kept["year"]) == (2011, 1, 2010)


def test_ages_and_staging(spark):
    conformed = spark.createDataFrame([
        ("1", dt.datetime(2015, 3, 1), "Los Angeles", "S", "T", "D", "s", "a", 20),
        ("2", dt.datetime(2015, 3, 2), "Los Angeles", "S", "T", "D", "s", "a", 40),
        ("3", dt.datetime(2015, 3, 3), "Los Angeles", "S", "T", "D", "s", "a", 0),
        ("4", dt.datetime(2015, 3, 4), "Los Angeles", "S", "T", "D", "s", "a", None),
        ("5", dt.datetime(2015, 3, 5), "Los Angeles", "S", "T", "D", "s", "a", 9999),
        ("6", dt.datetime(2022, 3, 5), "Chicago", "S", "T", "D", "true", "a", 9999),
        ("7", dt.datetime(2021, 3, 5), "Chicago", "S", "Ty", "De", "true", "a", 9999),
    ], P.CONFORMED_DDL)
    staged = C.stage(conformed)
    assert staged.where("city = 'Chicago'").count() == 1
    assert staged.where("city = 'Chicago'").first()["type"] == "ty"
    monthly = {r["city"]: r for r in marts.monthly_summary_mart(staged).collect()}
    la = monthly["Los Angeles"]
    assert (la["records"], la["youngest_victim"], la["avg_victim_age"], la["oldest_victim"]) == (5, 0, 20.0, 40)
    ch = monthly["Chicago"]
    assert (ch["records"], ch["youngest_victim"], ch["avg_victim_age"]) == (1, None, None)
    detail = marts.incident_detail_mart(staged).first()
    assert detail["arrest_status"] == "arrested" and detail["trunc_to_mon"] == dt.datetime(2021, 3, 1)


def test_layer_laws(spark, sf001):
    rec = {r["source"]: r for r in jobs.reconcile_layer_counts(spark, sf001).collect()}
    for p in P.CONFORMED_SOURCES:
        r = rec[p.key]
        raw_n = read_source(spark, sf001, p).count()
        assert r["converted"] == raw_n == r["null_date"] + r["rejected"] + r["organized"]
        assert r["organized"] == r["conformed"] + r["duplicates"]
    monthly_total = jobs.monthly_summary(spark, sf001).agg(F.sum("records")).first()[0]
    assert monthly_total == sum(rec[p.key]["staged"] for p in P.CONFORMED_SOURCES)


def test_conform_refuses_source_without_mapping(spark, sf001):
    import pytest
    raw = read_source(spark, sf001, P.SAN_FRANCISCO)
    with pytest.raises(C.NoConformMappingError, match="san_francisco"):
        C.conform(O.organized(raw, P.SAN_FRANCISCO), P.SAN_FRANCISCO)


def test_plans_stay_in_the_jvm_and_prune(spark, sf001):
    plan = jobs.monthly_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = jobs.coordinate_quality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,latitude:float,longitude:float>" in scan


def test_case_number_reuse_made_up_rows(spark):
    from blotter.plans.source_reports import case_number_reuse
    rows = [  # invented reports
        ("f", 1, "HA1", "01/02/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015),
        ("f", 2, "HA1", "01/05/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015),
        ("f", 2, "HA1", "bad", "B", "T", "D", True, "1", 1, 2015),
        ("f", None, "HA1", "01/09/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015),
        ("f", 3, "HA2", "01/02/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015),
        ("f", 3, "HA2", "01/03/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015),
    ]
    got = [tuple(r) for r in case_number_reuse(chicago_rows(spark, rows), P.CHICAGO).collect()]
    assert got == [("HA1", 2, 3, dt.datetime(2015, 1, 2, 10), dt.datetime(2015, 1, 5, 10))]


def test_date_text_is_parsed_once_per_row(spark, sf001):
    """Validity and staged-year filters must not re-evaluate the parse."""
    plan = jobs.monthly_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("gettimestamp(") == len(P.CONFORMED_SOURCES)


PLAN_JOBS = ["counts_per_month", "top_streets_per_city_year", "null_profile", "parse_streets",
             "parse_event_times", "export_line_defects", "schema_inference", "extract_catalog_links",
             "mocode_frequency", "duplicate_rate_by_month", "check_not_null", "approx_distinct_streets"]


def test_default_paths_have_no_python_evaluation(spark, sf001):
    for name in PLAN_JOBS:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_strict_dates_name_files(spark):
    import pytest
    rows = [("f9", 1, "HA1", "02/30/2015 10:00:00 AM", "B", "T", "D", True, "1", 1, 2015)]  # invented
    with pytest.raises(O.InvalidDateError, match="f9: 1"):
        O.require_valid_dates(chicago_rows(spark, rows), P.CHICAGO)
    O.require_valid_dates(chicago_rows(spark, rows[:0]), P.CHICAGO)
