"""Release marts only after the declared tests they depend on have passed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import quality as Q
from blotter.plans import marts
from blotter.plans import storage as ST

RESULT = "mart string, failures bigint, released boolean, incidents bigint"


def release_marts(spark: SparkSession, staged: DataFrame, root: str, tables: dict[str, str], tested: bool = True) -> DataFrame:
    """Build the ``monthly`` and ``detail`` marts beside the released ones and
    replace each if no test that it depends on fails.

    ``tables`` names the catalog table of each mart.  The monthly mart depends
    on all declared tests, the detail mart on none.  Failing tests are kept
    by model, column and value under ``root``.  A table points to its new
    build only when that is complete, so readers always find a whole mart.
    Returns a row per mart with its failures, whether it was released, and
    the incidents in the mart that readers now find.
    """
    build = f"{root}/{uuid.uuid4().hex}"
    marts.monthly_summary_mart(staged).write.parquet(f"{build}/monthly")
    marts.incident_detail_mart(staged).write.parquet(f"{build}/detail")
    failures = {"monthly": 0, "detail": 0}
    if tested:
        Q.declared_test_failures(staged, spark.read.parquet(f"{build}/monthly")).write.parquet(f"{build}/failures")
        failures["monthly"] = spark.read.parquet(f"{build}/failures").count()
    rows = []
    for mart, incidents in (("monthly", F.sum("records")), ("detail", F.count(F.lit(1)))):
        released = failures[mart] == 0
        if released:
            ST.point_table(spark, tables[mart], f"{build}/{mart}")
        found = spark.table(tables[mart]).agg(incidents).first()[0] if spark.catalog.tableExists(tables[mart]) else 0
        rows.append((mart, failures[mart], released, found or 0))
    return spark.createDataFrame(rows, RESULT)
