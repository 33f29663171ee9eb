"""Graph, version, sketch and model operators against brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import profiles as P
from blotter.operators.components import link_case_records
from blotter.operators.versions import VERSION_COLUMNS, merge


def brute_links(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, c in pairs:
        nodes = ([("c", c)] if c is not None else []) + ([("i", i)] if i is not None else [])
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            parent[find(nodes[0])] = find(nodes[1])
    groups = {}
    for i, c in pairs:
        root = find(("c", c) if c is not None else ("i", i))
        groups.setdefault(root, []).append((i, c))
    out = {}
    for members in groups.values():
        cases = [c for _, c in members if c is not None]
        gid = min(cases) if cases else str(min(i for i, _ in members))
        for m in members:
            out[m] = (gid, len(members))
    return out


def test_link_case_records_small_chain(spark):
    rows = [(1, "B"), (2, "B"), (2, "A"), (3, "C"), (None, "C"), (4, None), (5, "D"), (5, "E"),
            (6, "E"), (None, "Z"), (1, "B")]
    df = spark.createDataFrame(rows, "id bigint, case_number string")
    got = {(r["id"], r["case_number"]): (r["group_id"], r["group_size"])
           for r in link_case_records(df).collect()}
    assert got == brute_links(set(rows))
    assert got[(1, "B")] == ("A", 3)


def test_link_case_records_long_chain(spark):
    rows = []
    for k in range(40):  # a path id0-c0-id1-c1-... that needs many label rounds
        rows += [(k, f"C{k:03d}"), (k + 1, f"C{k:03d}")]
    df = spark.createDataFrame(rows, "id bigint, case_number string")
    got = {r["group_size"] for r in link_case_records(df).collect()}
    assert got == {80}


def test_link_case_records_on_table(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/chicago_reports.parquet", columns=["id", "case_number"])
    pairs = {(None if pd.isna(i) else int(i), c) for i, c in pdf.itertuples(index=False)
             if not (pd.isna(i) and c is None)}
    got = {(r["id"], r["case_number"]): (r["group_id"], r["group_size"])
           for r in jobs.link_case_records(spark, sf001).collect()}
    assert got == brute_links(pairs)


def test_versions_order_free_and_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/chicago_reports.parquet")
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    once = merge(None, raw)
    random.Random(7).shuffle(files)
    table = None
    for f in files + files[:3]:
        table = merge(table, raw.where(F.col("source_file") == f)).checkpoint()
    a = once.select(*VERSION_COLUMNS)
    b = table.select(*VERSION_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pdf = raw.where("id IS NOT NULL AND updated_on IS NOT NULL").toPandas()
    best = pdf.sort_values(["updated_on", "source_file"]).groupby("id").tail(1)
    got = {r["id"]: (r["updated_on"], r["source_file"]) for r in once.collect()}
    assert len(got) == len(best)
    for r in best.itertuples():
        assert got[r.id] == (r.updated_on.to_pydatetime(), r.source_file)


def test_heavy_hitters_meet_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r["yr"], r["block"]): (r["est_records"], r["year_rows"])
           for r in jobs.approx_top_blocks(spark, folder).collect()}
    kept = jobs.organized_rows(spark, folder, P.CHICAGO)
    exact = kept.where("block IS NOT NULL").groupBy("yr", "block").count().toPandas()
    totals = exact.groupby("yr")["count"].sum().to_dict()
    for r in exact.itertuples():
        share = r.count / totals[r.yr]
        if share >= 0.01:
            assert (r.yr, r.block) in got
        if share < 0.005:
            assert (r.yr, r.block) not in got
        if (r.yr, r.block) in got:
            est, n = got[(r.yr, r.block)]
            assert n == totals[r.yr]
            assert abs(est - r.count) <= 0.001 * n


def test_approximations_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    staged = jobs.staged_incidents(spark, folder)
    exact = {(r["city"], r["m"]): r["n"] for r in staged.groupBy(
        "city", F.trunc(F.col("time_stamp").cast("date"), "month").alias("m")).agg(
        F.count_distinct("street").alias("n")).collect()}
    approx = jobs.approx_distinct_streets(spark, folder).collect()
    ok = sum(1 for r in approx if abs(r["distinct_streets"] - exact[(r["city"], r["month"].date())])
             <= 0.05 * exact[(r["city"], r["month"].date())])
    assert ok >= 0.95 * len(approx)
    la = staged.where("city = 'Los Angeles' AND victim_age IS NOT NULL AND victim_age <> 9999 "
                      "AND victim_age > 0").toPandas()
    la["m"] = la["time_stamp"].dt.to_period("M").dt.to_timestamp()
    for r in jobs.approx_victim_age_quantiles(spark, folder).collect():
        ages = sorted(la[la.m == pd.Timestamp(r["month"])].victim_age)
        assert r["ages"] == len(ages)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for a in ages if a < v)
            hi = sum(1 for a in ages if a <= v)
            target = q * len(ages)
            assert lo - 0.01 * len(ages) <= target <= hi + 0.01 * len(ages) + 1


@pytest.mark.slow
def test_arrest_model_quality(spark, sf001, scratch):
    from blotter.operators import model as M
    rows = jobs.distinct_organized(spark, sf001, P.CHICAGO).where("arrest IS NOT NULL")
    scored = M.train_save_score(M.features(rows), f"{scratch}/model")
    assert scored.agg(F.min("p_arrest"), F.max("p_arrest")).first()[0] >= 0
    assert M.auc(scored) >= 0.70
    assert scored.count() == rows.where(F.year("timestamp").between(2020, 2022)).count()


def test_arrest_model_works_out_its_features_once(spark, scratch):
    from blotter.operators import model as M
    # Reports made up for the test.
    rows = spark.range(60).selectExpr(
        "id", "'HX' || id AS case_number", "make_timestamp_ntz(2018 + CAST(id % 4 AS INT), 5, 1, CAST(id % 24 AS INT), 0, 0) AS timestamp",
        "id % 3 = 0 AS arrest", "'THEFT' AS primary_type", "'OVER $' || id % 5 AS description", "'STREET' AS location_description",
        "'0111' AS beat", "CAST(id % 2 AS INT) AS ward", "id % 2 = 0 AS domestic")
    seen = spark.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    scored = M.train_save_score(M.features(rows.where(F.udf(count, "boolean")("id"))), f"{scratch}/model")
    assert scored.count() == 30 and seen.value == 60
