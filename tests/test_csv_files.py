"""Real CSV files: lines written out as files by the test, read back with
Spark's CSV source against the declared layouts, compared with the
line-based conversion."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.streets import python_rule
from blotter.sources import csv_files
from blotter.sources.exports import (UnfittingHeaderError, data_lines, route_layouts,
                                     typed_rows)


def write_files(spark, lines, folder):
    """Write each file's lines, in order, as one CSV file."""
    pdf = lines.orderBy("file_path", "line_no").toPandas()
    paths = []
    for i, (path, grp) in enumerate(pdf.groupby("file_path", sort=True)):
        target = os.path.join(folder, f"f{i:03d}.csv")
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(grp["line"]) + "\n")
        paths.append((path, target))
    return paths


def test_csv_files_round_trip(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    paths = write_files(spark, lines, scratch)
    routed = route_layouts(lines)
    layouts = {p: r["layout"] for p, r in ((r["file_path"], r) for r in routed.collect())}
    good = [(src, tgt) for src, tgt in paths if layouts[src] is not None
            and layouts[src] != "san_francisco_35"]
    with pytest.raises(UnfittingHeaderError):
        csv_files.convert_files(spark, [t for _, t in paths], f"{scratch}/out")
    got_routing = {r["file_path"].split("/")[-1]: r["layout"] for r in
                   csv_files.file_headers(spark, [t for _, t in paths]).collect()}
    assert got_routing == {os.path.basename(t): layouts[s] for s, t in paths}
    # Well-formed files agree with the line-based conversion row for row.
    body = data_lines(lines, routed)
    for src, tgt in good:
        layout = layouts[src]
        clean = body.where((F.col("file_path") == src))
        if clean.where("malformed").count() > 0:
            continue
        a = typed_rows(clean, layout).drop("source_path")
        b = csv_files.read_layout(spark, [tgt], layout).drop("source_path")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, src


def test_python_rule_runs_in_arrow_batches(spark):
    rule = python_rule(lambda s: s.split()[-1].lower())
    df = spark.createDataFrame([("100 MAIN ST",), (None,)], "a string")
    assert [r[0] for r in df.select(rule(F.col("a"))).collect()] == ["st", None]


def test_file_inventory_and_inferred_schema(spark, scratch):
    import os
    for sub in ("a", "b"):
        os.makedirs(f"{scratch}/{sub}", exist_ok=True)
        with open(f"{scratch}/{sub}/piece.csv", "w") as fh:  # invented export for the test
            fh.write("ID,Name,Score\n1,x,1.5\n2,y,2\n" + ("3,z,3\n" if sub == "b" else ""))
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not an export\n")
    inv = {r["file_path"].split("/")[-2]: r["lines"]
           for r in csv_files.file_inventory(spark, scratch).collect()}
    assert inv == {"a": 3, "b": 4}
    got = [tuple(r) for r in csv_files.inferred_schema(spark, [f"{scratch}/a/piece.csv"]).collect()]
    assert got == [(1, "ID", "int"), (2, "Name", "string"), (3, "Score", "double")]


def test_path_rules_and_corrupt_column(spark, scratch):
    from blotter.profiles import LAYOUTS
    header = ",".join(h for h, _ in LAYOUTS["austin_13"])
    rows = [("raw/austin/2015/a.csv", 1, header), ("raw/x/b.csv", 1, "A,B")]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    by_header = {r["file_path"]: r["layout"] for r in route_layouts(lines).collect()}
    assert by_header == {"raw/austin/2015/a.csv": "austin_13", "raw/x/b.csv": None}
    by_path = {r["file_path"]: r["layout"] for r in
               route_layouts(lines, [("raw/x/", "chicago_18")]).collect()}
    assert by_path == {"raw/austin/2015/a.csv": None, "raw/x/b.csv": "chicago_18"}
    path = f"{scratch}/austin.csv"
    with open(path, "w") as fh:  # invented export for the test
        fh.write(header + "\n1,2,X,Y,1-Jan-15,L,C,,D,78701,1.5,3,4\n1,2,3\n")
    df = csv_files.read_layout(spark, [path], "austin_13", corrupt_column="_bad")
    bad = [r["_bad"] for r in df.collect()]
    assert bad.count(None) == 1 and "1,2,3" in bad
