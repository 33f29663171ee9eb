"""Export-line jobs against a brute-force reading of the same lines with
Python's csv module, plus hand-made lines with the awkward cases."""

import csv

import pandas as pd
import pytest

from blotter import jobs
from blotter.profiles import LAYOUTS, layout_key

LAYOUT_KEYS = {name: [layout_key(h) for h, _ in cols] for name, cols in LAYOUTS.items()}


def parse(line):
    return next(csv.reader([line]))


def open_quote(line):
    return line.count('"') % 2 == 1


def fit(names):
    keys = [n.strip().lower() for n in names]
    for name, expected in LAYOUT_KEYS.items():
        if keys == expected:
            return name
    return None


@pytest.fixture(scope="module")
def lines(data_root):
    pdf = pd.read_parquet(f"{data_root}/sf0.01/export_lines.parquet")
    pdf["line"] = pdf["line"].str.replace(r"\r$", "", regex=True)
    return pdf


def brute_files(lines):
    out = {}
    for path, grp in lines.groupby("file_path"):
        grp = grp.sort_values("line_no")
        header = parse(grp[grp.line_no == 1].line.iloc[0])
        out[path] = (header, grp)
    return out


def test_route_layouts(spark, sf001, lines):
    got = {r["file_path"]: (r["layout"], r["columns"])
           for r in jobs.route_export_layouts(spark, sf001).collect()}
    exp = {p: (fit(h), len(h)) for p, (h, _) in brute_files(lines).items()}
    assert got == exp
    assert any(v[0] is None for v in exp.values())


def test_route_layouts_strict_names_unfitting_files(spark, sf001):
    from blotter.sources.exports import UnfittingHeaderError
    with pytest.raises(UnfittingHeaderError, match="Reported_Crimes"):
        jobs.route_export_layouts(spark, sf001, strict=True)


def test_line_defects(spark, sf001, lines):
    got = {r["file_path"]: tuple(r[1:]) for r in jobs.export_line_defects(spark, sf001).collect()}
    for path, (header, grp) in brute_files(lines).items():
        expected = len(header)
        flags = []
        for row in grp.itertuples():
            blank = row.line == ""
            n = len(parse(row.line)) if not blank else 1
            data = row.line_no > 1 and not blank
            flags.append((blank, data and n < expected, data and n > expected, open_quote(row.line)))
        last = flags[-1]
        exp = (len(grp), sum(f[0] for f in flags), sum(f[1] for f in flags),
               sum(f[2] for f in flags), sum(f[3] for f in flags),
               bool(last[1] or last[2] or last[3]), fit(header) is not None)
        assert got[path] == exp, path


def test_conversion_summary_and_outputs(spark, sf001, lines):
    got = {r["file_path"]: (r["layout"], r["data_lines"], r["malformed_lines"])
           for r in jobs.convert_exports(spark, sf001).collect()}
    for path, (header, grp) in brute_files(lines).items():
        layout = fit(header)
        body = grp[(grp.line_no > 1) & (grp.line != "")]
        bad = None
        if layout:
            width = len(LAYOUTS[layout])
            bad = sum(1 for s in body.line if len(parse(s)) != width or open_quote(s))
        assert got[path] == (layout, len(body), bad), path


def test_typed_conversion_of_made_up_lines(spark):
    from blotter.sources.exports import data_lines, route_layouts, typed_rows
    header = ",".join(h for h, _ in LAYOUTS["austin_13"])
    rows = [  # invented lines for the test
        ("f.csv", 1, header),
        ("f.csv", 2, '20155001234,3,"THEFT, PETTY",Theft,1-Jan-15,100 N MAIN ST SB,C,2-Jan-15,A,78701,12.5,1,2'),
        ("f.csv", 3, 'notanumber,3,"SAY ""HI""",Theft,1-Jan-15,X,N,,A,78701,x,1,2\r'),
        ("f.csv", 4, '1,2,3'),
        ("f.csv", 5, '1,2,"open'),
        ("f.csv", 6, ''),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    routed = route_layouts(lines)
    body = data_lines(lines, routed)
    typed = typed_rows(body, "austin_13").orderBy("go_primary_key").collect()
    assert len(typed) == 2
    by_key = {r["go_primary_key"]: r for r in typed}
    assert by_key[20155001234]["go_highest_offense_desc"] == "THEFT, PETTY"
    assert by_key[20155001234]["go_census_tract"] == pytest.approx(12.5)
    assert by_key[None]["go_highest_offense_desc"] == 'SAY "HI"'
    assert by_key[None]["go_census_tract"] is None
    assert by_key[None]["clearance_date"] is None
    assert body.where("malformed").count() == 2


def test_header_names(spark, sf001, lines):
    got = sorted(tuple(r) for r in jobs.normalize_column_names(spark, sf001).collect())
    exp = sorted((p, i + 1, n, n.lower().replace(" ", "_"))
                 for p, (h, _) in brute_files(lines).items() for i, n in enumerate(h))
    assert got == exp
    assert ("area_" in {g[3] for g in got})


def narrowest(values):
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"

    def is_int(v, bits):
        try:
            x = int(v)
        except ValueError:
            return False
        return -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)
    if all(is_int(v, 32) for v in vals):
        return "int"
    if all(is_int(v, 64) for v in vals):
        return "bigint"
    try:
        [float(v) for v in vals]
        return "double"
    except ValueError:
        return "string"


def test_schema_inference(spark, sf001, lines):
    got = {(r["file_path"], r["position"]): (r["name"], r["type"], r["non_empty"])
           for r in jobs.schema_inference(spark, sf001).collect()}
    for path, (header, grp) in brute_files(lines).items():
        body = [parse(s) for s in grp[(grp.line_no > 1) & (grp.line != "")].line
                if not open_quote(s)]
        good = [f for f in body if len(f) == len(header)]
        for i, name in enumerate(header):
            col = [f[i] for f in good]
            exp = (name, narrowest(col), sum(1 for v in col if v != ""))
            assert got[(path, i + 1)] == exp, (path, name)
