"""Manifest checks, HTML entities and a folder of CSV files, on rows made up for the tests."""

import datetime as dt
import html
import os

from blotter.plans import csv_folder
from blotter.profiles import LAYOUTS

MANIFEST = "city string, dataset string, result_id string, homepage_url string, download_url string"


def _page(number, day, *listings):
    results = "".join(f'<div class="browse2-result" data-view-id="{i}"><a class="browse2-result-name-link" href="{h}">{t}</a></div>'
                      for i, t, h in listings)
    return number, "u", results, dt.datetime(2020, 1, day)


def _austin(key, date, street="1 N MAIN ST"):
    cells = {"GO Primary Key": str(key), "GO Report Date": date, "GO Location": street}
    return ",".join(cells.get(name, "") for name, _ in LAYOUTS["austin_13"])


def test_folder_of_csv_files(spark, scratch):
    header = ",".join(name for name, _ in LAYOUTS["austin_13"])
    first = [header, _austin(1, "1-Jan-15"), _austin(1, "1-Jan-15"), "", "cut,off", _austin(2, "2-Feb-15"), _austin(3, "31-Feb-15")]
    sources = {"one.csv": first, "two.csv": [header, _austin(1, "1-Jan-15"), _austin(4, "9-Jan-15") + "\r"], "odd.csv": ["a,b", "1,2"]}
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    for name, lines in sources.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # several blocks in a file
    try:
        numbered = csv_folder.numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.file_path.rsplit("/")[-1], r.line_no, r.line) for r in numbered} == {(f, n, x) for f, t in sources.items() for n, x in enumerate(t, 1)}
    for _ in range(2):  # a rerun replaces earlier output
        monthly = csv_folder.build_from_csv(spark, folder, f"{scratch}/out", {"austin": 2})
        assert {(r.city, r.trunc_to_mon.month, r.records) for r in monthly.collect()} == {("Austin", 1, 2), ("Austin", 2, 1)}
        set_aside = spark.read.parquet(f"{scratch}/out/malformed").collect()
        assert [(r.file_path.rsplit("/")[-1], r.line_no, r.line) for r in set_aside] == [("one.csv", 5, "cut,off")]
        assert [r.file_path.rsplit("/")[-1] for r in spark.read.parquet(f"{scratch}/out/unfitting").collect()] == ["odd.csv"]
        assert len([f for f in os.listdir(f"{scratch}/out/typed/austin") if f.endswith(".parquet")]) == 2
