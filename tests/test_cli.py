"""The command-line entry lists every job and runs one."""

from blotter import __main__ as cli


def test_lists_jobs(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    for expected in ("monthly_summary_mart", "convert_exports", "link_case_records",
                     "refresh_marts_end_to_end", "extract_catalog_links"):
        assert expected in names
    assert "organized_rows" not in names


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    cli.main(["counts_per_year", f"{data_root}/sf0.001", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["city", "yr", "records"]
