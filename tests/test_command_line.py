"""The command-line entry runs a named report and publishes it."""

from __future__ import annotations

import pytest

from pricetrends.__main__ import main, report_names
from pricetrends.session import latest_version


def test_lists_reports():
    names = report_names()
    assert "ticker_summary" in names and "same_trend_groups" in names and "_run_dir" not in names


def test_runs_and_publishes(spark, data_root, scratch, capsys):
    out = str(scratch / "cli_out")
    assert main(["ticker_summary", str(data_root / "sf0.001"), "--output", out]) == 0
    path = latest_version(spark, out)
    assert path is not None and capsys.readouterr().out.strip() == path
    assert spark.read.parquet(path).count() > 0


def test_show_prints_rows(data_root, capsys):
    assert main(["sector_year_trends", str(data_root / "sf0.001"), "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "avg_pct_change" in out and "only showing top 3 rows" in out


def test_start_date_and_years(spark, data_root, scratch, capsys):
    folder = str(data_root / "sf0.001")
    assert main(["ticker_year_change", folder, "--since", "2015-01-01", "--output", str(scratch / "cli_since")]) == 0
    years = spark.read.parquet(capsys.readouterr().out.strip()).select("year").distinct().collect()
    assert {r.year for r in years} == {2015, 2016, 2017, 2018}
    assert main(["same_trend_groups", folder, "--years", "2017", "2018", "--output", str(scratch / "cli_years")]) == 0
    groups = spark.read.parquet(capsys.readouterr().out.strip())
    assert {len(r.signature) for r in groups.collect()} == {2}
    with pytest.raises(SystemExit):
        main(["unknown_tickers", folder, "--since", "2015-01-01"])
