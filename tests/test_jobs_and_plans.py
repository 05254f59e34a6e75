"""End-to-end jobs write what they return; plans stay in the JVM and read only what they need."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricetrends import queries as named
from pricetrends.plans import jobs, trends
from pricetrends.session import latest_version, new_version_dir, output_dir, replace_table
from pricetrends.sources import exports, json_records, sinks
from pricetrends.sources.listing_text import scan_companies_csv, scan_companies_semicolon
from pricetrends.sources.price_text import parse_price_lines
from pricetrends.sources.tables import read_companies, read_listing_lines, read_price_lines, read_prices
from pricetrends.plans import sectors, tickers
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def _part_lines(path):
    out = []
    for part in sorted(Path(path).glob("part-*")):
        out.extend(part.read_text(encoding="utf-8").splitlines())
    return out


def test_ticker_report_job_writes_ordered_hive_lines(spark, scratch, folder):
    out = str(scratch / "ticker_report")
    back = jobs.ticker_report_job(read_price_lines(spark, folder), out)
    expected = tickers.ticker_summary(parse_price_lines(read_price_lines(spark, folder))).collect()
    assert same_rows(back.collect(), expected)
    lines = _part_lines(latest_version(spark, out))
    assert [l.split("\x01")[0] for l in lines] == [r.ticker for r in expected]


def test_sector_trends_job(spark, scratch, folder):
    back = jobs.sector_trends_job(read_price_lines(spark, folder), read_listing_lines(spark, folder),
                                  str(scratch / "sector_job"))
    expected = sectors.sector_year_trends(parse_price_lines(read_price_lines(spark, folder)),
                                          scan_companies_semicolon(read_listing_lines(spark, folder)))
    assert same_rows(back.collect(), expected.collect())


def test_same_trend_job_lines(spark, scratch, folder):
    out = str(scratch / "same_trend_job")
    back = jobs.same_trend_job(read_price_lines(spark, folder), read_listing_lines(spark, folder), out)
    groups = trends.same_trend_groups(parse_price_lines(read_price_lines(spark, folder)),
                                      scan_companies_csv(read_listing_lines(spark, folder))).collect()
    want = [(i + 1, "[" + ", ".join(g.names) + "]->{" + ", ".join(
        f"{y}:{c}%" for y, c in zip((2016, 2017, 2018), g.signature)) + "}") for i, g in enumerate(groups)]
    assert sorted(tuple(r) for r in back.collect()) == want
    assert _part_lines(latest_version(spark, out)) == [w[1] for w in want]


def test_same_trend_hive_job_export(spark, scratch, folder):
    out = str(scratch / "hive_job")
    back = jobs.same_trend_hive_job(read_price_lines(spark, folder), read_listing_lines(spark, folder), out)
    groups = trends.same_trend_groups_summed(parse_price_lines(read_price_lines(spark, folder)),
                                             scan_companies_csv(read_listing_lines(spark, folder))).collect()
    want = sorted(("\x02".join(g.names), g.label) for g in groups)
    assert sorted(tuple(r) for r in back.collect()) == want


def test_json_round_trip(spark, scratch, folder):
    out = str(scratch / "json")
    encoded = json_records.json_encode_records(read_prices(spark, folder), read_companies(spark, folder), out)
    decoded = json_records.decode_records(sinks.read_lines(spark, latest_version(spark, out)))
    assert same_rows(decoded.withColumn("date", F.col("date").cast("string")).collect(), encoded.collect())
    first = _part_lines(latest_version(spark, out))[0]
    assert first.startswith('{"ticker":') and '"name":{"name":' in first


def test_json_decode_tolerates_bad_lines(spark):
    # Made-up lines: one valid record, one truncated, one not JSON at all.
    lines = spark.createDataFrame(
        [('{"ticker":"AAA","name":{"name":"SOCIÉTÉ A"},"close":1.5,"date":"2016-01-04"}',),
         ('{"ticker":"BBB","name":',), ("not json",)], "line string")
    rows = [tuple(r) for r in json_records.decode_records(lines).collect()]
    assert rows[0][:3] == ("AAA", "SOCIÉTÉ A", 1.5) and str(rows[0][3]) == "2016-01-04"
    assert rows[1] == (None, None, None, None) and rows[2] == (None, None, None, None)


def test_regroup_export_equals_summed_groups(spark, scratch, folder):
    prices, companies = read_prices(spark, folder), read_companies(spark, folder)
    labels = trends.summed_trend_labels(prices, companies)
    path = sinks.write_lines(labels.select(F.concat("name", F.lit("\\"), "label").alias("line")),
                             str(scratch / "export"))
    regrouped = exports.read_trend_export(spark, path)
    assert same_rows(regrouped.collect(), trends.same_trend_groups_summed(prices, companies).collect(), ordered=True)


def test_rerun_publishes_a_new_version_and_keeps_the_old(spark, scratch, folder):
    out = str(scratch / "rerun_report")
    first = jobs.ticker_report_job(read_price_lines(spark, folder), out).collect()
    second = jobs.ticker_report_job(read_price_lines(spark, folder), out).collect()
    from pricetrends.session import finished_versions
    versions = finished_versions(spark, out)
    assert len(versions) == 2 and latest_version(spark, out) == versions[-1]
    assert same_rows(first, second)


def test_replace_table_keeps_the_rows_of_a_managed_table_under_another_name(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("managed_elsewhere")
    before = {t.name for t in spark.catalog.listTables()}
    replace_table(spark.range(5), "managed_elsewhere")
    assert spark.table("managed_elsewhere").count() == 5
    aside, = {t.name for t in spark.catalog.listTables()} - before
    assert aside.startswith("managed_elsewhere_replaced_") and spark.table(aside).count() == 3


def test_delimited_reports_keep_text_exact(spark):
    rows = [("ENERGY ", 1, 0.5), ("ENERGY", 1, None), ("", 2, -1e300), (None, None, 0.1), (' "a", b\\', 3, 2.0)]
    df = spark.createDataFrame(rows, "sector string, n long, x double")
    path = sinks.write_delimited(df, output_dir(spark, "exact_text"))
    assert set(sinks.read_delimited(spark, path, df.schema).collect()) == set(df.collect())


def test_later_version_folders_sort_last():
    names = [new_version_dir("base") for _ in range(50)]
    assert names == sorted(names)


def test_replace_table_twice_gives_same_rows(spark):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    replace_table(df, "replace_check")
    replace_table(df, "replace_check")
    assert sorted(spark.table("replace_check").collect()) == sorted(df.collect())


def test_run_three_reports_counts(spark, folder):
    got = {r.report: r.n_rows for r in named.run_three_reports(spark, folder).collect()}
    prices, companies = read_prices(spark, folder), read_companies(spark, folder)
    assert got == {
        "ticker_summary": tickers.ticker_summary(prices).count(),
        "sector_year_trends": sectors.sector_year_trends(prices, companies).count(),
        "same_trend_groups": trends.same_trend_groups(prices, companies).count(),
    }


PLAN_QUERIES = [named.ticker_summary, named.sector_year_trends, named.same_trend_groups,
                named.same_trend_groups_summed, named.prices_upsert, named.duplicate_price_keys,
                named.ticker_report_job, named.listing_line_quarantine]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plans_have_no_python_and_no_cartesian(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("query", [named.ticker_summary, named.sector_year_trends, named.same_trend_groups])
def test_price_scan_is_pruned_and_filtered(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    scans = [l for l in plan.splitlines() if "prices.parquet" in l and "FileScan" in l]
    assert len(scans) == 1, plan
    assert "GreaterThanOrEqual(date" in scans[0]
    assert "adj_close" not in scans[0] and "high" not in scans[0]


@pytest.mark.parametrize("query", [named.ticker_summary, named.sector_year_trends, named.same_trend_groups,
                                   named.duplicate_price_keys, named.approx_median_close_by_sector_year])
def test_daily_rows_are_aggregated_before_the_first_exchange(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = max(i for i, l in enumerate(lines) if "FileScan" in l and "prices.parquet" in l)
    above = [l for l in lines[:scan] if "Exchange" in l or "partial_" in l or "Aggregate" in l]
    # Reading the plan bottom-up from the price scan, an aggregate comes before any exchange.
    nearest = above[-1]
    assert "Aggregate" in nearest and "Exchange" not in nearest, plan
