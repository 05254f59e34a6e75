"""Reports over a price table stored partitioned by year equal those over the flat table and prune years."""

from __future__ import annotations

import pytest

from pricetrends.functions.prices import prices_after
from pricetrends.plans import sectors, stored, tickers, trends
from pricetrends.sources.tables import read_companies, read_prices, read_prices_folder
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def layouts(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    flat = read_prices(spark, folder)
    path = stored.write_prices_by_year(flat, str(scratch / "prices_by_year"))
    return flat, read_prices_folder(spark, path), read_companies(spark, folder)


@pytest.mark.parametrize("report", [
    lambda p, c: tickers.ticker_summary(p),
    lambda p, c: tickers.ticker_year_change(p),
    lambda p, c: sectors.sector_year_trends(p, c),
    lambda p, c: trends.same_trend_groups(p, c),
    lambda p, c: trends.same_trend_groups_summed(p, c),
    lambda p, c: prices_after(p),
], ids=["ticker_summary", "ticker_year_change", "sector_year_trends", "same_trend_groups",
        "same_trend_groups_summed", "prices_after"])
def test_same_result_on_both_layouts(layouts, report):
    flat, by_year, companies = layouts
    a, b = report(flat, companies), report(by_year, companies)
    assert a.columns == b.columns
    assert same_rows(b.collect(), a.collect())


def test_year_folders_are_pruned(layouts):
    _, by_year, companies = layouts
    plan = trends.same_trend_groups(by_year, companies)._jdf.queryExecution().executedPlan().toString()
    scan = next(l for l in plan.splitlines() if "FileScan" in l and "prices_by_year" in l)
    assert "PartitionFilters: [" in scan and "year" in scan.split("PartitionFilters:")[1].split("]")[0]


def test_incremental_trends_on_partitioned_prices(spark, data_root, scratch):
    from pricetrends.operators.upsert import prices_upsert
    from pricetrends.sources.tables import read_price_updates
    from pricetrends.streaming.reports import sector_year_trends_incremental
    folder = str(data_root / "sf0.001")
    flat = read_prices(spark, folder)
    by_year = read_prices_folder(spark, stored.write_prices_by_year(flat, str(scratch / "inc_prices_by_year")))
    companies = read_companies(spark, folder)
    updates_path = str(scratch / "inc_updates")
    read_price_updates(spark, folder).write.parquet(updates_path)
    out = sector_year_trends_incremental(spark, by_year, companies, updates_path, str(scratch / "inc_root"))
    expected = sectors.sector_year_trends(prices_upsert(flat, read_price_updates(spark, folder)), companies)
    assert same_rows(out.collect(), expected.collect())
