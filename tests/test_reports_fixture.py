"""The three reports and their rules on the hand-built fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrends.operators.summaries import merge_summaries, ticker_year_summary
from pricetrends.plans import sectors, tickers, trends
from pricetrends.schemas import PRICES
from tests.fixtures import fixture_companies, fixture_prices, price_rows


@pytest.fixture(scope="module")
def prices(spark):
    return fixture_prices(spark)


@pytest.fixture(scope="module")
def companies(spark):
    return fixture_companies(spark)


def test_ticker_summary_order_and_values(prices):
    rows = [tuple(r) for r in tickers.ticker_summary(prices).collect()]
    assert rows == [
        ("AAA", 925.0, 10.0, 110.0, 200.0),
        ("CCA", 100.0, 10.0, 20.0, 10.0),
        ("BBB", 2.0, 200.0, 300.0, 400.0),
        ("CCB", 0.0, 30.0, 30.0, 30.0),
        ("DDD", -50.0, 25.0, 50.0, 1000001000.0),
        ("ZZZ", None, 0.0, 5.0, 1.0),
    ]


def test_sector_year_trends(prices, companies):
    got = {(r.sector, r.year): (r.avg_pct_change, r.avg_volume, r.avg_close)
           for r in sectors.sector_year_trends(prices, companies).collect()}
    assert got == {
        ("FINANCE", 2016): (50.0, 20.0, 22.5),
        ("FINANCE", 2017): (0.0, 10.0, 20.0),
        ("FINANCE", 2018): (0.0, 10.0, 20.0),
        ("N/A", 2016): (-50.0, 1500000500.0, 37.5),
        ("N/A", 2018): (0.0, 2000.0, 25.0),
        ("TECHNOLOGY", 2008): (0.0, 100.0, 10.0),
        ("TECHNOLOGY", 2016): (10.0, 280.0, 186.0),
        ("TECHNOLOGY", 2017): (0.0, 250.0, 150.0625),
        ("TECHNOLOGY", 2018): (2.25, 425.0, 151.625),
    }


def test_sector_trends_equal_volume_close_joined_to_change(prices, companies):
    joined = sectors.sector_year_volume_close(prices, companies).join(
        sectors.sector_year_change(prices, companies), ["sector", "year"])
    whole = sectors.sector_year_trends(prices, companies)
    cols = ["sector", "year", "avg_pct_change", "avg_volume", "avg_close"]
    assert sorted(joined.select(*cols).collect()) == sorted(whole.select(*cols).collect())


def test_same_trend_groups_ordered_rule(prices, companies):
    rows = [(list(r.signature), list(r.names), r.n_companies)
            for r in trends.same_trend_groups(prices, companies).collect()]
    assert rows == [
        ([10, 0, 2], ["ALPHA, INC.", "BETA&#39;S MART, INC."], 2),
        ([200, 0, 0], ["GAMMA CORP"], 1),
    ]


def test_same_trend_groups_summed_rule(prices, companies):
    rows = [(list(r.names), r.label) for r in trends.same_trend_groups_summed(prices, companies).collect()]
    assert rows == [
        (["BETA&#39;S MART, INC."], "2016:10.0%, 2017:0.0%, 2018:2.0%"),
        (["ALPHA, INC."], "2016:10.0%, 2017:0.0%, 2018:3.0%"),
        (["GAMMA CORP"], "2016:25.0%, 2017:0.0%, 2018:0.0%"),
    ]


def test_rounding_modes_and_negative_zero(prices, companies):
    changes = {(r.name, r.year): r.pct_change
               for r in trends.company_year_change(prices, companies).collect()}
    # 2.5 rounds to even, and -0.25 becomes a plain 0.
    assert changes[("ALPHA, INC.", 2018)] == 2
    assert changes[("ALPHA, INC.", 2017)] == 0
    sensitive = trends.rounding_sensitive_changes(prices, companies).collect()
    assert [(r.name, r.year, r.exact, r.half_even, r.half_up) for r in sensitive] == [
        ("ALPHA, INC.", 2018, 2.5, 2, 3)]


def test_incomplete_company_and_unlisted_ticker_left_out(prices, companies):
    names = {r.name for r in trends.company_trend_signature(prices, companies).collect()}
    assert "DELTA FUND" not in names and "EPSILON LTD" not in names
    assert names == {"ALPHA, INC.", "BETA&#39;S MART, INC.", "GAMMA CORP"}


def test_label_and_wide_layout(prices, companies):
    labels = {r.name: r.label for r in trends.company_trend_label(prices, companies).collect()}
    assert labels["GAMMA CORP"] == "2016:200%, 2017:0%, 2018:0%"
    wide = {r.name: (r.change_2016, r.change_2017, r.change_2018)
            for r in trends.company_year_change_wide(prices, companies).collect()}
    assert wide["ALPHA, INC."] == (10, 0, 2)


def test_endpoints_resolve_repeated_days(spark):
    # Made-up rows: two versions of one day; the lowest close is first, the highest is last.
    rows = [("QQQ", None, 5.0, None, None, None, 1, dt.date(2016, 3, 1)),
            ("QQQ", None, 4.0, None, None, None, 1, dt.date(2016, 3, 1)),
            ("QQQ", None, 6.0, None, None, None, None, dt.date(2016, 3, 1))]
    df = spark.createDataFrame(rows, PRICES)
    r = tickers.ticker_summary(df).collect()[0]
    assert (r.pct_change, r.avg_volume) == (50.0, 1.0)


def test_merge_of_any_split_equals_whole(spark, prices):
    whole = ticker_year_summary(prices)
    rows = price_rows()
    for cut in (3, 11, 20):
        a = spark.createDataFrame(rows[:cut], PRICES)
        b = spark.createDataFrame(rows[cut:], PRICES)
        merged = merge_summaries(ticker_year_summary(a).unionByName(ticker_year_summary(b)))
        assert sorted(merged.select(*whole.columns).collect()) == sorted(whole.collect())


def test_results_do_not_depend_on_partitioning(prices, companies):
    base = sorted(trends.same_trend_groups(prices, companies).collect())
    shuffled = prices.repartition(5, F.rand(seed=3))
    assert sorted(trends.same_trend_groups(shuffled, companies).collect()) == base


def test_empty_input(spark, companies):
    empty = spark.createDataFrame([], PRICES)
    assert tickers.ticker_summary(empty).count() == 0
    assert trends.same_trend_groups(empty, companies).count() == 0


def test_any_number_of_years_and_both_rules(prices, companies):
    years = (2016, 2017)
    ordered = {r.name: list(r.signature) for r in trends.company_trend_signature(prices, companies, years).collect()}
    assert ordered == {"ALPHA, INC.": [10, 0], "BETA&#39;S MART, INC.": [10, 0], "GAMMA CORP": [200, 0]}
    summed = {r.name: list(r.signature)
              for r in trends.company_trend_signature(prices, companies, years, "half_up", "sum").collect()}
    assert summed["GAMMA CORP"] == [25, 0]
    four = trends.same_trend_groups(prices, companies, (2008, 2016, 2017, 2018)).collect()
    # Only ALPHA trades in 2008, so it is the one complete company over four years.
    assert [(list(r.signature), list(r.names)) for r in four] == [([0, 10, 0, 2], ["ALPHA, INC."])]
    labels = trends.company_trend_label(prices, companies, years).collect()
    assert {r.name: r.label for r in labels}["GAMMA CORP"] == "2016:200%, 2017:0%"
    with pytest.raises(ValueError):
        trends.company_year_change(prices, companies, years, endpoints="median")
