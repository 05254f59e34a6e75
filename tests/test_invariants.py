"""Invariants between reports on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricetrends.plans import tickers, trends
from pricetrends.sources.tables import read_companies, read_prices
from tests.helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(spark, data_root, request):
    folder = str(data_root / request.param)
    return read_prices(spark, folder), read_companies(spark, folder)


def test_join_rule_equals_summary_where_endpoint_days_are_single(tables):
    prices, _ = tables
    pairs = tickers.ticker_endpoint_pairs(prices)
    single = pairs.groupBy("ticker").count().where(F.col("count") == 1).select("ticker")
    multiplied = tickers.ticker_summary_multiplied(prices).join(single, "ticker", "left_semi")
    summary = tickers.ticker_summary(prices).join(single, "ticker", "left_semi")
    assert multiplied.count() > 0
    assert same_rows(multiplied.collect(), summary.collect())


def test_pair_counts_multiply(tables):
    prices, _ = tables
    valid = prices.where("ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE'2008-01-01'")
    ends = valid.groupBy("ticker").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    per_day = valid.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
    a = per_day.join(ends.withColumnRenamed("d0", "date"), ["ticker", "date"]).select("ticker", F.col("n").alias("a"))
    b = per_day.join(ends.withColumnRenamed("d1", "date"), ["ticker", "date"]).select("ticker", F.col("n").alias("b"))
    expected = {r.ticker: r.a * r.b for r in a.join(b, "ticker").collect()}
    got = {r.ticker: r["count"] for r in tickers.ticker_endpoint_pairs(prices).groupBy("ticker").count().collect()}
    assert got == expected


def test_every_complete_company_in_exactly_one_group(tables):
    prices, companies = tables
    complete = {r.name for r in trends.company_trend_signature(prices, companies).collect()}
    groups = trends.same_trend_groups(prices, companies).collect()
    members = [n for g in groups for n in g.names]
    assert len(members) == len(set(members)) and set(members) == complete
    assert all(g.n_companies == len(g.names) for g in groups)
    sizes = [(-g.n_companies, list(g.signature)) for g in groups]
    assert sizes == sorted(sizes)
