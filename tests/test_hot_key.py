"""Reports over a table where one ticker holds most rows, with exact copies and revised versions."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricetrends.operators import quality
from pricetrends.operators.summaries import ticker_year_close_series
from pricetrends.plans import sectors, tickers, trends
from pricetrends.schemas import COMPANIES, PRICES
from tests.helpers import same_rows


def _rows():
    # Made-up rows: HOT is re-sent many times per day (exact copies and revised closes),
    # the others trade once a day; a few rows lack a close or a date.
    rng = random.Random(5)
    out = []
    day = dt.date(2015, 12, 20)
    for i in range(900):
        d = day + dt.timedelta(days=i)
        if d.weekday() >= 5:
            continue
        for t in ("AAA", "BBB", "CCC"):
            out.append((t, None, round(10 + rng.random() * 5, 2), None, None, None, rng.randint(1, 10**6), d))
        base = round(50 + rng.random() * 20, 2)
        for copy in range(rng.randint(3, 12)):
            close = base if copy % 4 else round(base + rng.choice([-0.5, 0.25, 1.0]), 2)
            out.append(("HOT", None, close, None, None, None, 3_000_000_000 + copy, d))
    out += [("HOT", None, None, None, None, None, 7, day), ("AAA", None, 11.0, None, None, None, 1, None)]
    return out


@pytest.fixture(scope="module")
def hot(spark):
    rows = _rows()
    prices = spark.createDataFrame(rows, PRICES).repartition(6, F.rand(seed=1))
    companies = spark.createDataFrame(
        [("AAA", "NYSE", "ALPHA", "TECH", "X"), ("BBB", "NYSE", "BETA", "TECH", "X"),
         ("CCC", "NYSE", "GAMMA", "ENERGY", "Y"), ("HOT", "NYSE", "HOT FUND", "FINANCE", "Z")], COMPANIES)
    con = duckdb.connect()
    con.register("prices", pd.DataFrame(rows, columns=[f.name for f in PRICES.fields]))
    con.register("companies", companies.toPandas())
    share = sum(r[0] == "HOT" for r in rows) / len(rows)
    assert share > 1 / 3
    return prices, companies, con


def _sql(con, query: str) -> list:
    return con.execute(query).fetchall()


def test_ticker_summary_with_a_hot_ticker(hot):
    prices, _, con = hot
    assert same_rows(tickers.ticker_summary(prices).collect(), _sql(con, tickers.TICKER_SUMMARY_SQL), ordered=True)


def test_sector_trends_with_a_hot_ticker(hot):
    prices, companies, con = hot
    assert same_rows(sectors.sector_year_trends(prices, companies).collect(), _sql(con, sectors.SECTOR_YEAR_TRENDS_SQL))


def test_duplicate_keys_with_a_hot_ticker(hot):
    prices, _, con = hot
    assert same_rows(quality.duplicate_price_keys(prices).collect(), _sql(con, quality.DUPLICATE_PRICE_KEYS_SQL))


def test_company_changes_with_a_hot_ticker(hot):
    prices, companies, con = hot
    for got, sql in ((trends.company_year_change(prices, companies), trends.COMPANY_YEAR_CHANGE_SQL),
                     (trends.company_year_change_summed(prices, companies), trends.COMPANY_YEAR_CHANGE_SUMMED_SQL)):
        assert same_rows(got.collect(), _sql(con, sql))


def test_close_series_collects_every_copy(hot):
    prices, _, con = hot
    got = ticker_year_close_series(prices).collect()
    n_hot = con.execute(
        "SELECT count(*) FROM prices WHERE ticker = 'HOT' AND close IS NOT NULL AND date IS NOT NULL").fetchone()[0]
    assert sum(len(r.closes) for r in got if r.ticker == "HOT") == n_hot
    for r in got:
        keys = [(c.date, c.close) for c in r.closes]
        assert keys == sorted(keys)
