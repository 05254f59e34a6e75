"""Laws checked on generated inputs: merging summaries of any split, and batching the update feed."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from pricetrends.operators.summaries import merge_summaries, ticker_year_summary
from pricetrends.operators.upsert import apply_updates, latest_updates, prices_upsert
from pricetrends.schemas import PRICE_UPDATES, PRICES
from tests.helpers import same_rows

# Generated rows are made up: a few tickers, days across two years, repeated
# days, NULL closes, volumes and dates, and equal closes on one day.
tickers = st.sampled_from(["AAA", "BBB", "CCC"])
days = st.one_of(st.none(), st.dates(min_value=dt.date(2016, 12, 28), max_value=dt.date(2017, 1, 4)))
closes = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 2.0, 10.25]))
volumes = st.one_of(st.none(), st.integers(min_value=0, max_value=5_000_000_000))
price_row = st.tuples(tickers, closes, closes, volumes, days).map(
    lambda t: (t[0], t[1], t[2], None, None, None, t[3], t[4]))
stamps = st.sampled_from([dt.datetime(2019, 1, 2, h, tzinfo=dt.timezone.utc) for h in (1, 2, 3)])
update_row = st.tuples(price_row, stamps).map(lambda t: t[0] + (t[1],))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(price_row, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3))
def test_merge_of_any_split_equals_whole(spark, rows, cuts):
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    parts = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    whole = ticker_year_summary(spark.createDataFrame(rows, PRICES))
    pieces = None
    for part in parts:
        s = ticker_year_summary(spark.createDataFrame(part, PRICES))
        pieces = s if pieces is None else pieces.unionByName(s)
    merged = merge_summaries(pieces).select(*whole.columns)
    assert same_rows(merged.collect(), whole.collect())


@SETTINGS
@given(prices=st.lists(price_row, max_size=15), updates=st.lists(update_row, min_size=1, max_size=15),
       cut=st.integers(0, 15))
def test_upsert_does_not_depend_on_batching(spark, prices, updates, cut):
    p = spark.createDataFrame(prices, PRICES)
    u = spark.createDataFrame(updates, PRICE_UPDATES)
    whole = prices_upsert(p, u)
    first = latest_updates(spark.createDataFrame(updates[:cut], PRICE_UPDATES))
    second = latest_updates(spark.createDataFrame(updates[cut:][::-1], PRICE_UPDATES))
    combined = latest_updates(first.unionByName(second))
    assert same_rows(apply_updates(p, combined).collect(), whole.collect())
