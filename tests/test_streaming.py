"""Streaming and incremental reports end equal to the batch reports.

The input is split into several files that arrive in two runs, so the
stream sees many micro-batches, rows out of date order, and a stop and
restart in between.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricetrends import queries as named
from pricetrends.operators.summaries import merge_summaries, ticker_year_summary
from pricetrends.operators.upsert import prices_upsert
from pricetrends.plans import sectors, tickers, trends
from pricetrends.schemas import PRICE_COLUMNS
from pricetrends.sources.tables import read_companies, read_price_updates, read_prices
from pricetrends.streaming import reports
from tests.helpers import same_rows

N_FILES = 4


def _stage(df, folder, parts):
    """Write ``df`` as ``parts`` files in a random order of rows, one sub-run per part."""
    tagged = df.withColumn("_part", (F.abs(F.hash(*df.columns, F.rand(seed=11))) % parts))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part={p}")


def _arrive(spark, staged, inbox, parts):
    for p in parts:
        spark.read.parquet(f"{staged}/part={p}").coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    return read_prices(spark, folder), read_companies(spark, folder), read_price_updates(spark, folder)


@pytest.fixture(scope="module")
def staged_prices(spark, scratch, tables):
    path = str(scratch / "staged_prices")
    _stage(tables[0], path, N_FILES)
    return path


@pytest.fixture(scope="module")
def staged_updates(spark, scratch, tables):
    path = str(scratch / "staged_updates")
    _stage(tables[2], path, N_FILES)
    return path


def _two_runs(spark, staged, inbox, run):
    _arrive(spark, staged, inbox, range(0, 2))
    run()
    _arrive(spark, staged, inbox, range(2, N_FILES))
    return run()


def test_stream_ticker_summary(spark, scratch, tables, staged_prices):
    inbox, root = str(scratch / "in_ts"), str(scratch / "st_ts")
    out = _two_runs(spark, staged_prices, inbox,
                    lambda: reports.stream_ticker_summary(spark, inbox, root, max_files_per_trigger=1))
    assert same_rows(out.collect(), tickers.ticker_summary(tables[0]).collect())


def test_stream_sector_year_trends(spark, scratch, tables, staged_prices):
    inbox, root = str(scratch / "in_sy"), str(scratch / "st_sy")
    out = _two_runs(spark, staged_prices, inbox, lambda: reports.stream_sector_year_trends(
        spark, inbox, tables[1], root, max_files_per_trigger=1))
    assert same_rows(out.collect(), sectors.sector_year_trends(tables[0], tables[1]).collect())


def test_stream_same_trend_groups(spark, scratch, tables, staged_prices):
    inbox, root = str(scratch / "in_sg"), str(scratch / "st_sg")
    out = _two_runs(spark, staged_prices, inbox, lambda: reports.stream_same_trend_groups(
        spark, inbox, tables[1], root, max_files_per_trigger=1))
    assert same_rows(out.collect(), trends.same_trend_groups(tables[0], tables[1]).collect())


def test_stream_ticker_year_summary(spark, scratch, tables, staged_updates):
    inbox, root = str(scratch / "in_tys"), str(scratch / "st_tys")
    out = _two_runs(spark, staged_updates, inbox, lambda: reports.stream_ticker_year_summary(
        spark, tables[0], inbox, root, max_files_per_trigger=1))
    extra = tables[2].select(*PRICE_COLUMNS)
    expected = merge_summaries(ticker_year_summary(tables[0]).unionByName(ticker_year_summary(extra)))
    assert same_rows(out.collect(), expected.select(*out.columns).collect())


def test_stream_prices_upsert(spark, scratch, tables, staged_updates):
    inbox, root = str(scratch / "in_up"), str(scratch / "st_up")
    out = _two_runs(spark, staged_updates, inbox, lambda: reports.stream_prices_upsert(
        spark, tables[0], inbox, root, max_files_per_trigger=1))
    assert same_rows(out.collect(), prices_upsert(tables[0], tables[2]).collect())


def test_sector_trends_incremental(spark, scratch, tables, staged_updates):
    inbox, root = str(scratch / "in_inc"), str(scratch / "st_inc")
    out = _two_runs(spark, staged_updates, inbox, lambda: reports.sector_year_trends_incremental(
        spark, tables[0], tables[1], inbox, root, max_files_per_trigger=1))
    merged = prices_upsert(tables[0], tables[2])
    assert same_rows(out.collect(), sectors.sector_year_trends(merged, tables[1]).collect())


def test_replayed_run_changes_nothing(spark, scratch, tables, staged_prices):
    inbox, root = str(scratch / "in_rep"), str(scratch / "st_rep")
    _arrive(spark, staged_prices, inbox, range(N_FILES))
    first = reports.stream_ticker_summary(spark, inbox, root).collect()
    again = reports.stream_ticker_summary(spark, inbox, root).collect()
    assert same_rows(first, again)


def test_snapshot_then_more_batches(spark, scratch, tables, staged_prices):
    # Three runs with a snapshot after each; later reads start from the newest snapshot.
    inbox, root = str(scratch / "in_snap"), str(scratch / "st_snap")
    for parts in (range(0, 1), range(1, 3), range(3, N_FILES)):
        _arrive(spark, staged_prices, inbox, parts)
        out = reports.stream_ticker_summary(spark, inbox, root, max_files_per_trigger=1)
    assert len(list((scratch / "st_snap" / "state").glob("s=*"))) == 3
    assert same_rows(out.collect(), tickers.ticker_summary(tables[0]).collect())


def test_replaced_input_starts_afresh(spark, scratch, tables):
    folder = str(scratch / "replaced")
    prices = tables[0]
    half = prices.where(F.crc32("ticker") % 2 == 0)
    for rows in (half, prices):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/prices.parquet")
        got = named.stream_ticker_summary(spark, folder).collect()
        assert same_rows(got, tickers.ticker_summary(rows).collect())
    half.coalesce(1).write.mode("append").parquet(f"{folder}/prices.parquet")
    glob = f"{folder}/prices.parque[t]"
    root = reports.progress_dir(spark, f"{folder}/progress", glob)
    half.coalesce(1).write.mode("append").parquet(f"{folder}/prices.parquet")
    assert reports.progress_dir(spark, f"{folder}/progress", glob) == root
    assert reports.progress_dir(spark, f"{folder}/progress", glob, (glob,)) != root


def test_volume_totals_beyond_64_bits(spark, scratch, tables):
    folder = str(scratch / "large_volumes")
    day = tables[0].where("date >= '2010-01-01' and close > 0").limit(1).withColumn("volume", F.lit(5 * 10**18))
    day.unionByName(day).coalesce(1).write.parquet(f"{folder}/prices.parquet")
    listing = day.select("ticker", F.lit("E").alias("exchange"), F.lit("N").alias("name"), F.lit("S").alias("sector"), F.lit("I").alias("industry"))
    listing.write.parquet(f"{folder}/companies.parquet")
    for report in (named.ticker_summary, named.stream_ticker_summary, named.sector_year_trends, named.stream_sector_year_trends):
        assert [r.avg_volume for r in report(spark, folder).collect()] == [5e18]
