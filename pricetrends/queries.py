"""Named reports over a folder of tables, each a function of ``(spark, folder)``.

``folder`` holds ``prices.parquet``, ``companies.parquet``, ``price_lines.parquet``,
``listing_lines.parquet`` and ``price_updates.parquet``.  Each function reads
what it needs and returns a DataFrame; jobs that write output put it under the
session's shared folder (see :mod:`pricetrends.session`) and return what they
wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pricetrends.functions.prices import DEFAULT_SINCE, DEFAULT_YEARS
from pricetrends.functions.prices import prices_after as _prices_after
from pricetrends.operators import dimensions, graph, quality, summaries, upsert
from pricetrends.plans import consolidated, fact_sheets, factors, jobs, markets, models, name_matches, peers, sectors, series, stored, tickers, trends
from pricetrends.session import output_dir, replace_table, shared_dir
from pricetrends.sources import json_records, listing_text, price_text
from pricetrends.sources.tables import (
    read_companies, read_listing_lines, read_price_lines, read_price_updates, read_prices,
)
from pricetrends.streaming import alerts, reports as streams


# Bumped whenever the stored stream state changes shape, so progress kept
# in an older shape is never read as if it were current.
_STATE_LAYOUT = "state-v7"


def _run_dir(spark: SparkSession, name: str, folder: str, streamed: str, *fixed: str) -> str:
    """Where a stream over the table ``streamed`` keeps its progress while its input and the ``fixed`` tables last."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    base = f"{shared_dir(spark)}/runs/{_STATE_LAYOUT}/{name}/{tag}"
    return streams.progress_dir(spark, base, _table_glob(folder, streamed), tuple(_table_glob(folder, t) for t in fixed))


def _table_glob(folder: str, name: str) -> str:
    # A glob, so a file stream can watch a single Parquet file as well as a folder of them.
    return f"{folder.rstrip('/')}/{name}.parque[t]"


# -- whole-period and yearly ticker reports ---------------------------------

def ticker_summary(spark: SparkSession, folder: str, since=DEFAULT_SINCE) -> DataFrame:
    return tickers.ticker_summary(read_prices(spark, folder), since)


def ticker_year_change(spark: SparkSession, folder: str, since=DEFAULT_SINCE) -> DataFrame:
    return tickers.ticker_year_change(read_prices(spark, folder), since)


def ticker_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_extremes(read_prices(spark, folder))


def ticker_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_totals(read_prices(spark, folder))


def ticker_endpoint_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_endpoint_pairs(read_prices(spark, folder))


def ticker_summary_multiplied(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_summary_multiplied(read_prices(spark, folder))


def yearly_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.yearly_top_movers(read_prices(spark, folder))


def ticker_year_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ticker_year_endpoints(read_prices(spark, folder))


def ticker_year_close_series(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ticker_year_close_series(read_prices(spark, folder))


def prices_after(spark: SparkSession, folder: str) -> DataFrame:
    return _prices_after(read_prices(spark, folder))


# -- sector and industry reports --------------------------------------------

def sector_year_trends(spark: SparkSession, folder: str, since=DEFAULT_SINCE) -> DataFrame:
    return sectors.sector_year_trends(read_prices(spark, folder), read_companies(spark, folder), since)


def sector_year_volume_close(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_year_volume_close(read_prices(spark, folder), read_companies(spark, folder))


def sector_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_year_change(read_prices(spark, folder), read_companies(spark, folder))


def industry_year_trends(spark: SparkSession, folder: str, since=DEFAULT_SINCE) -> DataFrame:
    return sectors.industry_year_trends(read_prices(spark, folder), read_companies(spark, folder), since)


def sector_year_ticker_count(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_year_ticker_count(read_prices(spark, folder), read_companies(spark, folder))


def approx_distinct_tickers_by_sector_year(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.approx_distinct_tickers(read_prices(spark, folder), read_companies(spark, folder))


def approx_median_close_by_sector_year(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.approx_median_close(read_prices(spark, folder), read_companies(spark, folder))


# -- company trend reports --------------------------------------------------

def company_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_year_change(read_prices(spark, folder), read_companies(spark, folder))


def company_year_change_summed(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_year_change_summed(read_prices(spark, folder), read_companies(spark, folder))


def company_year_endpoint_sums(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_year_endpoint_sums(read_prices(spark, folder), read_companies(spark, folder))


def company_trend_signature(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_trend_signature(read_prices(spark, folder), read_companies(spark, folder))


def company_year_change_wide(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_year_change_wide(read_prices(spark, folder), read_companies(spark, folder))


def company_trend_label(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_trend_label(read_prices(spark, folder), read_companies(spark, folder))


def same_trend_groups(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    return trends.same_trend_groups(read_prices(spark, folder), read_companies(spark, folder), years)


def same_trend_groups_summed(spark: SparkSession, folder: str) -> DataFrame:
    return trends.same_trend_groups_summed(read_prices(spark, folder), read_companies(spark, folder))


def rounding_sensitive_changes(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rounding_sensitive_changes(read_prices(spark, folder), read_companies(spark, folder))


def endpoint_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return trends.endpoint_rule_disagreements(read_prices(spark, folder), read_companies(spark, folder))


# -- listing and lookup checks ----------------------------------------------

def price_company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.price_company_lookup(read_prices(spark, folder), read_companies(spark, folder))


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.unknown_tickers(read_prices(spark, folder), read_companies(spark, folder))


def companies_without_prices(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.companies_without_prices(read_prices(spark, folder), read_companies(spark, folder))


def sector_ticker_lists(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.sector_ticker_lists(read_companies(spark, folder))


def ticker_year_sectors(spark: SparkSession, folder: str) -> DataFrame:
    changes = tickers.ticker_year_change(read_prices(spark, folder))
    return dimensions.ticker_year_sectors(changes, read_companies(spark, folder))


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.listing_conflicts(read_companies(spark, folder))


def multi_ticker_companies(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.multi_ticker_companies(read_companies(spark, folder))


# -- raw text sources -------------------------------------------------------

def scan_companies_csv(spark: SparkSession, folder: str) -> DataFrame:
    return listing_text.scan_companies_csv(read_listing_lines(spark, folder))


def scan_companies_semicolon(spark: SparkSession, folder: str) -> DataFrame:
    return listing_text.scan_companies_semicolon(read_listing_lines(spark, folder))


def scan_text_split(spark: SparkSession, folder: str) -> DataFrame:
    return price_text.scan_text_split(read_price_lines(spark, folder))


# -- data quality -----------------------------------------------------------

def prices_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prices_distinct(read_prices(spark, folder))


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_price_keys(read_prices(spark, folder))


def ignored_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ignored_price_rows(read_prices(spark, folder))


def price_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return price_text.price_line_quarantine(read_price_lines(spark, folder))


def listing_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return listing_text.listing_line_quarantine(read_listing_lines(spark, folder))


# -- stored tables ----------------------------------------------------------

def prices_load_table(spark: SparkSession, folder: str) -> DataFrame:
    return price_text.prices_load_table(read_price_lines(spark, folder))


def companies_load_table(spark: SparkSession, folder: str) -> DataFrame:
    return listing_text.companies_load_table(read_listing_lines(spark, folder))


def store_prices_since(spark: SparkSession, folder: str) -> DataFrame:
    return stored.store_prices_since(read_prices(spark, folder))


def ticker_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stored.store_ticker_year_summary(read_prices(spark, folder))


def merge_ticker_year_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return stored.merge_delivery_summaries(read_prices(spark, folder), read_price_updates(spark, folder))


def ticker_summary_from_year_summaries(spark: SparkSession, folder: str) -> DataFrame:
    table = stored.current_ticker_year_summary(read_prices(spark, folder))
    return tickers.ticker_summary_from_year_summaries(table)


def sector_year_trends_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    table = stored.current_ticker_year_summary(read_prices(spark, folder))
    return sectors.year_trends_from_summaries(table, read_companies(spark, folder), "sector")


def prices_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return replace_table(upsert.prices_upsert(read_prices(spark, folder), read_price_updates(spark, folder)), "prices_merged")


def consolidated_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return consolidated.consolidated_prices_job(read_prices(spark, folder), read_price_lines(spark, folder), read_price_updates(spark, folder))


def prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.prices_as_of(read_prices(spark, folder), read_price_updates(spark, folder))


# -- exports and end-to-end jobs -------------------------------------------

def json_encode_records(spark: SparkSession, folder: str) -> DataFrame:
    return json_records.json_encode_records(read_prices(spark, folder), read_companies(spark, folder),
                                            output_dir(spark, "json_records"))


def ticker_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ticker_report_job(read_price_lines(spark, folder), output_dir(spark, "ticker_report"))


def sector_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sector_trends_job(read_price_lines(spark, folder), read_listing_lines(spark, folder),
                                  output_dir(spark, "sector_trends"))


def same_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.same_trend_job(read_price_lines(spark, folder), read_listing_lines(spark, folder),
                               output_dir(spark, "same_trend"))


def same_trend_hive_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.same_trend_hive_job(read_price_lines(spark, folder), read_listing_lines(spark, folder),
                                    output_dir(spark, "same_trend_hive"))


def run_three_reports(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_three_reports(read_prices(spark, folder), read_companies(spark, folder),
                                  output_dir(spark, "three_reports"))


# -- streaming and incremental ----------------------------------------------

def stream_ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_ticker_summary(spark, _table_glob(folder, "prices"),
                                         _run_dir(spark, "stream_ticker_summary", folder, "prices"))


def stream_sector_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_sector_year_trends(spark, _table_glob(folder, "prices"), read_companies(spark, folder),
                                             _run_dir(spark, "stream_sector_year_trends", folder, "prices"))


def stream_same_trend_groups(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_same_trend_groups(spark, _table_glob(folder, "prices"), read_companies(spark, folder),
                                            _run_dir(spark, "stream_same_trend_groups", folder, "prices"))


def _own_name(table: str, folder: str) -> str:
    """Each folder of tables has merged tables of its own."""
    return f"{table}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def stream_ticker_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_dir(spark, "stream_ticker_year_summary", folder, "price_updates", "prices")
    return streams.stream_ticker_year_summary(spark, read_prices(spark, folder), _table_glob(folder, "price_updates"), root,
                                              table=_own_name("ticker_year_summary_streamed", folder))


def stream_prices_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_dir(spark, "stream_prices_upsert", folder, "price_updates", "prices")
    return streams.stream_prices_upsert(spark, read_prices(spark, folder), _table_glob(folder, "price_updates"), root,
                                        table=_own_name("prices_streamed", folder))


def sector_year_trends_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return streams.sector_year_trends_incremental(
        spark, read_prices(spark, folder), read_companies(spark, folder), _table_glob(folder, "price_updates"),
        _run_dir(spark, "sector_year_trends_incremental", folder, "price_updates", "prices"))


# -- identity, clustering and models -----------------------------------------

def listing_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    from_table = read_companies(spark, folder).select("ticker", "name")
    from_lines = listing_text.scan_companies_csv(read_listing_lines(spark, folder)).select("ticker", "name")
    return graph.listing_identity_components(from_table.unionByName(from_lines))


def trend_neighbor_components(spark: SparkSession, folder: str) -> DataFrame:
    sig = trends.company_trend_signature(read_prices(spark, folder), read_companies(spark, folder))
    return graph.trend_neighbor_components(sig, len(DEFAULT_YEARS))


def trend_signature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    sig = trends.company_trend_signature(read_prices(spark, folder), read_companies(spark, folder))
    return models.trend_signature_clusters(sig)


def next_year_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.next_year_direction_model(read_prices(spark, folder))


def ticker_year_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_year_drawdown(read_prices(spark, folder))


def sector_year_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_year_breadth(read_prices(spark, folder), read_companies(spark, folder))


def sector_year_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_year_dispersion(read_prices(spark, folder), read_companies(spark, folder))


def company_trend_persistence(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_trend_persistence(read_prices(spark, folder), read_companies(spark, folder))


def sector_rotation(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_rotation(read_prices(spark, folder), read_companies(spark, folder))


def ticker_relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.ticker_relative_strength(read_prices(spark, folder), read_companies(spark, folder))


def ticker_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.ticker_volume_spikes(read_prices(spark, folder))


def listing_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    return listing_text.listing_snapshot_merge(read_companies(spark, folder), read_listing_lines(spark, folder))


def market_new_highs_lows(spark: SparkSession, folder: str) -> DataFrame:
    return markets.market_new_highs_lows(read_prices(spark, folder))


def momentum_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return markets.momentum_deciles(read_prices(spark, folder))


def price_sanity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_sanity_audit(read_prices(spark, folder), read_price_updates(spark, folder))


def price_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.price_version_history(read_prices(spark, folder), read_price_updates(spark, folder))


def sector_trend_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_trend_restatement(read_prices(spark, folder), read_price_updates(spark, folder), read_companies(spark, folder))


def ticker_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return markets.ticker_risk_report(read_prices(spark, folder))


def sector_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    return markets.sector_index_daily(read_prices(spark, folder), read_companies(spark, folder))


def traded_value_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return markets.traded_value_rollup(read_prices(spark, folder), read_companies(spark, folder))


def co_moving_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return peers.co_moving_tickers(read_prices(spark, folder), read_companies(spark, folder))


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return series.price_bars(read_prices(spark, folder))


def daily_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_price_panel(read_prices(spark, folder))


def moving_average_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.moving_average_backtest(read_prices(spark, folder))


def market_factors(spark: SparkSession, folder: str) -> DataFrame:
    return factors.market_factors(read_prices(spark, folder))


def company_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_listing_lines(spark, folder)
    listed = [read_companies(spark, folder), listing_text.scan_companies_csv(lines), listing_text.scan_companies_semicolon(lines)]
    names = [df.select("name") for df in listed]
    return name_matches.company_name_matches(names[0].unionByName(names[1]).unionByName(names[2]))


def company_fact_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_sheets.company_fact_sheet_job(read_prices(spark, folder), read_price_lines(spark, folder),
                                              read_price_updates(spark, folder), read_listing_lines(spark, folder))


def stream_correction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.stream_correction_alerts(spark, read_prices(spark, folder), _table_glob(folder, "price_updates"),
                                           _run_dir(spark, "stream_correction_alerts", folder, "price_updates"))
