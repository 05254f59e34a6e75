"""Every report with a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from pricetrends import queries as named
from pricetrends.functions import prices
from pricetrends.operators import dimensions, graph, quality, summaries, upsert
from pricetrends.plans import consolidated, fact_sheets, jobs, markets, name_matches, peers, sectors, series, stored, tickers, trends
from pricetrends.sources import json_records, listing_text, price_text
from pricetrends.streaming import alerts
from tests.helpers import diff, duck, same_rows

CASES = [
    (named.ticker_summary, tickers.TICKER_SUMMARY_SQL, True),
    (named.ticker_year_change, tickers.TICKER_YEAR_CHANGE_SQL, False),
    (named.ticker_extremes, tickers.TICKER_EXTREMES_SQL, False),
    (named.ticker_totals, tickers.TICKER_TOTALS_SQL, False),
    (named.ticker_endpoint_pairs, tickers.TICKER_ENDPOINT_PAIRS_SQL, False),
    (named.ticker_summary_multiplied, tickers.TICKER_SUMMARY_MULTIPLIED_SQL, True),
    (named.yearly_top_movers, tickers.YEARLY_TOP_MOVERS_SQL, False),
    (named.ticker_summary_from_year_summaries, tickers.TICKER_SUMMARY_SQL, True),
    (named.ticker_year_endpoints, summaries.TICKER_YEAR_ENDPOINTS_SQL, False),
    (named.ticker_year_drawdown, tickers.TICKER_YEAR_DRAWDOWN_SQL, False),
    (named.ticker_volume_spikes, tickers.TICKER_VOLUME_SPIKES_SQL, False),
    (named.sector_year_breadth, sectors.SECTOR_YEAR_BREADTH_SQL, False),
    (named.sector_year_dispersion, sectors.SECTOR_YEAR_DISPERSION_SQL, False),
    (named.sector_rotation, sectors.SECTOR_ROTATION_SQL, False),
    (named.ticker_relative_strength, sectors.TICKER_RELATIVE_STRENGTH_SQL, False),
    (named.ticker_year_close_series, summaries.TICKER_YEAR_CLOSE_SERIES_SQL, False),
    (named.prices_after, prices.PRICES_AFTER_SQL, False),
    (named.sector_year_trends, sectors.SECTOR_YEAR_TRENDS_SQL, False),
    (named.sector_year_trends_from_summaries, sectors.SECTOR_YEAR_TRENDS_SQL, False),
    (named.industry_year_trends, sectors.INDUSTRY_YEAR_TRENDS_SQL, False),
    (named.sector_year_volume_close, sectors.SECTOR_YEAR_VOLUME_CLOSE_SQL, False),
    (named.sector_year_change, sectors.SECTOR_YEAR_CHANGE_SQL, False),
    (named.sector_year_ticker_count, sectors.SECTOR_YEAR_TICKER_COUNT_SQL, False),
    (named.company_year_change, trends.COMPANY_YEAR_CHANGE_SQL, False),
    (named.company_year_change_summed, trends.COMPANY_YEAR_CHANGE_SUMMED_SQL, False),
    (named.company_year_endpoint_sums, trends.COMPANY_YEAR_ENDPOINT_SUMS_SQL, False),
    (named.company_trend_signature, trends.COMPANY_TREND_SIGNATURE_SQL, False),
    (named.company_trend_persistence, trends.COMPANY_TREND_PERSISTENCE_SQL, False),
    (named.company_year_change_wide, trends.COMPANY_YEAR_CHANGE_WIDE_SQL, False),
    (named.company_trend_label, trends.COMPANY_TREND_LABEL_SQL, False),
    (named.same_trend_groups, trends.SAME_TREND_GROUPS_SQL, True),
    (named.same_trend_groups_summed, trends.SAME_TREND_GROUPS_SUMMED_SQL, True),
    (named.rounding_sensitive_changes, trends.ROUNDING_SENSITIVE_CHANGES_SQL, False),
    (named.endpoint_rule_disagreements, trends.ENDPOINT_RULE_DISAGREEMENTS_SQL, False),
    (named.price_company_lookup, dimensions.PRICE_COMPANY_LOOKUP_SQL, False),
    (named.unknown_tickers, dimensions.UNKNOWN_TICKERS_SQL, False),
    (named.companies_without_prices, dimensions.COMPANIES_WITHOUT_PRICES_SQL, False),
    (named.sector_ticker_lists, dimensions.SECTOR_TICKER_LISTS_SQL, False),
    (named.listing_conflicts, dimensions.LISTING_CONFLICTS_SQL, False),
    (named.multi_ticker_companies, dimensions.MULTI_TICKER_COMPANIES_SQL, False),
    (named.ticker_year_sectors, dimensions.TICKER_YEAR_SECTORS_SQL, False),
    (named.prices_distinct, quality.PRICES_DISTINCT_SQL, False),
    (named.duplicate_price_keys, quality.DUPLICATE_PRICE_KEYS_SQL, False),
    (named.ignored_price_rows, quality.IGNORED_PRICE_ROWS_SQL, False),
    (named.prices_upsert, upsert.PRICES_UPSERT_SQL, False),
    (named.prices_as_of, upsert.PRICES_AS_OF_SQL, False),
    (named.store_prices_since, stored.STORE_PRICES_SINCE_SQL, False),
    (named.ticker_year_summary, stored.TICKER_YEAR_SUMMARY_SQL, False),
    (named.merge_ticker_year_summaries, stored.MERGE_TICKER_YEAR_SUMMARIES_SQL, False),
    (named.prices_load_table, price_text.PRICES_LOAD_TABLE_SQL, False),
    (named.price_line_quarantine, price_text.PRICE_LINE_QUARANTINE_SQL, False),
    (named.scan_text_split, price_text.SCAN_TEXT_SPLIT_SQL, False),
    (named.json_encode_records, json_records.JSON_ENCODE_RECORDS_SQL, False),
    (named.ticker_report_job, jobs.TICKER_REPORT_JOB_SQL, False),
    (named.run_three_reports, jobs.RUN_THREE_REPORTS_SQL, False),
    (named.sector_trends_job, jobs.SECTOR_TRENDS_JOB_SQL, False),
    (named.same_trend_job, jobs.SAME_TREND_JOB_SQL, False),
    (named.same_trend_hive_job, jobs.SAME_TREND_HIVE_JOB_SQL, False),
    (named.scan_companies_csv, listing_text.SCAN_COMPANIES_CSV_SQL, True),
    (named.scan_companies_semicolon, listing_text.SCAN_COMPANIES_SEMICOLON_SQL, True),
    (named.companies_load_table, listing_text.SCAN_COMPANIES_CSV_SQL, False),
    (named.listing_line_quarantine, listing_text.LISTING_LINE_QUARANTINE_SQL, False),
    (named.listing_identity_components, graph.LISTING_IDENTITY_COMPONENTS_SQL, False),
    (named.trend_neighbor_components, graph.TREND_NEIGHBOR_COMPONENTS_SQL, False),
    (named.listing_snapshot_merge, listing_text.LISTING_SNAPSHOT_MERGE_SQL, False),
    (named.market_new_highs_lows, markets.MARKET_NEW_HIGHS_LOWS_SQL, False),
    (named.momentum_deciles, markets.MOMENTUM_DECILES_SQL, False),
    (named.price_sanity_audit, quality.PRICE_SANITY_AUDIT_SQL, False),
    (named.price_version_history, upsert.PRICE_VERSION_HISTORY_SQL, False),
    (named.sector_trend_restatement, sectors.SECTOR_TREND_RESTATEMENT_SQL, False),
    (named.ticker_risk_report, markets.TICKER_RISK_REPORT_SQL, False),
    (named.sector_index_daily, markets.SECTOR_INDEX_DAILY_SQL, False),
    (named.traded_value_rollup, markets.TRADED_VALUE_ROLLUP_SQL, False),
    (named.co_moving_tickers, peers.CO_MOVING_TICKERS_SQL, False),
    (named.consolidated_prices_job, consolidated.CONSOLIDATED_PRICES_SQL, False),
    (named.price_bars, series.PRICE_BARS_SQL, False),
    (named.daily_price_panel, series.DAILY_PRICE_PANEL_SQL, False),
    (named.moving_average_backtest_job, series.MOVING_AVERAGE_BACKTEST_SQL, False),
    (named.company_name_matches, name_matches.COMPANY_NAME_MATCHES_SQL, False),
    (named.company_fact_sheet_job, fact_sheets.COMPANY_FACT_SHEETS_SQL, False),
    (named.stream_correction_alerts, alerts.CORRECTION_ALERTS_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, query, sql, ordered):
    folder = data_root / folder_name
    if not folder.exists():
        pytest.skip(f"no {folder_name} tables")
    actual = query(spark, str(folder)).collect()
    expected = duck(folder).execute(sql).fetchall()
    if ordered:
        # Row order is part of these results; ties are fully broken.
        assert same_rows(actual, expected, ordered=True), diff(actual, expected)
    assert same_rows(actual, expected), diff(actual, expected)
