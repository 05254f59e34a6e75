"""Small made-up markets whose report values were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pricetrends.operators.quality import price_sanity_audit
from pricetrends.operators.upsert import price_version_history
from pricetrends.plans import factors, markets, name_matches, sectors, series
from pricetrends.schemas import COMPANIES, PRICE_UPDATES, PRICES
from pricetrends.sources.listing_text import listing_snapshot_merge
from pricetrends.streaming import alerts

D = dt.date


def row(ticker, date, close, volume=1):
    return (ticker, close, close, close, close, close, volume, date)


@pytest.fixture
def frame(spark):
    return lambda rows, schema=PRICES: spark.createDataFrame(rows, schema)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_listing_snapshot_merge(frame):
    old = [("A", "NYSE", "ONE", "S", "I"), ("A", "NYSE", "ONE", "S", "I"), ("B", "NYSE", "TWO", "S", None), ("C", "NYSE", "THREE", "S", "I"), ("D", "NYSE", "FOUR", "S", "I")]
    lines = [(1, "comma", '"ticker","exchange","name","sector","industry"'), (2, "comma", '"A","NYSE","ONE","S","I"'),
             (3, "comma", '"B","NYSE","TWO","S",""'), (4, "semicolon", "D;NYSE;FOUR;S;I"), (5, "semicolon", "D;NYSE;FOUR;T;I"), (6, "semicolon", "E;NYSE;FIVE;S;I")]
    found = listing_snapshot_merge(frame(old, COMPANIES), frame(lines, "line_id long, dialect string, line string"), "hand_listing")
    assert by(found, "ticker", "sector", "industry") == {
        ("A", "S", "I"): ("NYSE", "ONE", "kept", "same"), ("B", "S", None): ("NYSE", "TWO", "ended", "changed"), ("B", "S", ""): ("NYSE", "TWO", "new", "changed"),
        ("C", "S", "I"): ("NYSE", "THREE", "ended", "dropped"), ("D", "S", "I"): ("NYSE", "FOUR", "kept", "changed"),
        ("D", "T", "I"): ("NYSE", "FOUR", "new", "changed"), ("E", "S", "I"): ("NYSE", "FIVE", "new", "added")}


def test_market_new_highs_lows(frame):
    # A rises, B falls to its old low, C is too young.
    rows = [row("A", D(2010, 1, 4), 10.0), row("A", D(2010, 6, 1), 12.0), row("A", D(2011, 1, 3), 12.5), row("B", D(2010, 1, 4), 5.0), row("B", D(2010, 6, 1), 9.0),
            row("B", D(2011, 1, 3), 4.0), row("B", D(2011, 1, 3), 9.0), row("B", D(2011, 1, 4), 8.0), row("C", D(2010, 12, 1), 1.0), row("C", D(2011, 1, 3), 2.0)]
    found = by(markets.market_new_highs_lows(frame(rows)), "date")
    # On 3 January 2011, 364 days after the first day, B's higher row (9) equals its highest close.
    assert found[D(2011, 1, 3)] == (2, 1, 0) and found[D(2011, 1, 4)] == (1, 0, 1) and found[D(2010, 6, 1)] == (0, 0, 0)


def test_momentum_deciles(frame):
    rows = []
    for n in range(12):
        # Last year's changes are 0, 10, ... 110 percent, this year's twice as much.
        ticker, end = f"T{n:02}", 100.0 + 10 * n
        rows += [row(ticker, D(2015, 1, 5), 100.0), row(ticker, D(2015, 12, 1), end), row(ticker, D(2016, 1, 5), 100.0), row(ticker, D(2016, 12, 1), 100.0 + 20 * n)]
    rows += [row("NEW", D(2016, 1, 5), 1.0), row("NEW", D(2016, 12, 1), 9.0)]
    found = by(markets.momentum_deciles(frame(rows)), "year", "decile")
    assert found[2016, 1] == pytest.approx((2, 105.0, 210.0)) and found[2016, 2] == pytest.approx((2, 85.0, 170.0))
    assert found[2016, 3] == pytest.approx((1, 70.0, 140.0)) and found[2016, 10] == pytest.approx((1, 0.0, 0.0)) and len(found) == 10


def test_price_sanity_audit(frame):
    day = D(2015, 1, 5)
    rows = [("OK", 2.0, 2.0, 2.0, 1.0, 3.0, 0, day), ("HIGH", 2.0, 4.0, 2.0, None, 3.0, 5, day), ("SWAP", 2.0, 2.0, 2.0, 3.0, 1.0, -1, day), ("ZERO", None, None, 0.0, None, None, None, None)]
    updates = [("OPEN", 9.0, 2.0, 2.0, 1.0, 3.0, 1, day, dt.datetime(2019, 1, 2))]
    found = price_sanity_audit(frame(rows), frame(updates, PRICE_UPDATES), "hand_audit")
    assert {(r.source, r.ticker): r.problems for r in found.collect()} == {
        ("prices", "HIGH"): ["close_outside_range"], ("prices", "ZERO"): ["price_not_positive"], ("price_updates", "OPEN"): ["open_outside_range"],
        ("prices", "SWAP"): ["close_outside_range", "low_above_high", "negative_volume", "open_outside_range"]}


def test_price_version_history(frame):
    day, first, second = D(2015, 1, 5), dt.datetime(2019, 1, 2), dt.datetime(2019, 3, 2)
    updates = [(*row("A", day, 3.0), second), (*row("A", day, 2.0), first), (*row("A", day, 1.5), first), (*row("B", day, 7.0), first)]
    found = price_version_history(frame([row("A", day, 1.0), row("C", day, 4.0)]), frame(updates, PRICE_UPDATES), "hand_versions")
    assert {(r.ticker, r.close, r.known_from, r.known_to) for r in found.collect()} == {
        ("A", 1.0, None, first), ("A", 2.0, first, second), ("A", 3.0, second, None), ("B", 7.0, first, None), ("C", 4.0, None, None)}


def test_sector_index_daily(frame):
    listing = [("A", "N", "ONE", "S", "I"), ("B", "N", "TWO", "S", "I"), ("B", "N", "TWO", "T", "I")]
    rows = [row("A", D(2015, 1, 5), 10.0), row("A", D(2015, 1, 6), 11.0), row("A", D(2015, 1, 8), 11.0), row("B", D(2015, 1, 6), 4.0), row("B", D(2015, 1, 7), 2.0), row("B", D(2015, 1, 8), 3.0)]
    found = by(markets.sector_index_daily(frame(rows), frame(listing, COMPANIES)), "sector", "date")
    assert {k: v[0] for k, v in found.items() if k[0] == "S"} == {("S", D(2015, 1, n)): c for n, c in ((5, 0), (6, 1), (7, 1), (8, 2))}
    # Up 10 %, down 50 %, then the mean of 0 and 50 %.
    assert [found["S", D(2015, 1, n)][1] for n in (5, 6, 7, 8)] == pytest.approx([100, 110, 55, 68.75])
    assert [found["T", D(2015, 1, n)][1] for n in (6, 7, 8)] == pytest.approx([100, 50, 75])


def test_sector_trend_restatement(frame):
    listing = [("A", "N", "ONE", "S", "I"), ("B", "N", "TWO", "T", "I")]
    rows = [row("A", D(2015, 1, 5), 10.0, 2), row("A", D(2015, 12, 1), 20.0, 4), row("B", D(2015, 1, 5), 1.0, 1)]
    updates = [(*row("A", D(2015, 12, 1), 15.0, 6), dt.datetime(2019, 1, 2)), (*row("B", D(2016, 1, 4), 2.0, 3), dt.datetime(2019, 1, 2))]
    found = by(sectors.sector_trend_restatement(frame(rows), frame(updates, PRICE_UPDATES), frame(listing, COMPANIES)), "sector", "year")
    assert found == {("S", 2015): (100.0, 50.0, 3.0, 4.0, 15.0, 12.5, 1), ("T", 2015): (0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 0),
                     ("T", 2016): (None, 0.0, None, 3.0, None, 2.0, 1)}


def _monthly(ticker, changes, start=1):
    close, rows = 100.0, [row(ticker, D(2015, start, 15), 100.0)]
    for n, change in enumerate(changes, start + 1):
        close *= 1 + change / 100
        rows.append(row(ticker, D(2015 + (n - 1) // 12, (n - 1) % 12 + 1, 15), close))
    return rows


def test_ticker_risk_report(frame):
    # B moves twice as much as A, so the market moves 1.5 times as much as A.
    a = [1, -1] * 6
    rows = _monthly("A", a) + _monthly("B", [2 * c for c in a]) + _monthly("SHORT", [0] * 11)
    found = by(markets.ticker_risk_report(frame([r for r in rows if r[0] != "SHORT"])), "ticker")
    spread = (12 / 11) ** 0.5
    assert found["A"][:4] == pytest.approx((12, spread, 2 / 3, -1.0)) and found["B"][:4] == pytest.approx((12, 2 * spread, 4 / 3, -2.0))
    assert set(by(markets.ticker_risk_report(frame(rows)), "ticker")) == {"A", "B"}


def test_traded_value_rollup(frame):
    listing = [("A", "N", "ONE", "S", "I"), ("A", "N", "ONE", "S", None), ("A", "N", "ONE", "T", "I"), ("B", "Q", "TWO", "S", "I")]
    rows = [row("A", D(2015, 1, 5), 2.0, 10), row("A", D(2015, 1, 5), 2.0, 10), row("A", D(2015, 1, 5), 1.0, 99), row("A", D(2016, 1, 5), 3.0, None),
            row("B", D(2015, 1, 5), 5.0, 2), row("X", D(2015, 1, 5), 5.0, 2)]
    found = by(markets.traded_value_rollup(frame(rows), frame(listing, COMPANIES)), "level", "year", "exchange", "sector", "industry")
    assert found["all", None, None, None, None] == (2, 30.0) and found["year", 2015, None, None, None] == (2, 30.0)
    assert found["exchange", 2015, "N", None, None] == (1, 20.0) and found["sector", 2015, "N", "T", None] == (1, 20.0)
    assert found["industry", 2015, "N", "S", None] == (1, 20.0) and found["year", 2016, None, None, None] == (1, 0.0) and len(found) == 18


def test_price_bars(frame):
    rows = [("A", 1.0, 2.0, 2.5, 0.5, 3.0, 5, D(2015, 12, 31)), ("A", None, 4.0, None, None, 9.0, None, D(2016, 1, 1)), ("A", 3.0, 3.0, 3.0, 3.0, 3.0, 7, D(2016, 1, 1)),
            ("A", 6.0, 6.0, 6.0, 6.0, 6.0, 8, D(2016, 1, 4))]
    found = by(series.price_bars(frame(rows)), "period", "start")
    assert found["week", D(2015, 12, 28)] == ("A", 1.0, 9.0, 0.5, 4.0, None, 5, 2) and found["week", D(2016, 1, 4)][-1] == 1
    assert found["month", D(2016, 1, 1)] == found["quarter", D(2016, 1, 1)] == found["year", D(2016, 1, 1)] == ("A", None, 9.0, 6.0, 6.0, 6.0, 8, 2)


def test_daily_price_panel(frame):
    rows = [row("A", D(2015, 1, 5), 1.0, 4), row("A", D(2015, 1, 8), 2.0, None), row("B", D(2015, 1, 6), 3.0), row("B", D(2015, 1, 7), 3.0), row("B", D(2015, 1, 9), 3.0)]
    found = by(series.daily_price_panel(frame(rows), "hand_panel"), "ticker", "date")
    assert [found["A", D(2015, 1, n)] for n in (5, 6, 7, 8)] == [(True, 1.0, 4, 0), (False, 1.0, 0, 1), (False, 1.0, 0, 2), (True, 2.0, None, 0)]
    assert found["B", D(2015, 1, 8)] == (False, 3.0, 0, 1) and len(found) == 8


def test_moving_average_backtest(frame):
    # With averages over 1 and 2 days, a day is held after a rise.
    closes = [10.0, 11.0, 12.1, 6.05, 6.05, 12.1, 6.05]
    rows = [row("A", D(2015, 1, 5 + n), c) for n, c in enumerate(closes)] + [row("B", D(2015, 1, 5), 1.0)]
    found = by(series.moving_average_backtest(frame(rows), short=1, long=2), "ticker")
    # Days 3 to 7 count; days 3, 4 and 7 are held: up 10 %, down 50 %, down 50 %.
    assert found == {"A": pytest.approx((5, 3, 2, -72.5, -45.0))}


def test_market_factors(frame):
    # Two tickers move together and one against them: one factor explains everything.
    a = [3, -1, 4, -1, 5, -9, 2, -6, 5, 3, -5, 8]
    rows = _monthly("A", a) + _monthly("B", [2 * c for c in a]) + _monthly("C", [-c for c in a]) + _monthly("FLAT", [0] * 12)
    found = factors.market_factors(frame(rows)).collect()
    assert {r.factor for r in found} == {1} and found[0].explained_share == pytest.approx(1.0) and len(found) == 12
    # The loadings follow the changes; the largest, of the month that fell by 9 percent, is positive.
    mean = sum(a) / 12
    size = sum((c - mean) ** 2 for c in a) ** 0.5
    assert [r.loading for r in sorted(found, key=lambda r: r.month)] == pytest.approx([(mean - c) / size for c in a])
    assert factors.market_factors(frame([])).collect() == []


def test_company_name_matches(spark):
    names = ["ACME ROCKETS INC", "Acme  Rockets, Inc.", "ROCKETS ACME INC", "ACME ROCKETS PLC", "ZETA INC", "ZETA PLC", "OTHER INC", "INC", "&#39;", "", None, "ZETA INC"]
    found = name_matches.company_name_matches(spark.createDataFrame([(n,) for n in names], "name string"))
    got = {(r.name_a, r.name_b): r.similarity for r in found.collect()}
    same = ["ACME ROCKETS INC", "Acme  Rockets, Inc.", "ROCKETS ACME INC"]
    assert {pair for pair, s in got.items() if s == 1.0} == {tuple(sorted(p)) for p in ((same[0], same[1]), (same[0], same[2]), (same[1], same[2]))}
    # Ten names; ACME and ROCKETS are in four, INC in six, PLC in two: 2 ln(10/4) of 2 ln(10/4) + ln(10/6) + ln(10/2).
    assert not [pair for pair, s in got.items() if s < 1]
    looser = name_matches.company_name_matches(spark.createDataFrame([(n,) for n in names], "name string"), min_similarity=0.46)
    assert {r.similarity for r in looser.collect() if r.name_a == "ACME ROCKETS INC" and r.name_b == "ACME ROCKETS PLC"} == {0.463611}


def test_correction_alerts(frame, spark, scratch):
    day, sent = D(2015, 1, 5), [dt.datetime(2019, 1, n) for n in range(1, 9)]
    prices = frame([row("A", day, 90.0), row("A", day, 100.0), row("B", day, 0.0)])
    first = [(*row("A", day, 103.0), sent[3]), (*row("B", day, 5.0), sent[1]), (*row("C", day, 5.0), sent[1])]
    # A late one takes its place before: its own move is small, and it makes the later one small too.
    late = [(*row("A", day, 101.5), sent[1]), (*row("A", day, 50.0), sent[1]), (*row("C", day, 5.2), sent[5]), (*row("C", day, None), sent[6]), (*row("C", day, 9.0), sent[7])]
    feed, root = str(scratch / "alert_feed"), str(scratch / "alert_root")
    frame(first, PRICE_UPDATES).write.parquet(feed)
    run = lambda: {(r.ticker, r.received_at): (r.previous_close, r.close, r.move_pct) for r in alerts.stream_correction_alerts(spark, prices, feed, root, table="hand_alerts").collect()}
    assert run() == {("A", sent[3]): (100.0, 103.0, 3.0)}
    frame(late, PRICE_UPDATES).write.mode("append").parquet(feed)
    assert run() == {("C", sent[5]): (5.0, 5.2, 4.0)} == run()
