"""Co-moving tickers against plain Python, and the consolidated table from hand-made feeds."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from pricetrends.plans import consolidated, peers
from pricetrends.schemas import COMPANIES, PRICE_LINES, PRICE_UPDATES, PRICES


def _price(ticker, close, date, volume=1):
    return (ticker, close, close, close, close, close, volume, date)


def _month(n):
    return dt.date(2010 + n // 12, n % 12 + 1, 15)


def _expected(closes, listing, k, min_months):
    changes = {t: {m: 100 * (c - by[m - 1]) / by[m - 1] for m, c in by.items() if m - 1 in by} for t, by in closes.items()}
    sectors = {t: {r[3] for r in listing if r[0] == t} for t in closes}
    names = {t: {r[2] for r in listing if r[0] == t} for t in closes}
    want = set()
    for t in closes:
        found = []
        for p in closes:
            both = sorted(set(changes[t]) & set(changes[p]))
            x, y = [changes[t][m] for m in both], [changes[p][m] for m in both]
            if p != t and sectors[t] & sectors[p] and not names[t] & names[p] and len(both) >= min_months and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 6), p, len(both)))
        want |= {(t, rank, p, -c, n) for rank, (c, p, n) in enumerate(sorted(found)[:k], 1)}
    return want


@pytest.mark.parametrize("group_size", [3, 1000])
def test_co_moving_tickers_match_plain_python(spark, group_size):
    rng = random.Random(3)
    closes, listing = {}, []
    for n in range(24):
        ticker = f"T{n:02}"
        # Tickers trade in different months; some never move, some only while others do not trade.
        months = [m for m in range(rng.randint(0, 10), rng.randint(20, 40)) if rng.random() < 0.95]
        closes[ticker] = {m: 10.0 if n % 8 == 0 or (n % 8 == 1 and m > 12) else round(rng.uniform(5, 15), 2) for m in months}
        listing.append((ticker, "NYSE", f"COMPANY {n // 2 if n < 8 else n}", f"S{n % 3}", "I"))
    closes["T23"] = dict(closes["T20"])  # moves exactly like another one
    listing += [("T01", "NYSE", "COMPANY 0", "S2", "I"), listing[5], ("T11", "NYSE", "SECOND NAME", "S2", "I")]
    prices = [_price(t, c, _month(m)) for t, by in closes.items() for m, c in by.items()]
    prices += [_price("T02", 99.0, _month(m).replace(day=14)) for m in closes["T02"]]
    found = peers.co_moving_tickers(spark.createDataFrame(prices, PRICES), spark.createDataFrame(listing, COMPANIES),
                                    k=3, min_months=6, group_size=group_size)
    got = {tuple(r) for r in found.collect()}
    assert got == _expected(closes, listing, 3, 6) and len(got) > 40


def test_consolidated_prices_by_hand(spark):
    day = [dt.date(2015, 1, d) for d in range(1, 10)]
    sent = [dt.datetime(2019, 1, d) for d in range(1, 10)]
    prices = [_price("A", 1.0, day[1]), _price("A", 3.0, day[1], 7), _price("A", 3.0, day[1], None), _price("A", None, day[2]), _price("A", 5.0, None)]
    lines = [(1, "ticker,open,close,adj_close,low,high,volume,date"), (2, "A,2,2,2,2,2,9,2015-01-02"), (3, "B,2,2,2,2,2,,2015-01-02"),
             (4, "B,2,2,2,2,2,9,2015/01/02"), (5, "")]
    updates = [(*_price("A", 8.0, day[2]), sent[1]), (*_price("A", None, day[2], None), sent[2]), (*_price("C", 4.0, day[3]), sent[1])]
    feeds = [spark.createDataFrame(rows, schema) for rows, schema in ((prices, PRICES), (lines, PRICE_LINES), (updates, PRICE_UPDATES))]

    def run():
        table = consolidated.consolidated_prices_job(*feeds, table="by_hand", review_table="by_hand_review")
        return {(r.ticker, r.date.day): (r.close, r.volume, r.source, r.n_delivered) for r in table.collect()}

    want = {("A", 2): (3.0, 7, "delivery", 4), ("A", 3): (None, None, "correction", 1), ("B", 2): (2.0, None, "delivery", 1), ("C", 4): (4.0, 1, "late", 0)}
    assert run() == want
    review = {(r.feed, r.line_id, r.line, r.close) for r in spark.table("by_hand_review").collect()}
    assert review == {("price_lines", 4, "B,2,2,2,2,2,9,2015/01/02", None), ("price_lines", 5, "", None), ("prices", None, None, 5.0)}
    # Everything delivered twice changes only the counts.
    feeds[0], feeds[1] = [df.unionByName(df) for df in feeds[:2]]
    assert run() == {key: (*row[:3], 2 * row[3]) for key, row in want.items()}
