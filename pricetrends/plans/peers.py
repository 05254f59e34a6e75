"""Which tickers of a sector move together.

Correlations are needed for every pair of a sector's tickers, so the pairs are
worked out in blocks: tickers are dealt into groups of limited size, and each
task gets the monthly changes of two groups and correlates all their pairs by
matrix products over the months.  It passes on only the best few of each
ticker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.prices import DEFAULT_SINCE
from pricetrends.operators.dimensions import attach
from pricetrends.plans.markets import monthly_changes


def _by_month(months: pd.Series, changes: pd.Series, first: int, last: int) -> np.ndarray:
    """One row per ticker and one column per month, NaN where there is no change."""
    found = np.full((len(months), last - first + 1), np.nan)
    for row, (at, values) in enumerate(zip(months, changes)):
        found[row, np.asarray(at) - first] = values
    return found


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``a`` with each of ``b`` over the months that both have, and their number.

    NaN where either side does not vary in these months.
    """
    in_a, in_b = ~np.isnan(a), ~np.isnan(b)
    # Correlation ignores shifts; from its own first change, a ticker that never varies has exactly 0 everywhere.
    x, y = [np.where(mask, m - m[np.arange(len(m)), mask.argmax(axis=1)][:, None], 0) for m, mask in ((a, in_a), (b, in_b))]
    in_a, in_b = in_a.astype(float), in_b.astype(float)
    n = in_a @ in_b.T
    sum_x, sum_y = x @ in_b.T, in_a @ y.T
    square_x, square_y = n * ((x * x) @ in_b.T), n * (in_a @ (y * y).T)
    var_x, var_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x * var_y)
    found[(square_x == 0) | (square_y == 0)] = np.nan
    # What is left of a variance after rounding says little when it is this small; such pairs are worked out one by one.
    unsure = (n > 0) & (square_x > 0) & (square_y > 0) & ((var_x <= 1e-7 * square_x) | (var_y <= 1e-7 * square_y))
    for i, j in np.argwhere(unsure):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        one, other = a[i, both], b[j, both]
        vary = np.ptp(one) > 0 and np.ptp(other) > 0
        found[i, j] = np.corrcoef(one, other)[0, 1] if vary else np.nan
    return found, n.astype(int)


def _best_peers(own: pd.DataFrame, others: pd.DataFrame, k: int, min_months: int) -> pd.DataFrame:
    """For each ticker of ``own``, the ``k`` best of ``others`` that share no company name with it."""
    if own.empty or others.empty:
        return pd.DataFrame({"ticker": [], "peer": [], "correlation": [], "n_months": []})
    others = others.sort_values("ticker", ignore_index=True)
    ends = [f(m) for side in (own, others) for m in side["months"] for f in (min, max)]
    found, months = correlations(*[_by_month(side["months"], side["changes"], min(ends), max(ends)) for side in (own, others)])
    allowed = ~np.isnan(found) & (months >= min_months) & (own["ticker"].to_numpy()[:, None] != others["ticker"].to_numpy())
    owners = others["names"].explode().dropna()
    rows_of = owners.groupby(owners).groups
    for row, names in enumerate(own["names"]):
        for name in names:
            allowed[row, rows_of.get(name, [])] = False
    # The correlation and the place of a peer make one number, so ties go to the first peer by name.
    rank = np.where(allowed, np.rint(np.nan_to_num(found) * 1e6) * len(others) - np.arange(len(others)), -np.inf)
    best = np.argpartition(-rank, min(k, len(others)) - 1, axis=1)[:, :k]
    row, column = np.nonzero(np.isfinite(np.take_along_axis(rank, best, axis=1)))
    peer = best[row, column]
    return pd.DataFrame({"ticker": own["ticker"].to_numpy()[row], "peer": others["ticker"].to_numpy()[peer],
                         "correlation": np.round(found[row, peer], 6), "n_months": months[row, peer]})


def co_moving_tickers(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE, k: int = 5, min_months: int = 12,
                      group_size: int = 1000) -> DataFrame:
    """For each ticker, the ``k`` tickers of other companies in its sector whose monthly changes move most like its own.

    A pair needs ``min_months`` months in which both have a change and both
    vary.  Tickers listed under a common name are one company.  Ranked by the
    correlation to six decimals, ties by peer.
    """
    month = (F.year("month") * 12 + F.month("month")).cast("int")
    # One list per ticker, as long as the months it traded.
    series = monthly_changes(prices, since).groupBy("ticker").agg(F.collect_list(F.struct(month.alias("month"), "change")).alias("changes"))
    series = series.where(F.size("changes") >= min_months).select(
        "ticker", F.col("changes.month").alias("months"), F.col("changes.change").alias("changes"))
    names = companies.groupBy("ticker").agg(F.collect_set("name").alias("names"))
    listed = attach(series.join(names, "ticker"), companies, "sector")
    groups = listed.groupBy("sector").agg(F.ceil(F.count(F.lit(1)) / group_size).cast("int").alias("groups"))
    dealt = listed.join(groups, "sector").withColumn("own", F.pmod(F.xxhash64("ticker"), F.col("groups")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    columns = ["ticker", "months", "changes", "names"]
    left = met.select("sector", "own", "other", *columns)
    # Under other names, the two sides cannot be taken for each other.
    right = met.select(F.col("sector").alias("peer_sector"), F.col("other").alias("met_by"), F.col("own").alias("met"), *[F.col(c).alias(c) for c in columns])
    best = left.groupBy("sector", "own", "other").cogroup(right.groupBy("peer_sector", "met_by", "met")).applyInPandas(
        lambda own, others: _best_peers(own, others, k, min_months), "ticker string, peer string, correlation double, n_months long")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    # Two tickers may share several sectors.
    ranked = best.dropDuplicates(["ticker", "peer"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("ticker", "rank", "peer", "correlation", "n_months")


CO_MOVING_TICKERS_SQL = """
WITH e AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, (date, close)) AS close FROM prices
           WHERE ticker IS NOT NULL AND date >= DATE '2008-01-01' AND close > 0 GROUP BY ALL),
c AS (SELECT e.ticker, e.month, 100 * (e.close - p.close) / p.close AS change
      FROM e JOIN e p ON p.ticker = e.ticker AND p.month + INTERVAL 1 MONTH = e.month),
s AS (SELECT DISTINCT a.ticker, b.ticker AS peer FROM companies a JOIN companies b ON b.sector = a.sector AND b.ticker <> a.ticker),
o AS (SELECT DISTINCT a.ticker, b.ticker AS peer FROM companies a JOIN companies b ON b.name = a.name),
r AS (SELECT s.ticker, s.peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS n_months
      FROM s ANTI JOIN o ON o.ticker = s.ticker AND o.peer = s.peer
      JOIN c a ON a.ticker = s.ticker JOIN c b ON b.ticker = s.peer AND b.month = a.month
      GROUP BY s.ticker, s.peer
      HAVING count(*) >= 12 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation, n_months
FROM r QUALIFY rank <= 5
"""
