"""Daily prices as series: bars of longer periods, a gap-free panel, and a trend rule tested on the past.

A ticker's rows of one day are reduced to one first, by an aggregate that
runs before the exchange; what follows works on one row per ticker and day,
however often a feed was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.prices import valid_prices
from pricetrends.session import replace_table


def _merged_bars(rows: DataFrame) -> DataFrame:
    """Bars of the same period, ticker and start joined into one."""
    return rows.groupBy("period", "ticker", "start").agg(
        F.min(F.struct("first", "open"))["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct("last", "close", "adj_close")).alias("end"), F.sum("volume").alias("volume"), F.sum("n_days").alias("n_days"),
        F.min("first").alias("first"), F.max("last").alias("last")).select(
        "period", "ticker", "start", "open", "high", "low", "end.close", "end.adj_close", "volume", "n_days", "first", "last")


def price_bars(prices: DataFrame) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars of each ticker.

    The day's row with the largest close, then volume, open, adj_close, low
    and high counts.  Quarters and years are put together from months.
    """
    rows = valid_prices(prices)
    days = rows.groupBy("ticker", "date").agg(F.max(F.struct("close", "volume", "open", "adj_close", "low", "high")).alias("row"))
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start")) for p in ("week", "month")])).alias("p")
    short = _merged_bars(days.select("ticker", period, "row.*", F.col("date").alias("first"), F.col("date").alias("last"), F.lit(1).cast("long").alias("n_days"))
                         .select("p.*", "*").drop("p"))
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("start", p).alias("start")) for p in ("quarter", "year")])).alias("p")
    months = short.where("period = 'month'")
    long = _merged_bars(months.select(period, *[c for c in months.columns if c not in ("period", "start")]).select("p.*", "*").drop("p"))
    return short.unionByName(long).select("period", "ticker", "start", "open", "high", "low", "close", "adj_close", "volume", "n_days")


PRICE_BARS_SQL = """
WITH d AS (SELECT * FROM prices WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC, volume DESC NULLS LAST, open DESC NULLS LAST,
               adj_close DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) = 1),
p AS (SELECT unnest(['week', 'month', 'quarter', 'year']) AS period),
r AS (SELECT period, ticker, CAST(date_trunc(period, date) AS DATE) AS start, d.* EXCLUDE (ticker) FROM d, p),
e AS (SELECT period, ticker, start, min(date) AS f, max(date) AS l, max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n
      FROM r GROUP BY ALL)
SELECT e.period, e.ticker, e.start, a.open, e.high, e.low, b.close, b.adj_close, e.volume, e.n
FROM e JOIN d a ON a.ticker = e.ticker AND a.date = e.f JOIN d b ON b.ticker = e.ticker AND b.date = e.l
"""


def daily_price_panel(prices: DataFrame, table: str = "daily_price_panel") -> DataFrame:
    """Every ticker on every market day from its first to its last, written to ``table``.

    A market day is one on which any ticker traded.  Market days are numbered
    once (there are few), and each traded day is repeated up to the ticker's
    next one, so no ticker meets the whole calendar.
    """
    rows = valid_prices(prices).where(F.col("close") > 0)
    traded = rows.groupBy("ticker", "date").agg(F.max(F.struct("close", "volume")).alias("row"))
    days = rows.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    spans = traded.join(days, "date").select("ticker", "row.*", "day", F.coalesce(following - 1, "day").alias("until"))
    filled = spans.withColumn("on", F.explode(F.sequence("day", "until")))
    fresh = F.col("on") == F.col("day")
    return replace_table(filled.join(days.select(F.col("day").alias("on"), "date"), "on").select(
        "ticker", "date", fresh.alias("traded"), "close", F.when(fresh, F.col("volume")).otherwise(0).alias("volume"),
        (F.col("on") - F.col("day")).cast("long").alias("days_stale")), table)


DAILY_PRICE_PANEL_SQL = """
WITH d AS (SELECT ticker, date, close, volume FROM prices WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0
           QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC, volume DESC NULLS LAST) = 1),
m AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM d)),
t AS (SELECT ticker, min(date) AS f, max(date) AS l FROM d GROUP BY ticker),
g AS (SELECT t.ticker, m.date, m.day FROM t JOIN m ON m.date BETWEEN t.f AND t.l),
n AS (SELECT d.*, m.day FROM d JOIN m USING (date))
SELECT g.ticker, g.date, n.day = g.day, n.close, CASE WHEN n.day = g.day THEN n.volume ELSE 0 END, g.day - n.day
FROM g ASOF JOIN n ON n.ticker = g.ticker AND g.day >= n.day
"""


def moving_average_backtest(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Holding each ticker only while its ``short`` average close is above the ``long`` one, against always holding it.

    Days are the ticker's own, each with its highest close.  The averages of
    a day decide about the next one; days count once both are complete.
    """
    days = valid_prices(prices).where(F.col("close") > 0).groupBy("ticker", "date").agg(F.max("close").alias("close"))
    past = Window.partitionBy("ticker").orderBy("date")
    mean = lambda n: F.round(F.avg("close").over(past.rowsBetween(1 - n, 0)), 8)
    seen = days.select("ticker", "date", F.row_number().over(past).alias("day"), (mean(short) > mean(long)).alias("above"),
                       (F.col("close") / F.lag("close").over(past)).alias("ratio"))
    counted = seen.select("ticker", "date", "day", "ratio", F.lag("above").over(past).alias("held"), F.lag("above", 2).over(past).alias("held_before"))
    held = F.col("held")
    starts = held & ((F.col("day") == long + 1) | ~F.col("held_before"))
    gain = lambda ratio: 100 * (F.coalesce(F.product(ratio), F.lit(1.0)) - 1)
    return counted.where(F.col("day") > long).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(held).alias("n_held"), F.count_if(starts).alias("n_trades"),
        gain(F.when(held, F.col("ratio"))).alias("pct_rule"), gain(F.col("ratio")).alias("pct_hold"))


MOVING_AVERAGE_BACKTEST_SQL = """
WITH d AS (SELECT ticker, date, max(close) AS close FROM prices WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 GROUP BY ticker, date),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS day FROM d),
a AS (SELECT b.ticker, b.day, round(avg(x.close) FILTER (x.day > b.day - 50), 8) > round(avg(x.close), 8) AS above
      FROM n b JOIN n x ON x.ticker = b.ticker AND x.day BETWEEN b.day - 199 AND b.day WHERE b.day >= 200 GROUP BY b.ticker, b.day),
r AS (SELECT n.ticker, n.day, n.close / p.close AS ratio, a.above AS held, coalesce(b.above, false) AS before
      FROM n JOIN n p ON p.ticker = n.ticker AND p.day = n.day - 1 JOIN a ON a.ticker = n.ticker AND a.day = n.day - 1
      LEFT JOIN a b ON b.ticker = n.ticker AND b.day = n.day - 2)
SELECT ticker, count(*), count(*) FILTER (held), count(*) FILTER (held AND NOT before),
       100 * (coalesce(product(ratio) FILTER (held), 1) - 1), 100 * (product(ratio) - 1)
FROM r GROUP BY ticker
"""
