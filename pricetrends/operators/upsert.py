"""Merging the update feed (late rows and corrections) into the price table.

For every ``(ticker, date)`` with at least one update, all price rows of the
key are replaced by a single update row: the latest ``received_at``; among
ties the largest close, then volume, open, adj_close, low and high, a NULL
counting lowest.  That order is total over the update columns, so the winner
does not depend on arrival order or batching, and merging winners of
separate batches gives the same result as one merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricetrends.schemas import PRICE_COLUMNS
from pricetrends.session import replace_table

# Order in which competing updates of one key are ranked (largest wins).
UPDATE_RANK = ["received_at", "close", "volume", "open", "adj_close", "low", "high"]


def update_rank() -> Column:
    """Struct key ranking the updates of one key; NULL fields sort lowest."""
    return F.struct(*[F.col(c) for c in UPDATE_RANK])


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per ``(ticker, date)``, with its ``received_at``.

    A partial aggregate keeps one candidate per key and input split before
    the shuffle.
    """
    keyed = updates.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    value = F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["received_at"]])
    best = keyed.groupBy("ticker", "date").agg(F.max_by(value, update_rank()).alias("_w"))
    return best.select(*[F.col("_w")[c].alias(c) for c in PRICE_COLUMNS + ["received_at"]])


def apply_updates(prices: DataFrame, winners: DataFrame) -> DataFrame:
    """Price rows of untouched keys (and undated rows) plus one winning row per updated key."""
    untouched = prices.select(*PRICE_COLUMNS).join(
        winners.select("ticker", "date"), ["ticker", "date"], "left_anti").select(*PRICE_COLUMNS)
    return untouched.unionByName(winners.select(*PRICE_COLUMNS))


def prices_upsert(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """The price table with every update applied."""
    return apply_updates(prices, latest_updates(updates))


def as_timestamp(value) -> dt.datetime:
    """Accept an aware ``datetime`` or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def prices_as_of(prices: DataFrame, updates: DataFrame, as_of="2019-03-01T00:00:00+00:00") -> DataFrame:
    """The price table as known at ``as_of``: only updates received by then are applied."""
    known = updates.where(F.col("received_at") <= F.lit(as_timestamp(as_of)))
    return prices_upsert(prices, known)


def _upsert_sql(update_filter: str) -> str:
    return f"""
WITH u AS (SELECT * FROM price_updates WHERE date IS NOT NULL AND ticker IS NOT NULL {update_filter}),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC,
               close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
               adj_close DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) AS rn
        FROM u) WHERE rn = 1)
SELECT ticker, open, close, adj_close, low, high, volume, date FROM prices p
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = p.ticker AND w.date = p.date)
UNION ALL
SELECT ticker, open, close, adj_close, low, high, volume, date FROM w
"""


PRICES_UPSERT_SQL = _upsert_sql("")
PRICES_AS_OF_SQL = _upsert_sql("AND received_at <= TIMESTAMPTZ '2019-03-01 00:00:00+00'")


def price_version_history(prices: DataFrame, updates: DataFrame, table: str = "price_versions") -> DataFrame:
    """Every version of each daily price with the span in which it was the known one, written to ``table``.

    Original rows are known from the start (NULL), updates from when they were
    received; each ends where the next update of its ticker and day begins.
    The versions known at a moment are the rows of :func:`prices_as_of`.
    """
    keyed = updates.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("received_at").isNotNull())
    value = F.struct(*PRICE_COLUMNS)
    sent = keyed.groupBy("ticker", "date", "received_at").agg(F.max_by(value, update_rank()).alias("row"))
    following = Window.partitionBy("ticker", "date").orderBy("received_at")
    later = sent.select("row.*", F.col("received_at").alias("known_from"), F.lead("received_at").over(following).alias("known_to"))
    first = keyed.groupBy("ticker", "date").agg(F.min("received_at").alias("known_to"))
    original = prices.join(first, ["ticker", "date"], "left").select(
        *PRICE_COLUMNS, F.lit(None).cast("timestamp").alias("known_from"), "known_to")
    replace_table(original.unionByName(later), table)
    return prices.sparkSession.table(table)


PRICE_VERSION_HISTORY_SQL = """
WITH u AS (SELECT * FROM price_updates WHERE ticker IS NOT NULL AND date IS NOT NULL AND received_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ticker, date, received_at ORDER BY close DESC NULLS LAST,
               volume DESC NULLS LAST, open DESC NULLS LAST, adj_close DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) = 1)
SELECT ticker, open, close, adj_close, low, high, volume, date, NULL AS known_from,
       (SELECT min(received_at) FROM u WHERE u.ticker = p.ticker AND u.date = p.date) AS known_to FROM prices p
UNION ALL
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at,
       (SELECT min(l.received_at) FROM u l WHERE l.ticker = u.ticker AND l.date = u.date AND l.received_at > u.received_at) FROM u
"""
