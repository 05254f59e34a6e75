"""One clean price table from typed rows, the raw text delivery and corrections.

All feeds meet in one aggregate per ticker and day.  Every row is tagged with
where it came from, and one comparison picks the row that counts: a
correction before any delivered row, the latest correction first, then the
largest values.  A partial aggregate runs before the exchange, so a feed that
was sent many times shuffles one row per day and input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.operators.upsert import UPDATE_RANK
from pricetrends.schemas import PRICE_COLUMNS
from pricetrends.session import replace_table
from pricetrends.sources.price_text import PRICES_LOAD_TABLE_SQL, load_price_lines


def consolidated(delivered: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per ticker and day: the price columns, ``source`` and ``n_delivered``.

    ``source`` is ``correction`` for a corrected day, ``late`` for a day that
    only corrections have, else ``delivery``.  Rows without ticker or date are
    left out.  Sending rows again changes only ``n_delivered``.
    """
    rank = [F.col("corrected"), *UPDATE_RANK]
    feeds = delivered.select(*PRICE_COLUMNS, F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("corrected")).unionByName(
        updates.select(*PRICE_COLUMNS, "received_at", F.lit(True).alias("corrected")))
    days = feeds.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy("ticker", "date").agg(
        F.max(F.struct(*rank)).alias("row"), F.count_if(~F.col("corrected")).alias("n_delivered"))
    source = F.when(~F.col("row.corrected"), "delivery").when(F.col("n_delivered") > 0, "correction").otherwise("late")
    return days.select("ticker", *[F.col(f"row.{c}").alias(c) for c in PRICE_COLUMNS[1:-1]], "date", source.alias("source"), "n_delivered")


def undated(rows: DataFrame, feed: str) -> DataFrame:
    """Rows that belong to no day, as they are kept for review."""
    lost = rows.where(F.col("date").isNull() | F.col("ticker").isNull())
    return lost.select(F.lit(feed).alias("feed"), F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("string").alias("line"), *PRICE_COLUMNS)


def consolidated_prices_job(prices: DataFrame, price_lines: DataFrame, updates: DataFrame,
                            table: str = "prices_consolidated", review_table: str = "price_feeds_for_review") -> DataFrame:
    """Replace ``table`` with the consolidated prices, and ``review_table`` with what no day could take.

    For review are text lines that are no price rows (as ``line``), and rows of
    any feed without a date; ``feed`` says where they came from.
    """
    typed, unreadable = load_price_lines(price_lines, f"{table}_from_text", f"{table}_unreadable_text")
    lines = unreadable.select(F.lit("price_lines").alias("feed"), "line_id", "line", *[
        F.lit(None).cast(prices.schema[c].dataType).alias(c) for c in PRICE_COLUMNS])
    replace_table(lines.unionByName(undated(prices, "prices")).unionByName(undated(updates, "price_updates")), review_table)
    return replace_table(consolidated(prices.select(*PRICE_COLUMNS).unionByName(typed), updates), table)


CONSOLIDATED_PRICES_SQL = f"""
WITH d AS (SELECT *, NULL AS received_at FROM (SELECT ticker, open, close, adj_close, low, high, volume, date FROM prices
           UNION ALL ({PRICES_LOAD_TABLE_SQL})) WHERE date IS NOT NULL AND ticker IS NOT NULL),
n AS (SELECT ticker, date, count(*) AS n_delivered FROM d GROUP BY ticker, date),
w AS (SELECT * FROM (SELECT *, 'delivery' AS source FROM d
          UNION ALL SELECT ticker, open, close, adj_close, low, high, volume, date, received_at, 'correction' FROM price_updates
                    WHERE date IS NOT NULL AND ticker IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source = 'correction' DESC, received_at DESC NULLS LAST,
          close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, adj_close DESC NULLS LAST, low DESC NULLS LAST,
          high DESC NULLS LAST) = 1)
SELECT w.ticker, open, close, adj_close, low, high, volume, w.date, CASE WHEN n.date IS NULL THEN 'late' ELSE source END, coalesce(n_delivered, 0)
FROM w LEFT JOIN n ON n.ticker = w.ticker AND n.date = w.date
"""
