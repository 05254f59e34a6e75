"""The common forces behind the monthly moves of all tickers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from pricetrends.functions.prices import DEFAULT_SINCE
from pricetrends.plans.markets import monthly_changes


def market_factors(prices: DataFrame, since=DEFAULT_SINCE, k: int = 5, min_months: int = 12) -> DataFrame:
    """The ``k`` strongest principal components of the tickers' standardised monthly changes.

    A ticker needs ``min_months`` changes that are not all equal; it stands at
    0 in months without one.  Each task adds up the products of its tickers'
    months; only their sum, one number for each pair of months, reaches the
    driver.  One row per factor and month; the largest loading is positive.
    """
    # One list per ticker, as long as the months it traded.
    tickers = monthly_changes(prices, since).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.min("change").alias("low"), F.max("change").alias("high"), F.avg("change").alias("mean"),
        F.stddev_samp("change").alias("spread"), F.collect_list(F.struct("month", "change")).alias("changes"))
    kept = tickers.where((F.col("n") >= min_months) & (F.col("low") < F.col("high")))
    number = lambda m: F.year(m) * 12 + F.month(m)
    z = kept.select(F.transform("changes", lambda c: number(c["month"])).alias("months"),
                    F.transform("changes", lambda c: (c["change"] - F.col("mean")) / F.col("spread")).alias("z"))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.empty:
                continue
            first, last = batch["months"].map(min).min(), batch["months"].map(max).max()
            table = np.zeros((len(batch), last - first + 1))
            for row, (months, values) in enumerate(zip(batch["months"], batch["z"])):
                table[row, np.asarray(months) - first] = values
            total[first, last] = total.get((first, last), 0) + table.T @ table
        for (first, last), sums in total.items():
            a, b = np.indices(sums.shape) + first
            yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "product": sums.ravel()})

    sums = z.mapInPandas(products, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    spark = prices.sparkSession
    schema = "factor int, month date, explained_share double, loading double"
    table = sums.pivot(index="a", columns="b", values="product").fillna(0.0)
    # Months without any change have no products.
    table = table.loc[np.diag(table) > 0, np.diag(table) > 0]
    if table.empty:
        return spark.createDataFrame([], schema)
    strength, loadings = np.linalg.eigh(table.to_numpy())
    months = [pd.Timestamp((m - 1) // 12, (m - 1) % 12 + 1, 1).date() for m in table.index]
    rows = []
    for factor, at in enumerate(np.argsort(-strength)[:k], 1):
        share, loading = strength[at] / strength.sum(), loadings[:, at]
        if share > 1e-12:
            loading = loading * np.sign(loading[np.abs(loading).argmax()])
            rows += [(factor, month, float(share), float(x)) for month, x in zip(months, loading)]
    return spark.createDataFrame(rows, schema)
