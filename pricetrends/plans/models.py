"""Learned models over the yearly summaries (Spark ML, trained on the cluster)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from pricetrends.functions.changes import pct_change
from pricetrends.operators.summaries import ticker_year_summary
from pricetrends.session import stored

FEATURES = ["pct_change", "range_ratio", "log_avg_volume", "n_rows", "close_to_mean"]


def yearly_features(summaries: DataFrame) -> DataFrame:
    """Per ticker and year: the year's change and simple shape features of its prices."""
    return summaries.select(
        "ticker", "year",
        pct_change("first_close", "last_close").alias("pct_change"),
        F.try_divide(F.col("max_close") - F.col("min_close"), F.col("first_close")).alias("range_ratio"),
        F.log1p(F.try_divide(F.col("sum_volume"), F.col("n_volume"))).alias("log_avg_volume"),
        F.col("n_rows").cast("double").alias("n_rows"),
        F.try_divide(F.col("last_close"), F.try_divide(F.col("sum_close"), F.col("n_rows"))).alias("close_to_mean"),
    )


def next_year_examples(prices: DataFrame) -> DataFrame:
    """Features of year ``y`` with the label "change in year ``y + 1`` is positive" (NULL while that is not known)."""
    feats = yearly_features(ticker_year_summary(prices))
    nxt = feats.select("ticker", (F.col("year") - 1).alias("year"), F.col("pct_change").alias("next_change"))
    return feats.join(nxt, ["ticker", "year"], "left").select(
        "ticker", "year", *FEATURES, (F.col("next_change") > 0).cast("double").alias("label"))


def next_year_direction_model(prices: DataFrame, test_from_year: int = 2016) -> DataFrame:
    """Train on years before ``test_from_year``, predict the year after each later one.

    Returns one row per ticker and year from ``test_from_year`` on, with the
    actual direction of the next year (NULL while it is not known), the
    predicted direction and the predicted probability of a rise.  A missing
    feature counts as the mean of the training years.
    """
    examples = stored(next_year_examples(prices), "next-year-examples")
    train = examples.where((F.col("year") < test_from_year) & F.col("label").isNotNull())
    test = examples.where(F.col("year") >= test_from_year)
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=[f"known_{c}" for c in FEATURES]),
        VectorAssembler(inputCols=[f"known_{c}" for c in FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "ticker", "year",
        (F.col("label") > 0).alias("actual_up"),
        (F.col("prediction") > 0).alias("predicted_up"),
        vector_to_array("probability")[1].alias("probability_up"),
    )


def trend_signature_clusters(signatures: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster companies by their change signatures into ``k`` groups (k-means).

    Returns ``name``, ``signature``, ``cluster`` (0 to k-1) and the distance
    to the cluster centre.
    """
    data = signatures.select("name", "signature",
                             array_to_vector(F.transform("signature", lambda x: x.cast("double"))).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centres = model.clusterCenters()
    scored = model.transform(data)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("name", "signature", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
