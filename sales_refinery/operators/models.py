"""Learned and statistical views of the sales: store segments, forecasts, category guesses.

All three run on Spark: features are DataFrame aggregates and the models are Spark MLlib
estimators (or plain aggregates), so they scale with the number of stores and rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.functions.text import normalize_name
from sales_refinery.operators.reports import ORDER_KEY
from sales_refinery.schema import NO_CATEGORY, NOT_CANCELLED
from sales_refinery.session import checkpoint_root

# --- store segments -----------------------------------------------------------------------


def store_profiles(gold: DataFrame) -> DataFrame:
    """Per store alias: orders, revenue, average order value and cancelled share."""
    per_order = gold.groupBy("store_alias", *ORDER_KEY).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.max(F.col("cancel_reason") != F.lit(NOT_CANCELLED)).alias("cancelled"),
    )
    return per_order.groupBy("store_alias").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.avg(F.col("revenue").cast("double")).alias("avg_order_value"),
        (F.count_if("cancelled") / F.count(F.lit(1))).cast("double").alias("cancelled_share"),
    )


def store_segments(gold: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster stores into ``k`` segments by log revenue, log orders, order value and
    cancelled share (standardised), with MLlib's k-means."""
    profiles = store_profiles(gold).withColumns(
        {
            "_log_revenue": F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))),
            "_log_orders": F.log1p(F.col("orders").cast("double")),
            "_aov": F.coalesce(F.col("avg_order_value"), F.lit(0.0)),
        }
    )
    # Counting, scaling, clustering and the result all read the profiles: one small row per store.
    checkpoint_root(gold.sparkSession)
    profiles = profiles.checkpoint()
    stores = profiles.count()
    k = max(1, min(k, stores))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_log_revenue", "_log_orders", "_aov", "cancelled_share"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "store_alias", "orders", "revenue", "avg_order_value", "cancelled_share", F.col("segment").cast("int")
    )


# --- daily revenue forecast ---------------------------------------------------------------


def daily_revenue_forecast(gold: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast each store's revenue for the ``horizon`` days after gold's last sale date.

    The forecast for a day is the store's mean revenue on the same weekday over the last
    ``weeks`` weeks up to the last sale date, days without sales counting as zero.
    """
    checkpoint_root(gold.sparkSession)
    # The last date, the recent means and the store list all come from these daily sums.
    dated = (
        gold.where(F.col("sale_date").isNotNull())
        .groupBy("store_alias", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
        .checkpoint()
    )
    last = dated.select(F.max("sale_date")).scalar()
    start = F.date_sub(last, 7 * weeks - 1)
    recent = (
        dated.where(F.col("sale_date") >= start)
        .groupBy("store_alias", F.dayofweek("sale_date").alias("dow"))
        .agg((F.coalesce(F.sum("revenue"), F.lit(0)) / F.lit(weeks)).alias("_mean"))
    )
    days = F.sequence(F.date_add(last, 1), F.date_add(last, horizon))
    stores = dated.select("store_alias").distinct()
    wanted = stores.select("store_alias", F.explode(days).alias("forecast_date")).withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    return wanted.join(recent, ["store_alias", "dow"], "left").select(
        "store_alias",
        "forecast_date",
        F.coalesce(F.col("_mean"), F.lit(0)).cast("decimal(38,2)").alias("forecast_revenue"),
        F.lit(weeks).alias("basis_weeks"),
    )


# --- category model -----------------------------------------------------------------------


def category_training_set(names_with_category: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct (store_name, category) rows into (mapped, unmapped) by the default label."""
    mapped = names_with_category.where(F.col("category") != F.lit(NO_CATEGORY))
    unmapped = names_with_category.where(F.col("category") == F.lit(NO_CATEGORY))
    return mapped, unmapped


def fit_category_model(mapped: DataFrame, features: int = 1 << 14, smoothing: float = 1.0):
    """Multinomial naive Bayes over the words of each name's normal form."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="_label", handleInvalid="keep"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=features),
            NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(mapped.withColumn("_text", normalize_name("store_name")))


def predict_category(model, names: DataFrame) -> DataFrame:
    """``predicted_category`` and its probability (``confidence``) for each store name."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(names.withColumn("_text", normalize_name("store_name")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=list(labels))
    return to_label.transform(scored).select(
        "store_name",
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
