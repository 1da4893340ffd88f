"""Predictive jobs: return propensity, monthly revenue forecast, customer value clusters.

Training and scoring run on Spark ML (distributed logistic regression and k-means);
the forecast is a per-channel trend-and-season model fitted with plain aggregates, so
the history never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.audits import standardize_sales_labels
from orderlens.session import work_root

# Facts known when the order is placed; outcomes (returns, ratings, NPS, net revenue) are excluded.
ORDER_TIME_CATEGORIES: list[str] = [
    "category",
    "subcategory",
    "brand_tier",
    "channel",
    "customer_segment",
    "loyalty_tier",
    "city_tier",
    "state",
    "payment_method",
    "discount_event",
    "shipping_mode",
    "customer_gender",
]
ORDER_TIME_NUMBERS: list[str] = [
    "unit_price",
    "quantity",
    "discount_pct",
    "discount_amt",
    "gross_revenue",
    "shipping_cost",
    "customer_age",
    "loyalty_points_earned",
    "loyalty_points_redeemed",
]
MISSING = "(missing)"


@dataclass
class ReturnModel:
    """A fitted return-propensity pipeline and its area under the ROC curve on held-out 2024 lines."""

    model: PipelineModel
    held_out_auc: float | None


def _spread(df: DataFrame) -> DataFrame:
    """``df`` evenly over the cluster's default parallelism.

    Fitting makes many passes over its rows, each one task per partition; an input read
    from a few large files would otherwise keep most cores idle on every pass.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _order_time_features(sales: DataFrame) -> DataFrame:
    clean = standardize_sales_labels(sales)
    return clean.select(
        "order_line_id",
        "order_year",
        "return_flag",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in ORDER_TIME_CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ORDER_TIME_NUMBERS],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ORDER_TIME_NUMBERS],
    )


def _feature_stages() -> list:
    """Index and one-hot encode the labels, scale the numbers, and assemble one vector per line."""
    indexed = [f"{c}_idx" for c in ORDER_TIME_CATEGORIES]
    encoded = [f"{c}_vec" for c in ORDER_TIME_CATEGORIES]
    numbers = ORDER_TIME_NUMBERS + [f"{c}_missing" for c in ORDER_TIME_NUMBERS]
    return [
        StringIndexer(inputCols=ORDER_TIME_CATEGORIES, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numbers, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="numbers_scaled"),
        VectorAssembler(inputCols=encoded + ["numbers_scaled"], outputCol="features"),
    ]


def _classifier() -> LogisticRegression:
    """Lightly regularised logistic regression; stops once the loss changes by less than 1e-4."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-4, regParam=0.001,
                              elasticNetParam=0.0, standardization=False)


def train_return_model(
    sales: DataFrame, train_years: tuple[int, int] = (2019, 2023), score_year: int = 2024, seed: int = 42,
    model_path: str | None = None, max_rows: int = 5_000_000,
) -> ReturnModel:
    """Fit the return-propensity model on lines of ``train_years`` and measure it on ``score_year``.

    At most about ``max_rows`` lines are learned from, chosen by a hash of the line and
    ``seed``, since more hardly change the few hundred weights; every line is scored. The
    fitted pipeline is saved to ``model_path`` when given, for later scoring.
    """
    features = _order_time_features(sales)
    lo, hi = train_years
    train = features.where(F.col("order_year").between(lo, hi) & F.col("return_flag").isNotNull()).withColumn(
        "label", (F.col("return_flag") == 1).cast("double")
    )
    share = min(1.0, max_rows / max(train.count(), 1))
    train = train.where(F.pmod(F.xxhash64(F.lit(seed), *train.columns), F.lit(1_000_000)) < int(share * 1_000_000))
    # Index and scale over one computed copy of the rows, then iterate over one copy of
    # just the assembled vectors, instead of re-reading the table on every pass. A lost
    # executor's share is recomputed from the lineage.
    train = _spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepare = Pipeline(stages=_feature_stages()).fit(train)
        vectors = prepare.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classifier = _classifier().fit(vectors)
        finally:
            vectors.unpersist()
    finally:
        train.unpersist()
    model = PipelineModel(stages=[*prepare.stages, classifier])
    if model_path:
        model.write().overwrite().save(model_path)
    held_out = features.where((F.col("order_year") == score_year) & F.col("return_flag").isNotNull()).withColumn(
        "label", (F.col("return_flag") == 1).cast("double")
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    scored = model.transform(held_out)
    auc = evaluator.evaluate(scored) if scored.limit(1).count() else None
    return ReturnModel(model=model, held_out_auc=auc)


def score_returns(model: PipelineModel, sales: DataFrame, score_year: int = 2024) -> DataFrame:
    """The return probability of every line of ``score_year`` with a line id, repeats included."""
    rows = _order_time_features(sales).where(
        (F.col("order_year") == score_year) & F.col("order_line_id").isNotNull()
    )
    return model.transform(rows).select(
        "order_line_id", vector_to_array(F.col("probability"))[1].alias("return_probability")
    )


def return_propensity_model(sales: DataFrame, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Train on 2019-2023 lines, then score each 2024 line's chance of being returned."""
    fitted = train_return_model(sales, seed=seed, model_path=model_path)
    return score_returns(fitted.model, sales)


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast net revenue by channel for the ``horizon`` months after the last month of the table.

    Per channel (spellings standardised), monthly net revenue by order-date month is
    fitted with a least-squares linear trend, computed from sums, times a multiplicative
    month-of-year index (the mean ratio of actual to trend for that calendar month).
    Every month counts, weighted by its lines, so thin months at the edges of the history
    hardly move the fit. Output: channel, month, months_ahead,
    forecast, trend and seasonal index.
    """
    clean = standardize_sales_labels(sales).where(F.col("order_date").isNotNull() & F.col("channel").isNotNull())
    monthly = clean.groupBy("channel", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("net_revenue").cast("double").alias("y"), F.count(F.lit(1)).alias("lines")
    )
    last_month = clean.agg(F.max(F.trunc("order_date", "month"))).scalar()
    w = F.col("lines")
    origin = F.lit("2000-01-01").cast("date")
    t = F.months_between("month", origin).cast("double")
    history = monthly.where(F.col("y").isNotNull()).select("channel", "month", t.alias("t"), "y", "lines")
    fit = history.groupBy("channel").agg(
        F.sum(w).alias("n"),
        F.sum(w * F.col("t")).alias("st"),
        F.sum(w * F.col("y")).alias("sy"),
        F.sum(w * F.col("t") * F.col("t")).alias("stt"),
        F.sum(w * F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select("channel", slope.alias("b"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))
    trend = F.col("a") + F.col("b") * F.col("t")
    season = (
        history.join(fit, "channel")
        .where(trend != 0)
        .groupBy("channel", F.month("month").alias("moy"))
        .agg((F.sum(w * F.col("y") / trend) / F.sum(w)).alias("seasonal_index"))
    )
    ahead = fit.select(
        "channel", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    ).withColumn("month", F.add_months(last_month, F.col("months_ahead")))
    ahead = ahead.withColumn("t", F.months_between("month", origin).cast("double"))
    return (
        ahead.join(season, (ahead["channel"] == season["channel"]) & (F.month(ahead["month"]) == season["moy"]), "left")
        .select(
            ahead["channel"],
            "month",
            "months_ahead",
            F.round((F.col("a") + F.col("b") * F.col("t")) * F.coalesce(F.col("seasonal_index"), F.lit(1.0)), 2)
            .alias("forecast_net_revenue"),
            F.round(F.col("a") + F.col("b") * F.col("t"), 2).alias("trend_net_revenue"),
            F.round(F.coalesce(F.col("seasonal_index"), F.lit(1.0)), 4).alias("seasonal_index"),
        )
    )


def customer_value_clusters(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers by spend, order frequency, recency and return share (k-means on scaled features).

    Spend and frequency enter as logarithms so the guest account does not dominate.
    ``value_rank`` orders the clusters by their mean spend, 1 = most valuable.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    reference = known.agg(F.max("order_date")).scalar()
    per_customer = known.groupBy("customer_id").agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.max("order_date").alias("_last"),
        F.coalesce(F.sum("return_value"), F.lit(0)).cast("double").alias("_returned"),
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("double").alias("_gross"),
    )
    features = per_customer.select(
        "customer_id",
        "net_revenue",
        "orders",
        F.coalesce(F.datediff(reference, F.col("_last")), F.lit(0)).alias("recency_days"),
        F.when(F.col("_gross") > 0, F.col("_returned") / F.col("_gross")).otherwise(0.0).alias("return_share"),
    ).withColumns(
        {
            "_log_spend": F.signum("net_revenue") * F.log1p(F.abs("net_revenue")),
            "_log_orders": F.log1p("orders"),
        }
    )
    # Scaling, clustering, labelling and ranking all pass over the per-customer rows: write
    # them once to the shared checkpoint folder so that each pass reads them back rather
    # than aggregating the sales again, and a lost executor costs no recomputation.
    work_root(sales.sparkSession)
    features = _spread(features.checkpoint(eager=True))
    assembled = VectorAssembler(
        inputCols=["_log_spend", "_log_orders", "recency_days", "return_share"], outputCol="_raw"
    ).transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    points = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=50).fit(points)
    labelled = model.transform(points)
    # One row per cluster (k rows): a small, bounded side.
    ranks = labelled.groupBy("cluster").agg(F.avg("net_revenue").alias("_mean")).select(
        "cluster", F.rank().over(Window.orderBy(F.col("_mean").desc())).alias("value_rank")
    )
    return labelled.join(F.broadcast(ranks), "cluster").select(
        "customer_id", "cluster", "value_rank", "net_revenue", "orders", "recency_days", "return_share"
    )
