"""Keeping customers: who will buy again in the next six months, and what to offer them.

Both jobs look at the sales table as it stood at the end of a cut-off day. Later rows serve
only to measure how well the answers held up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.ranking import rank_with_ties

CUT_OFF = dt.date(2024, 6, 30)
# Earlier cut-off days; the six months after each are known by CUT_OFF.
TRAINING_CUT_OFFS = (dt.date(2023, 6, 30), dt.date(2023, 12, 31))
AHEAD_MONTHS = 6
FEATURES = ["log_days", "log_recent_days", "log_idle_days"]


def _in_months_ahead(cut_off: dt.date) -> Column:
    """Whether an order falls in the months after ``cut_off``."""
    first = F.date_add(F.lit(cut_off), 1)
    return (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, AHEAD_MONTHS))


def purchase_history(sales: DataFrame, cut_off: dt.date) -> DataFrame:
    """Purchase days, those of the last year and the time since the last one, per customer known at ``cut_off``.

    ``label`` is 1 for customers who buy in the six months after it. The features come
    from rows up to the cut-off day alone.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = known.select("customer_id", "order_date").distinct()
    past = F.col("order_date") <= F.lit(cut_off)
    recent = past & (F.col("order_date") > F.add_months(F.lit(cut_off), -12))
    return (
        days.groupBy("customer_id")
        .agg(
            F.count_if(past).alias("days"),
            F.log1p(F.count_if(past)).alias("log_days"),
            F.log1p(F.count_if(recent)).alias("log_recent_days"),
            F.log1p(F.datediff(F.lit(cut_off), F.max(F.when(past, F.col("order_date"))))).alias("log_idle_days"),
            F.max(_in_months_ahead(cut_off).cast("double")).alias("label"),
        )
        .where("days > 0")
        .select("customer_id", *FEATURES, "label")
    )


def train_repurchase_model(sales: DataFrame, cut_offs: Sequence[dt.date] = TRAINING_CUT_OFFS) -> PipelineModel | None:
    """Logistic regression over the purchase histories at earlier cut-off days; None if nobody, or everybody, bought again."""
    histories = [purchase_history(sales, day) for day in cut_offs]
    rows = histories[0]
    for history in histories[1:]:
        rows = rows.unionByName(history)
    # Customers with equal histories are one weighted row, so the fit's passes read few rows.
    rows = rows.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("customers")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        regression = LogisticRegression(weightCol="customers", regParam=0.001, maxIter=50)
        return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)
    finally:
        rows.unpersist()


def score_repurchase(model: PipelineModel | None, sales: DataFrame, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """The chance that each customer known at ``cut_off`` buys again within six months, to six decimals.

    Without a model every customer gets 0.5.
    """
    history = purchase_history(sales, cut_off).drop("label")
    if model is None:
        return history.select("customer_id", F.lit(0.5).alias("repurchase_probability"))
    chance = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(history).select("customer_id", chance.alias("repurchase_probability"))


def repurchase_auc(scores: DataFrame, sales: DataFrame, cut_off: dt.date = CUT_OFF) -> float:
    """Area under the ROC curve of ``scores`` against what customers bought after ``cut_off``."""
    labelled = scores.join(purchase_history(sales, cut_off).select("customer_id", "label"), "customer_id")
    return BinaryClassificationEvaluator(rawPredictionCol="repurchase_probability").evaluate(labelled)


def _bought(sales: DataFrame, when: Column) -> DataFrame:
    """Distinct (customer_id, product_id) pairs of the rows that meet ``when``."""
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    return sales.where(known & when).select("customer_id", "product_id").distinct()


def product_recommendations(sales: DataFrame, n: int = 10, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """The ``n`` products with the most buyers that each customer has not bought by ``cut_off``.

    Products stand in order of their distinct buyers, ties by product_id. A customer's own
    purchases leave gaps between them in that order, and the first ``n`` places inside gaps
    are the answer, so customers are never paired with all products. A customer who lacks
    fewer than ``n`` products gets those.
    """
    bought = _bought(sales, F.col("order_date") <= F.lit(cut_off))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    order = F.struct((-F.col("buyers")).alias("less"), "product_id")
    places = rank_with_ties(buyers.select("product_id", order.alias("order")), "order", False, "place")
    places = places.select("product_id", "place")
    # One more place behind the last product closes the last gap.
    end = places.agg(F.coalesce(F.max("place"), F.lit(0)) + 1).scalar()
    owned = bought.join(places, "product_id").select("customer_id", "place")
    owned = owned.unionByName(bought.select("customer_id").distinct().withColumn("place", end))
    by_place = Window.partitionBy("customer_id").orderBy("place")
    gaps = owned.select(
        "customer_id",
        "place",
        F.coalesce(F.lag("place").over(by_place), F.lit(0)).alias("before"),
        F.row_number().over(by_place).alias("nth"),
    )
    # Places in earlier gaps: all places up to the last purchase but the purchases themselves.
    given = F.col("before") - F.col("nth") + 1
    free = F.least(F.col("place") - F.col("before") - 1, F.lit(n) - given)
    picks = gaps.withColumn("given", given).withColumn("free", free).where("free > 0")
    picks = picks.withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), F.col("free"))))
    picks = picks.select(
        "customer_id", (F.col("given") + F.col("step")).cast("int").alias("rank"), (F.col("before") + F.col("step")).alias("place")
    )
    return picks.join(places, "place").select("customer_id", "rank", "product_id")


def recommendation_hits(recommended: DataFrame, sales: DataFrame, cut_off: dt.date = CUT_OFF) -> int:
    """How many recommended products their customers bought in the six months after ``cut_off``."""
    return recommended.join(_bought(sales, _in_months_ahead(cut_off)), ["customer_id", "product_id"], "left_semi").count()
