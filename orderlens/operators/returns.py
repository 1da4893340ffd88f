"""Returns and customer feedback: return rates by category and channel, reasons, trend, NPS."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.keys import most_frequent
from orderlens.functions.rounding import half_up, pct_half_up


def _return_measures() -> list:
    """Lines, returned lines and both return rates: by lines and by money."""
    return [
        m.lines().alias("total_orders"),
        F.sum("return_flag").cast("bigint").alias("returned_orders"),
        pct_half_up(F.sum("return_flag"), m.lines(), 2).alias("return_rate_pct"),
        half_up(F.sum("return_value"), 0).alias("total_return_value"),
        m.return_share(2).alias("return_value_pct"),
    ]


_RETURN_MEASURES_SQL = f"""count(order_id) AS total_orders,
       CAST(sum(return_flag) AS BIGINT) AS returned_orders,
       {q.ratio_sql("100 * " + q.hugeint("sum(return_flag)"), q.hugeint("count(order_id)"), 2)} AS return_rate_pct,
       {q.money_sum_sql("return_value")} AS total_return_value,
       {q.return_share_sql(2)} AS return_value_pct"""


def returns_by_category_channel(sales: DataFrame) -> DataFrame:
    """Per (category, channel): lines, returned lines, the share of lines returned and of money returned."""
    return (
        sales.groupBy("category", "channel")
        .agg(*_return_measures())
        .orderBy(F.col("return_rate_pct").desc_nulls_last())
    )


RETURNS_BY_CATEGORY_CHANNEL_SQL = f"""
SELECT category, channel,
       {_RETURN_MEASURES_SQL}
FROM retail_sales
GROUP BY category, channel
ORDER BY return_rate_pct DESC
"""


def return_rate_trend(sales: DataFrame) -> DataFrame:
    """Return rate over time: the same measures as by category and channel, per stored month."""
    return (
        sales.groupBy("order_year", "order_month")
        .agg(*_return_measures())
        .orderBy(F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )


RETURN_RATE_TREND_SQL = f"""
SELECT order_year, order_month,
       {_RETURN_MEASURES_SQL}
FROM retail_sales
GROUP BY order_year, order_month
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST
"""


def return_reason_impact(sales: DataFrame) -> DataFrame:
    """Per return reason over returned lines: count, value, share of all returns, rating, commonest category.

    The commonest category is counted over the whole table (any return flag) among rows
    with that reason; ties go to the smallest category, a NULL category can win, and the
    NULL reason has none. It is a plain aggregate joined back on the reason.
    """
    flagged = sales.where(F.col("return_flag") == 1)
    per_reason = flagged.groupBy("return_reason").agg(
        m.lines().alias("return_count"),
        F.sum("return_value").alias("_returns"),
        m.mean_of("return_value", 0).alias("avg_return_value"),
        m.mean_of("rating", 2).alias("avg_rating"),
    )
    reason_counts = (
        sales.where(F.col("return_reason").isNotNull())
        .groupBy("return_reason", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = most_frequent(reason_counts, ["return_reason"], "category", "n", "top_category")
    everyone = Window.partitionBy()
    return (
        per_reason.join(top, "return_reason", "left")
        .select(
            "return_reason",
            "return_count",
            half_up(F.col("_returns"), 0).alias("total_return_value"),
            "avg_return_value",
            pct_half_up(F.col("_returns"), F.sum("_returns").over(everyone), 2).alias("pct_of_total_returns"),
            "avg_rating",
            "top_category",
        )
        .orderBy(F.col("total_return_value").desc_nulls_last())
    )


RETURN_REASON_IMPACT_SQL = f"""
WITH per_reason AS (
    SELECT return_reason,
           count(order_id) AS return_count,
           sum(return_value) AS returns,
           {q.ratio_sql(q.cents("sum(return_value)"), q.hugeint("100 * count(return_value)"), 0)} AS avg_return_value,
           {q.mean_int_sql("rating", 2)} AS avg_rating
    FROM retail_sales WHERE return_flag = 1
    GROUP BY return_reason
), counted AS (
    SELECT return_reason, category, count(*) AS n FROM retail_sales
    WHERE return_reason IS NOT NULL GROUP BY return_reason, category
), top AS (
    SELECT return_reason, category AS top_category FROM (
        SELECT *, row_number() OVER (PARTITION BY return_reason ORDER BY n DESC, category NULLS FIRST) AS rn
        FROM counted) WHERE rn = 1
)
SELECT p.return_reason, return_count,
       {q.money_sql("returns")} AS total_return_value,
       avg_return_value,
       {q.pct_money_sql("returns", "sum(returns) OVER ()")} AS pct_of_total_returns,
       avg_rating, top_category
FROM per_reason p LEFT JOIN top t ON p.return_reason = t.return_reason
ORDER BY total_return_value DESC
"""


def nps_by_category_channel(sales: DataFrame) -> DataFrame:
    """Net promoter score and mean rating per (category, channel) from survey answers on lines.

    Scores 9-10 promote, 7-8 are passive, 0-6 detract; other values and NULL count nowhere.
    """
    score = F.col("nps_score")
    answered = score.between(0, 10)

    def count_if(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_group = sales.groupBy("category", "channel").agg(
        count_if(answered).alias("responses"),
        count_if(score.between(9, 10)).alias("promoters"),
        count_if(score.between(7, 8)).alias("passives"),
        count_if(score.between(0, 6)).alias("detractors"),
        F.count("rating").alias("ratings"),
        m.mean_of("rating", 2).alias("mean_rating"),
    )
    return per_group.select(
        "category",
        "channel",
        "responses",
        "promoters",
        "passives",
        "detractors",
        pct_half_up(F.col("promoters") - F.col("detractors"), F.col("responses"), 2).alias("nps"),
        "ratings",
        "mean_rating",
    )


NPS_BY_CATEGORY_CHANNEL_SQL = f"""
WITH g AS (
    SELECT category, channel,
           CAST(sum(CASE WHEN nps_score BETWEEN 0 AND 10 THEN 1 ELSE 0 END) AS BIGINT) AS responses,
           CAST(sum(CASE WHEN nps_score BETWEEN 9 AND 10 THEN 1 ELSE 0 END) AS BIGINT) AS promoters,
           CAST(sum(CASE WHEN nps_score BETWEEN 7 AND 8 THEN 1 ELSE 0 END) AS BIGINT) AS passives,
           CAST(sum(CASE WHEN nps_score BETWEEN 0 AND 6 THEN 1 ELSE 0 END) AS BIGINT) AS detractors,
           count(rating) AS ratings,
           {q.mean_int_sql("rating", 2)} AS mean_rating
    FROM retail_sales GROUP BY category, channel
)
SELECT category, channel, responses, promoters, passives, detractors,
       {q.ratio_sql("100 * CAST(promoters - detractors AS HUGEINT)", "CAST(responses AS HUGEINT)", 2)} AS nps,
       ratings, mean_rating
FROM g
"""

