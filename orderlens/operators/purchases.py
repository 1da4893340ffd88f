"""What customers buy next, and when: repeat purchases over time and sequences of categories.

Both reports work on the distinct purchase days of a customer, so an account that holds a
large share of all lines costs no more than its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import ratio_half_up

END_DAY = dt.date(2024, 12, 31)


def time_to_next_purchase(sales: DataFrame, end_day: dt.date = END_DAY) -> DataFrame:
    """Chance that a new customer has bought again after a number of days, per year of the first purchase.

    A survival estimate: customers who haven't returned by ``end_day`` count as watched until
    then, not as lost. ``at_risk`` are the customers who return after, or are watched for, at
    least that many days, ``returned`` those who return after exactly that many.
    """
    days = sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(end_day)))
    days = days.select("customer_id", "order_date").distinct()
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    first = days.select("order_date", F.lead("order_date").over(by_day).alias("next"), F.row_number().over(by_day).alias("nth"))
    watched = first.where("nth = 1").select(
        F.year("order_date").alias("first_year"),
        F.datediff(F.coalesce("next", F.lit(end_day)), "order_date").alias("days"),
        F.col("next").isNotNull().cast("long").alias("returns"),
    )
    per_day = watched.groupBy("first_year", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("returns").alias("returned"))
    # One row per year and number of days is left: a few thousand in all.
    later = Window.partitionBy("first_year").orderBy(F.col("days").desc())
    earlier = Window.partitionBy("first_year").orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("n").over(later))
        .where("returned > 0")
        .withColumn("return_probability", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier))
        .select("first_year", "days", "at_risk", "returned", "return_probability")
    )


TIME_TO_NEXT_PURCHASE_SQL = """
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM retail_sales
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-12-31'
), firsts AS (SELECT customer_id, min(order_date) AS first_day FROM days GROUP BY customer_id),
nexts AS (
    SELECT f.customer_id, first_day, min(order_date) AS next_day
    FROM firsts f LEFT JOIN days d ON d.customer_id = f.customer_id AND order_date > first_day
    GROUP BY f.customer_id, first_day
), spans AS (
    SELECT year(first_day) AS first_year, next_day IS NOT NULL AS returns,
           datediff('day', first_day, coalesce(next_day, DATE '2024-12-31')) AS days
    FROM nexts
), steps AS (
    SELECT first_year, days, count(*) AS returned FROM spans WHERE returns GROUP BY first_year, days
), risks AS (
    SELECT s.first_year, s.days, returned,
           (SELECT count(*) FROM spans p WHERE p.first_year = s.first_year AND p.days >= s.days) AS at_risk
    FROM steps s
)
SELECT CAST(first_year AS INTEGER) AS first_year, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY first_year ORDER BY days) AS return_probability
FROM risks
"""


def next_category_sequences(sales: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Sequences of two or three categories that at least ``min_support_pct`` percent of customers follow.

    A customer follows a sequence if they bought its categories in that order on ever later
    days. Only sequences that are frequent without their last category are extended, since a
    longer one can't be followed by more customers. To find out whether a category can
    follow, it is enough to know the earliest day on which the sequence so far is complete.
    """
    bought = sales.select("customer_id", "order_date", "category").dropna()
    total = bought.agg(F.count_distinct("customer_id")).scalar()
    days = bought.groupBy("customer_id", "category").agg(F.collect_set("order_date").alias("days"))

    def support(sequences: DataFrame) -> DataFrame:
        return sequences.groupBy("categories").agg(F.count(F.lit(1)).alias("customers"))

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where(F.col("customers") * 100 >= total * min_support_pct)

    def extend(sequences: DataFrame, known: DataFrame) -> DataFrame:
        """Each customer's sequences with one more category, complete on the earliest possible day."""
        kept = sequences.join(known.select("categories"), "categories", "left_semi")
        done: Column = F.array_min(F.filter("days", lambda day: day > F.col("done")))
        longer = kept.join(days, "customer_id").select(
            "customer_id", F.concat("categories", F.array("category")).alias("categories"), done.alias("done")
        )
        return longer.where("done is not null")

    single = days.select("customer_id", F.array("category").alias("categories"), F.array_min("days").alias("done"))
    found, counts = [], frequent(support(single))
    sequences = single
    for length in (2, 3):
        sequences = extend(sequences, counts)
        shorter = counts.select(F.col("categories").alias("start"), F.col("customers").alias("started"))
        counts = frequent(support(sequences))
        found.append(counts.join(shorter, F.slice("categories", 1, length - 1) == F.col("start")))
    return found[0].unionByName(found[1]).select(
        "categories",
        "customers",
        ratio_half_up(F.col("customers"), total, 6).alias("support"),
        ratio_half_up(F.col("customers"), F.col("started"), 6).alias("confidence"),
    )


NEXT_CATEGORY_SEQUENCES_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, order_date, category FROM retail_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
), total AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
firsts AS (SELECT customer_id, [category] AS categories, min(order_date) AS done FROM bought GROUP BY ALL),
pairs AS (
    SELECT b.customer_id, list_append(categories, category) AS categories, min(order_date) AS done
    FROM firsts f JOIN bought b ON b.customer_id = f.customer_id AND order_date > done GROUP BY ALL
), triples AS (
    SELECT b.customer_id, list_append(categories, category) AS categories, min(order_date) AS done
    FROM pairs f JOIN bought b ON b.customer_id = f.customer_id AND order_date > done GROUP BY ALL
), counts AS (
    SELECT categories, count(*) AS customers
    FROM (SELECT * FROM firsts UNION ALL SELECT * FROM pairs UNION ALL SELECT * FROM triples) GROUP BY categories
)
SELECT c.categories, c.customers,
       floor(c.customers * 1000000.0 / n + 0.5) / 1000000 AS support,
       floor(c.customers * 1000000.0 / s.customers + 0.5) / 1000000 AS confidence
FROM counts c JOIN counts s ON s.categories = c.categories[:-2], total
WHERE len(c.categories) > 1 AND 100 * c.customers >= n
"""
