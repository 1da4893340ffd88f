"""Prices over time, and what promotions bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_EVENT = "None"
# Comparison days lie whole weeks from an event day, four at most.
WEEKS_APART = [-4, -3, -2, -1, 1, 2, 3, 4]
# Divisible by every possible number of comparison days, so that means add up exactly.
SHARES = 840


def price_before_order(sales: DataFrame) -> DataFrame:
    """Each order line beside the lowest price at which its product last sold on an earlier day.

    The earlier price is looked up per product and day, not per line: prices are reduced to one
    row per product and day, carried forward over them, and joined back on equal keys. Lines
    without product or date are left out.
    """
    dated = sales.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    daily = dated.groupBy("product_id", "order_date").agg(F.min("selling_price").alias("lowest"))
    before = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("lowest").isNotNull(), F.struct("order_date", "lowest"))
    previous = daily.select("product_id", "order_date", F.last(priced, ignorenulls=True).over(before).alias("previous"))
    return dated.join(previous, ["product_id", "order_date"]).select(
        "order_line_id",
        "product_id",
        "order_date",
        "selling_price",
        "discount_pct",
        F.col("previous.order_date").alias("previous_date"),
        F.col("previous.lowest").alias("previous_price"),
        (F.col("selling_price") - F.col("previous.lowest")).alias("price_change"),
    )


PRICE_BEFORE_ORDER_SQL = """
WITH daily AS (
    SELECT product_id, order_date, min(selling_price) AS lowest FROM retail_sales
    WHERE product_id IS NOT NULL AND selling_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_date
)
SELECT s.order_line_id, s.product_id, s.order_date, s.selling_price, s.discount_pct,
       d.order_date AS previous_date, d.lowest AS previous_price, s.selling_price - d.lowest AS price_change
FROM (SELECT * FROM retail_sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL) s
ASOF LEFT JOIN daily d ON s.product_id = d.product_id AND s.order_date > d.order_date
"""


def promotion_uplift(sales: DataFrame) -> DataFrame:
    """Revenue of each promotion's days per category against the same weekdays without a promotion nearby.

    A day belongs to the event that more than half of its lines carry. Each event day is
    expected to earn the mean of the plain days one to four weeks before and after it; event
    days without any are left out. A category without sales on a day earned 0 on it. After the
    first step the report works on one row per day and category.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    per_event = dated.groupBy("order_date", "discount_event").agg(F.count(F.lit(1)).alias("n"))
    main = F.max_by("discount_event", "n").alias("event")
    days = per_event.groupBy("order_date").agg(main, F.max("n").alias("most"), F.sum("n").alias("all"))
    days = days.where((F.col("most") * 2 > F.col("all")) & F.col("event").isNotNull()).select("order_date", "event")

    plain = days.where(F.col("event") == NO_EVENT).select(F.col("order_date").alias("plain_day"))
    weeks = F.explode(F.array(*map(F.lit, WEEKS_APART)))
    near = days.where(F.col("event") != NO_EVENT).withColumn("weeks", weeks)
    pairs = near.withColumn("plain_day", F.date_add("order_date", F.col("weeks") * 7)).join(plain, "plain_day")
    shares = F.lit(SHARES) / F.count(F.lit(1)).over(Window.partitionBy("order_date"))
    pairs = pairs.select("event", "order_date", "plain_day", shares.cast("int").alias("shares"))

    money = "decimal(22,2)"
    earned = dated.where(F.col("category").isNotNull()).groupBy("order_date", "category")
    earned = earned.agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(money).alias("revenue"))
    event_days = pairs.select("event", "order_date").distinct()
    actual = event_days.join(earned, "order_date").select("event", "category", "revenue", F.lit(0).alias("expected"))
    daily = earned.withColumnRenamed("order_date", "plain_day")
    expected = pairs.join(daily, "plain_day").select(
        "event", "category", F.lit(0).cast(money).alias("revenue"), (F.col("revenue") * F.col("shares")).alias("expected")
    )
    counted = event_days.groupBy("event").agg(F.count(F.lit(1)).alias("event_days"))
    categories = F.explode(earned.agg(F.collect_set("category")).scalar()).alias("category")
    grid = counted.select("event", categories, F.lit(0).cast(money).alias("revenue"), F.lit(0).alias("expected"))
    totals = actual.unionByName(expected).unionByName(grid).groupBy("event", "category")
    expected_revenue = F.sum("expected").cast("double") / SHARES
    totals = totals.agg(F.sum("revenue").cast(money).alias("actual_revenue"), expected_revenue.alias("expected_revenue"))
    uplift = F.col("actual_revenue").cast("double") - F.col("expected_revenue")
    return totals.join(counted, "event").select(
        F.col("event").alias("discount_event"),
        "category",
        "event_days",
        "actual_revenue",
        "expected_revenue",
        uplift.alias("uplift"),
        (100 * uplift / F.nullif("expected_revenue", F.lit(0.0))).alias("uplift_pct"),
    )


PROMOTION_UPLIFT_SQL = """
WITH dated AS (SELECT * FROM retail_sales WHERE order_date IS NOT NULL),
per_event AS (SELECT order_date, discount_event, count(*) AS n FROM dated GROUP BY ALL),
days AS (
    SELECT p.order_date, discount_event AS event FROM per_event p
    JOIN (SELECT order_date, count(*) AS total FROM dated GROUP BY ALL) t USING (order_date)
    WHERE 2 * n > total AND discount_event IS NOT NULL
), pairs AS (
    SELECT e.event, e.order_date, p.order_date AS plain_day,
           count(*) OVER (PARTITION BY e.order_date) AS n_plain
    FROM days e JOIN days p ON p.event = 'None' AND e.event <> 'None' AND p.order_date <> e.order_date
         AND abs(p.order_date - e.order_date) <= 28 AND (p.order_date - e.order_date) % 7 = 0
), earned AS (SELECT order_date, category, coalesce(sum(net_revenue), 0) AS revenue FROM dated GROUP BY ALL),
event_days AS (SELECT DISTINCT event, order_date FROM pairs),
grid AS (
    SELECT event, category, (SELECT count(*) FROM event_days d WHERE d.event = e.event) AS event_days
    FROM (SELECT DISTINCT event FROM event_days) e, (SELECT DISTINCT category FROM dated WHERE category IS NOT NULL)
), sums AS (
    SELECT g.event AS discount_event, g.category, event_days,
           CAST(coalesce((SELECT sum(revenue) FROM event_days d JOIN earned r USING (order_date)
                          WHERE d.event = g.event AND r.category = g.category), 0) AS DECIMAL(22,2)) AS actual_revenue,
           coalesce((SELECT CAST(sum(revenue * (840 // n_plain)) AS DOUBLE) / 840 FROM pairs p JOIN earned r ON r.order_date = plain_day
                     WHERE p.event = g.event AND r.category = g.category), 0) AS expected_revenue
    FROM grid g
)
SELECT *, actual_revenue - expected_revenue AS uplift,
       100 * (actual_revenue - expected_revenue) / nullif(expected_revenue, 0) AS uplift_pct
FROM sums
"""


# Squared movements of log prices below this are rounding, not price changes.
STEADY_PRICE = 1e-9


def price_elasticity(sales: DataFrame) -> DataFrame:
    """By how many percent a product's demand changes when its price rises by one percent.

    Monthly units and mean prices are compared as logarithms, after taking out what the whole
    category did that month, so that seasons and general promotions don't count as answers to
    a price. Each product gets a slope of its own. It is then drawn towards its category's
    slope, the more so the less the product's months say (``own_weight``, 0 to 1), as an
    empirical Bayes estimate does. A product whose price never moved gets the category's
    slope; a category without any price movement gets NULL. Only lines with a positive
    quantity and price count, and months without sales are unknown rather than zero.
    """
    known = F.col("product_id").isNotNull() & F.col("category").isNotNull() & F.col("order_date").isNotNull()
    sold = sales.where(known & (F.col("quantity") > 0) & (F.col("selling_price") > 0))
    units, earned = F.sum("quantity"), F.sum(F.col("selling_price") * F.col("quantity")).cast("double")
    monthly = sold.groupBy("category", "product_id", F.trunc("order_date", "month").alias("month")).agg(
        F.log(earned / units).alias("price"), F.log(units).alias("demand")
    )
    usual = monthly.groupBy("category", "month").agg(F.avg("price").alias("usual_price"), F.avg("demand").alias("usual_demand"))
    price, demand = F.col("price") - F.col("usual_price"), F.col("demand") - F.col("usual_demand")
    products = (
        monthly.join(usual, ["category", "month"])
        .groupBy("category", "product_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.regr_sxx(demand, price).alias("sxx"),
            F.regr_sxy(demand, price).alias("sxy"),
            F.regr_syy(demand, price).alias("syy"),
        )
    )
    moved = F.col("sxx") > STEADY_PRICE
    products = products.withColumn("slope", F.when(moved, F.col("sxy") / F.col("sxx")))

    # Per category: the common slope, the noise of a month, and how far true slopes lie apart.
    explained = F.sum(F.col("slope") * F.col("sxy"))
    sums = products.where(moved).groupBy("category").agg(
        (F.sum("sxy") / F.sum("sxx")).alias("common"),
        (F.sum("syy") - explained).alias("unexplained"),
        F.sum(F.greatest(F.col("months") - 2, F.lit(0))).alias("freedom"),
        (explained - F.sum("sxy") * F.sum("sxy") / F.sum("sxx")).alias("apart"),
        (F.count(F.lit(1)) - 1).alias("others"),
        (F.sum("sxx") - F.sum(F.col("sxx") * F.col("sxx")) / F.sum("sxx")).alias("scale"),
    )
    noise = F.greatest(F.col("unexplained"), F.lit(0.0)) / F.nullif("freedom", F.lit(0))
    spread = F.greatest((F.col("apart") - F.col("others") * F.col("noise")) / F.nullif("scale", F.lit(0.0)), F.lit(0.0))
    categories = sums.withColumn("noise", noise).select("category", "common", "noise", spread.alias("spread"))

    signal = F.col("spread") * F.col("sxx")
    weight = F.when(F.col("slope").isNull(), 0.0).otherwise(F.coalesce(signal / F.nullif(signal + F.col("noise"), F.lit(0.0)), F.lit(0.0)))
    estimate = F.col("common") + F.col("own_weight") * (F.coalesce("slope", "common") - F.col("common"))
    return products.join(categories, "category", "left").withColumn("own_weight", weight).select(
        "category",
        "product_id",
        "months",
        F.round("slope", 6).alias("own_elasticity"),
        F.round("common", 6).alias("category_elasticity"),
        F.round("own_weight", 6).alias("own_weight"),
        F.round(estimate, 6).alias("elasticity"),
    )
