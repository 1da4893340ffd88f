"""Customer analytics: segment economics, lifetime value, profiles, cohorts, tiers, RFM.

One guest account can hold a large share of all lines. Every per-customer step here is
an aggregation (combined map-side before the shuffle) or a window over already
aggregated rows, such as one row per customer and order day, so no task ever receives a
hot customer's raw lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.keys import join_on_keys, most_frequent
from orderlens.functions.quantiles import lower_quantile
from orderlens.functions.ranking import rank_with_ties
from orderlens.functions.rounding import half_up, pct_half_up, ratio_half_up, truncating_mean
from orderlens.schema import tier_rank
from orderlens.session import work_root

PAID = "Paid"


def segment_performance(sales: DataFrame) -> DataFrame:
    """Per segment: customers, lines, lines and net revenue per customer, points, returns, mean NPS.

    ``avg_nps`` is the mean survey score, not promoters minus detractors.
    """
    return (
        sales.groupBy("customer_segment")
        .agg(
            m.customers().alias("unique_customers"),
            m.lines().alias("total_orders"),
            F.sum("net_revenue").alias("net"),
            m.line_value(0).alias("avg_order_value"),
            F.sum("loyalty_points_earned").cast("bigint").alias("total_points_earned"),
            m.return_share(2).alias("return_rate_pct"),
            m.mean_of("nps_score", 1).alias("avg_nps"),
        )
        .select(
            "customer_segment",
            "unique_customers",
            "total_orders",
            ratio_half_up(F.col("total_orders"), F.col("unique_customers"), 1).alias("orders_per_customer"),
            half_up(F.col("net"), 0).alias("total_revenue"),
            ratio_half_up(F.col("net"), F.col("unique_customers"), 0).alias("revenue_per_customer"),
            "avg_order_value",
            "total_points_earned",
            "return_rate_pct",
            "avg_nps",
        )
        .orderBy(F.col("revenue_per_customer").desc_nulls_last())
    )


SEGMENT_PERFORMANCE_SQL = f"""
SELECT customer_segment,
       count(DISTINCT customer_id) AS unique_customers,
       count(order_id) AS total_orders,
       {q.ratio_sql(q.hugeint("count(order_id)"), q.hugeint("count(DISTINCT customer_id)"), 1)} AS orders_per_customer,
       {q.money_sum_sql("net_revenue")} AS total_revenue,
       {q.ratio_sql(q.cents("sum(net_revenue)"), q.hugeint("100 * count(DISTINCT customer_id)"), 0)}
           AS revenue_per_customer,
       {q.line_value_sql(0)} AS avg_order_value,
       CAST(sum(loyalty_points_earned) AS BIGINT) AS total_points_earned,
       {q.return_share_sql(2)} AS return_rate_pct,
       {q.mean_int_sql("nps_score", 1)} AS avg_nps
FROM retail_sales
GROUP BY customer_segment
ORDER BY revenue_per_customer DESC
"""


def customer_lifetime_value(sales: DataFrame, status: str = PAID) -> DataFrame:
    """Historical lifetime value per (segment, loyalty tier) from lines paid with ``status``.

    Stage 1 groups by customer, segment and tier, so a customer who changed tier counts in
    each; spend is rounded to whole units there. Stage 2 averages per segment and tier:
    order and lifespan means truncate to integers, and the per-customer order value and
    monthly value (spend per 30 days of lifespan) are averaged over customers with a
    non-zero base. Each ratio keeps twelve decimals and their mean nine before it is rounded
    to a whole number, so that a mean of exactly one half, also one made up of thirds, rounds up.
    """
    per_customer = (
        sales.where(F.col("payment_status") == status)
        .groupBy("customer_id", "customer_segment", "loyalty_tier")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.round(F.sum("net_revenue"), 0).alias("spent"),
            F.datediff(F.max("order_date"), F.min("order_date")).alias("lifespan"),
        )
    )

    def mean_ratio(top: Column, base: str) -> Column:
        # These types make the quotient a decimal(38,12).
        ratio = top.cast("decimal(26,0)") / F.nullif(F.col(base), F.lit(0)).cast("decimal(11,0)")
        return half_up(F.round(F.sum(ratio) / F.count(ratio), 9), 0)

    return (
        per_customer.groupBy("customer_segment", "loyalty_tier")
        .agg(
            F.count("customer_id").alias("customers"),
            truncating_mean(F.col("n_orders")).alias("avg_orders"),
            ratio_half_up(F.sum("spent"), F.count("spent"), 0).alias("avg_clv"),
            F.max("spent").cast("double").alias("max_clv"),
            mean_ratio(F.col("spent"), "n_orders").alias("avg_order_value"),
            truncating_mean(F.col("lifespan")).alias("avg_lifespan_days"),
            mean_ratio(F.col("spent") * 30, "lifespan").alias("avg_monthly_value"),
        )
        .orderBy(F.col("avg_clv").desc_nulls_last())
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH per_customer AS (
    SELECT customer_id, customer_segment, loyalty_tier,
           CAST(count(DISTINCT order_id) AS HUGEINT) AS n,
           {q.units_sql(q.cents("sum(net_revenue)"), "CAST(100 AS HUGEINT)", 0)} AS s,
           CAST(datediff('day', min(order_date), max(order_date)) AS HUGEINT) AS d
    FROM retail_sales
    WHERE payment_status = 'Paid'
    GROUP BY customer_id, customer_segment, loyalty_tier
), ratios AS (
    SELECT *,
           {q.units_sql("s", "n", 12)} AS value_units,
           {q.units_sql("30 * s", "d", 12)} AS monthly_units
    FROM per_customer
)
SELECT customer_segment, loyalty_tier,
       count(customer_id) AS customers,
       CAST(sum(n) // count(n) AS BIGINT) AS avg_orders,
       {q.ratio_sql("sum(s)", "CAST(count(s) AS HUGEINT)", 0)} AS avg_clv,
       CAST(max(s) AS DOUBLE) AS max_clv,
       {q.ratio_sql(q.units_sql("sum(value_units)", "CAST(count(value_units) AS HUGEINT) * 1000", 0), "CAST(1000000000 AS HUGEINT)", 0)} AS avg_order_value,
       CAST(sum(d) // count(d) AS BIGINT) AS avg_lifespan_days,
       {q.ratio_sql(q.units_sql("sum(monthly_units)", "CAST(count(monthly_units) AS HUGEINT) * 1000", 0), "CAST(1000000000 AS HUGEINT)", 0)} AS avg_monthly_value
FROM ratios
GROUP BY customer_segment, loyalty_tier
ORDER BY avg_clv DESC
"""


def customer_summary(sales: DataFrame) -> DataFrame:
    """One profile row per customer id: lines, orders, first and last purchase, money, favourite channel.

    ``top_channel`` is the channel with most rows (ties to the smallest, NULL first);
    ``latest_tier`` is the tier on the latest dated row, ties to the highest tier.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    rank = F.coalesce(tier_rank(F.col("loyalty_tier")), F.lit(-1))
    latest = F.max(F.struct(F.col("order_date").isNotNull(), F.col("order_date"), rank, F.col("loyalty_tier")))
    profile = known.groupBy("customer_id").agg(
        m.lines().alias("lines"),
        m.orders().alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("return_value").alias("return_value"),
        F.sum("return_flag").cast("bigint").alias("returned_lines"),
        latest["loyalty_tier"].alias("latest_tier"),
    )
    channel_counts = known.groupBy("customer_id", "channel").agg(F.count(F.lit(1)).alias("n"))
    favourite = most_frequent(channel_counts, ["customer_id"], "channel", "n", "top_channel")
    return profile.join(favourite, "customer_id").select(
        "customer_id",
        "lines",
        "orders",
        "first_order_date",
        "last_order_date",
        "gross_revenue",
        "net_revenue",
        "return_value",
        "returned_lines",
        "top_channel",
        "latest_tier",
    )


def _customer_days(sales: DataFrame) -> DataFrame:
    """Distinct (customer, order day) pairs of rows with both present."""
    return (
        sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, and the share buying in each later month.

    ``months_since`` counts calendar months from the cohort month; month 0 is always 100%.
    """
    active = (
        sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("active_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("active_month").alias("cohort_month"))
    months = (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month(
        "cohort_month"
    )
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        pct_half_up(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_pct"),
    )


COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS active_month
    FROM retail_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY customer_id
), counts AS (
    SELECT cohort_month,
           CAST((year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month)
                AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM active JOIN cohorts USING (customer_id)
    GROUP BY 1, 2
), sized AS (
    SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)
              AS cohort_size
    FROM counts
)
SELECT cohort_month, months_since, cohort_size, active_customers,
       {q.ratio_sql("100 * CAST(active_customers AS HUGEINT)", "CAST(cohort_size AS HUGEINT)", 2)} AS retention_pct
FROM sized
"""


def loyalty_tier_history(sales: DataFrame) -> DataFrame:
    """Per customer, maximal runs of order days carrying the same loyalty tier, as dated periods.

    A day with several tiers takes the highest (Bronze < Silver < Gold < Platinum, other
    values below Bronze in string order). ``valid_to`` is the first day of the next
    period, NULL for the current one. Windows run over one row per customer and day.
    """
    rows = sales.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("loyalty_tier").isNotNull()
    )
    days = rows.groupBy("customer_id", "order_date").agg(
        F.max(F.struct(tier_rank(F.col("loyalty_tier")).alias("r"), F.col("loyalty_tier").alias("t")))["t"].alias(
            "tier"
        )
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    starts = days.withColumn(
        "_new", F.when(F.lag("tier").over(by_day).eqNullSafe(F.col("tier")), 0).otherwise(1)
    ).where(F.col("_new") == 1)
    return starts.select(
        "customer_id",
        F.row_number().over(by_day).cast("int").alias("period_no"),
        F.col("tier").alias("loyalty_tier"),
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(by_day).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase days, summarised per customer segment.

    A customer's segment is the one on most of their rows (ties to the smallest, NULL
    first). The median is the exact lower median of all gaps in the segment.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    seg_counts = known.groupBy("customer_id", "customer_segment").agg(F.count(F.lit(1)).alias("n"))
    segment = most_frequent(seg_counts, ["customer_id"], "customer_segment", "n", "customer_segment")
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = _customer_days(known).withColumn(
        "gap", F.datediff(F.col("order_date"), F.lag("order_date").over(by_day))
    )
    per_customer = gaps.groupBy("customer_id").agg(
        F.count("gap").alias("n_gaps"), F.sum("gap").alias("gap_sum"), F.max("gap").alias("gap_max")
    )
    summary = (
        per_customer.join(segment, "customer_id")
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("n_gaps") > 0, 1)).alias("repeat_customers"),
            F.sum("n_gaps").cast("bigint").alias("gaps"),
            F.sum("gap_sum").alias("_gap_sum"),
            F.max("gap_max").cast("int").alias("max_gap_days"),
        )
    )
    gap_rows = gaps.where(F.col("gap").isNotNull()).join(segment, "customer_id")
    median = lower_quantile(gap_rows, ["customer_segment"], "gap", 0.5, "median_gap_days")
    return join_on_keys(summary, median, ["customer_segment"], "left").select(
        "customer_segment",
        "customers",
        "repeat_customers",
        "gaps",
        ratio_half_up(F.col("_gap_sum"), F.col("gaps"), 2).alias("mean_gap_days"),
        F.col("median_gap_days").cast("int").alias("median_gap_days"),
        "max_gap_days",
    )


def top_customers(sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest net revenue and their share of all net revenue.

    The guest account is a customer like any other. Customers with NULL net rank last;
    ties go to the smaller id. The share's base includes rows without a customer.
    """
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("net"), m.orders().alias("orders"))
    )
    grand = sales.agg(F.sum("net_revenue")).scalar()
    w = Window.orderBy(F.col("net").desc_nulls_last(), F.col("customer_id"))
    # The cut is a bounded top-n per partition; the window then sees only n rows.
    leaders = per_customer.orderBy(F.col("net").desc_nulls_last(), F.col("customer_id")).limit(n)
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        half_up(F.col("net"), 2).alias("net_revenue"),
        "orders",
        pct_half_up(F.col("net"), grand, 4).alias("share_pct"),
    )


TOP_CUSTOMERS_SQL = f"""
WITH per_customer AS (
    SELECT customer_id, sum(net_revenue) AS net, count(DISTINCT order_id) AS orders
    FROM retail_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), total AS (SELECT sum(net_revenue) AS all_net FROM retail_sales),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY net DESC NULLS LAST, customer_id) AS rn FROM per_customer
)
SELECT CAST(rn AS INTEGER) AS rank, customer_id,
       {q.money_sql("net", 2)} AS net_revenue, orders,
       {q.pct_money_sql("net", "all_net", 4)} AS share_pct
FROM ranked, total
WHERE rn <= 100
"""


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer, 5 best, with the joined code.

    Ranks share the lowest rank on ties; score = 5 − floor(5 × (rank − 1) / n). Each rank
    is computed over all customers with range-partitioned prefix sums, so no task holds
    every customer. The per-customer rows are written to the shared checkpoint folder, and
    the customer count and all three ranks read them back. Recency counts from the latest
    order date of the whole table.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        m.orders().alias("frequency"),
        F.sum(F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(12,2)"))).alias("monetary"),
    )
    work_root(sales.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    # The latest day of the whole table, whoever bought.
    reference, n = sales.agg(F.max("order_date")).scalar(), per_customer.count()
    scored = per_customer.select(
        "customer_id",
        F.datediff(reference, F.col("_last")).alias("recency_days"),
        "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
    )
    ranked = rank_with_ties(scored, "recency_days", False, "_rr")
    ranked = rank_with_ties(ranked, "frequency", True, "_fr")
    ranked = rank_with_ties(ranked, "monetary", True, "_mr")

    def score(rank: str) -> F.Column:
        return (5 - F.floor(5 * (F.col(rank) - 1) / n)).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_rr").alias("r_score"),
        score("_fr").alias("f_score"),
        score("_mr").alias("m_score"),
    ).withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


RFM_SCORES_SQL = """
WITH known AS (
    SELECT * FROM retail_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), per_customer AS (
    SELECT customer_id,
           CAST(datediff('day', max(order_date), (SELECT max(order_date) FROM retail_sales)) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency,
           CAST(sum(coalesce(net_revenue, 0)) AS DECIMAL(22,2)) AS monetary
    FROM known GROUP BY customer_id
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY recency_days ASC) AS rr,
           rank() OVER (ORDER BY frequency DESC) AS fr,
           rank() OVER (ORDER BY monetary DESC) AS mr,
           count(*) OVER () AS n
    FROM per_customer
), scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(5 - (5 * (rr - 1)) // n AS INTEGER) AS r_score,
           CAST(5 - (5 * (fr - 1)) // n AS INTEGER) AS f_score,
           CAST(5 - (5 * (mr - 1)) // n AS INTEGER) AS m_score
    FROM ranked
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM scored
"""

# Top fractions of customers reported by revenue_concentration.
CONCENTRATION_FRACTIONS: list[float] = [0.01, 0.10, 0.20]


def revenue_concentration(
    sales: DataFrame, fractions: list[float] = CONCENTRATION_FRACTIONS, accuracy: int = 10000
) -> DataFrame:
    """Share of all customers' net revenue held by the top 1%, 10% and 20% of customers.

    Customers are ranked by net revenue (NULL as 0) descending. The top k customers'
    total is exact without sorting everyone: with t the k-th largest value, it is the sum
    of values above t plus t for each remaining place (ties at t are worth the same).
    One quantile sketch over all customers brackets every cut's t in a narrow band; only
    band values are ranked with a window, offset by the exact count above the band. A
    cut whose band misses (the sketch's bound failed) ranks all values instead.
    """
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(12,2)"))).alias("net"))
    )
    margin = 4.0 / accuracy
    edges = [e for f in fractions for e in (max(f - margin, 0.0), min(f + margin, 1.0))]
    # Descending rank r corresponds to ascending quantile 1 - r/n, so sketch the negated value.
    stats = per_customer.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("net").alias("_total"),
        F.percentile_approx(-F.col("net"), edges, accuracy).alias("_e"),
    )
    cuts = stats.select(
        "_n",
        "_total",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(f).cast("double").alias("top_fraction"),
                        F.ceil(F.lit(Decimal(str(f))) * F.col("_n")).alias("_k"),
                        (-F.col("_e")[2 * i + 1]).alias("_lo"),
                        (-F.col("_e")[2 * i]).alias("_hi"),
                    )
                    for i, f in enumerate(fractions)
                ]
            )
        ),
    )
    # One row per requested cut: a bounded side, broadcast to the per-customer rows.
    per_cut = per_customer.select("net", F.explode(F.array(*[F.lit(i) for i in range(len(fractions))])).alias("_i"))
    tagged = per_cut.join(F.broadcast(cuts), "_i").withColumn(
        "_zone", F.when(F.col("net") > F.col("_hi"), -1).when(F.col("net") < F.col("_lo"), 1).otherwise(0)
    )
    check = tagged.groupBy("_i").agg(
        F.count(F.when(F.col("_zone") == -1, 1)).alias("_above_n"),
        F.count(F.when(F.col("_zone") == 0, 1)).alias("_inside_n"),
    )
    check = check.join(F.broadcast(cuts.select("_i", "_k")), "_i").select(
        "_i",
        "_above_n",
        ((F.col("_above_n") < F.col("_k")) & (F.col("_above_n") + F.col("_inside_n") >= F.col("_k"))).alias("_ok"),
    )
    candidates = (
        tagged.join(F.broadcast(check), "_i")
        .where(~F.col("_ok") | (F.col("_zone") == 0))
        .groupBy("_i", "net", "_k", "_ok", "_above_n")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    running = Window.partitionBy("_i").orderBy(F.col("net").desc()).rowsBetween(Window.unboundedPreceding, 0)
    offset = F.when(F.col("_ok"), F.col("_above_n")).otherwise(F.lit(0))
    ranked = candidates.withColumn("_cum", offset + F.sum("_cnt").over(running))
    thresholds = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_cnt") < F.col("_k"))).select(
        "_i", F.col("net").alias("_t")
    )
    with_t = per_cut.join(F.broadcast(thresholds), "_i")
    above = F.col("net") > F.col("_t")
    sums = with_t.groupBy("_i").agg(
        F.sum(F.when(above, F.col("net")).otherwise(F.lit(0))).alias("_above"),
        F.count(F.when(above, 1)).alias("_n_above"),
        F.first("_t").alias("_t"),
    )
    net = (F.col("_above") + (F.col("_k") - F.col("_n_above")) * F.col("_t")).cast("decimal(22,2)")
    return sums.join(F.broadcast(cuts), "_i").select(
        "top_fraction",
        F.col("_k").cast("bigint").alias("customers"),
        net.alias("net_revenue"),
        pct_half_up(net, F.col("_total"), 4).alias("share_pct"),
    )
