"""Publish every sales report as its own table, for dashboards and downstream jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    audits,
    baskets,
    channels,
    customers,
    kpis,
    payments,
    products,
    quality,
    returns,
    trends,
)

# Reports computed from the sales table alone, by the table name they are stored under.
SALES_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "row_count": quality.row_count,
    "quality_profile": quality.quality_profile,
    "null_audit": quality.null_audit,
    "duplicate_lines": quality.duplicate_lines,
    "business_kpis": kpis.business_kpis,
    "revenue_waterfall": kpis.revenue_waterfall,
    "monthly_trend": trends.monthly_trend,
    "quarterly_performance": trends.quarterly_performance,
    "weekday_pattern": trends.weekday_pattern,
    "sale_event_impact": trends.sale_event_impact,
    "category_monthly_share": trends.category_monthly_share,
    "category_pnl": products.category_pnl,
    "subcategory_share": products.subcategory_share,
    "discount_bands": products.discount_bands,
    "top_products": products.top_products,
    "top_products_per_category": products.top_products_per_category,
    "product_return_outliers": products.product_return_outliers,
    "segment_performance": customers.segment_performance,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_summary": customers.customer_summary,
    "cohort_retention": customers.cohort_retention,
    "loyalty_tier_history": customers.loyalty_tier_history,
    "repeat_purchase_gaps": customers.repeat_purchase_gaps,
    "top_customers": customers.top_customers,
    "rfm_scores": customers.rfm_scores,
    "revenue_concentration": customers.revenue_concentration,
    "channel_performance": channels.channel_performance,
    "state_growth": channels.state_growth,
    "city_tier_channel": channels.city_tier_channel,
    "channel_year_pivot": channels.channel_year_pivot,
    "revenue_rollup_state_channel_year": channels.revenue_rollup_state_channel_year,
    "delivery_performance": channels.delivery_performance,
    "order_basket_stats": channels.order_basket_stats,
    "returns_by_category_channel": returns.returns_by_category_channel,
    "return_reason_impact": returns.return_reason_impact,
    "return_rate_trend": returns.return_rate_trend,
    "nps_by_category_channel": returns.nps_by_category_channel,
    "payment_breakdown": payments.payment_breakdown,
    "payment_risk_by_state": payments.payment_risk_by_state,
    "category_affinity": baskets.category_affinity,
    "same_order_category_pairs": baskets.same_order_category_pairs,
    "frequent_category_sets": baskets.frequent_category_sets,
    "calendar_consistency_audit": audits.calendar_consistency_audit,
    "financial_consistency_audit": audits.financial_consistency_audit,
    "label_variant_audit": audits.label_variant_audit,
    "conflicting_line_versions": audits.conflicting_line_versions,
    "column_profile": audits.column_profile,
}


def publish_report_tables(
    sales: DataFrame,
    database: str,
    location: str | None = None,
    reports: dict | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Run every report over ``sales`` and store each as ``<database>.<report>``, replacing old versions.

    The sales table is read once per report; Spark prunes each scan to the columns that
    report needs. Up to ``concurrent_writes`` reports run as simultaneous Spark jobs, so
    the small final stages of one report overlap the scans of others instead of leaving
    executors idle. ``location`` places a newly created database on shared storage.
    Returns one row per report: its table name and stored row count.
    """
    spark: SparkSession = sales.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    chosen = reports or SALES_REPORTS

    def store(name: str) -> tuple[str, str]:
        chosen[name](sales).write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")
        return name, f"{database}.{name}"

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        published = list(pool.map(store, chosen))
    listing = spark.createDataFrame(published, "report string, table_name string")
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name, _ in published
    ]
    stored = counts[0]
    for more in counts[1:]:
        stored = stored.unionByName(more)
    return listing.join(stored, "report")
