"""Runnable jobs: each reads the stored tables under ``source_dir`` and returns one report.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds ``retail_sales.parquet``,
``feed_files.parquet`` and ``line_changes.parquet``. Jobs that write (tables, checkpoints,
stream state) put their output in a fresh folder under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    audits,
    baskets,
    change_points,
    channels,
    corrections,
    customers,
    dependencies,
    kpis,
    models,
    products,
    purchases,
    quality,
    payments,
    pricing,
    retention,
    returns,
    sketches,
    trends,
)
from orderlens.plans import publish, refresh, star_schema
from orderlens.schema import conform_sales
from orderlens.session import fresh_work_dir
from orderlens.sources import feed, tables
from orderlens.sources.tables import FEED_FILES, LINE_CHANGES, SALES, read_sales, read_table, stream_table
from orderlens.streaming import jobs as streaming


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sales(spark, source_dir)


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LINE_CHANGES)


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED_FILES)


def _sales_report(report: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs ``report`` over the stored sales table."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(_sales(spark, source_dir))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


def _corrected_report(report: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs ``report`` over the stored sales table and its corrections."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(_sales(spark, source_dir), _changes(spark, source_dir))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


# Load audits.
row_count = _sales_report(quality.row_count)
quality_profile = _sales_report(quality.quality_profile)
null_audit = _sales_report(quality.null_audit)
duplicate_lines = _sales_report(quality.duplicate_lines)

# Headline figures and trends.
business_kpis = _sales_report(kpis.business_kpis)
revenue_waterfall = _sales_report(kpis.revenue_waterfall)
monthly_trend = _sales_report(trends.monthly_trend)
quarterly_performance = _sales_report(trends.quarterly_performance)
weekday_pattern = _sales_report(trends.weekday_pattern)
sale_event_impact = _sales_report(trends.sale_event_impact)
category_monthly_share = _sales_report(trends.category_monthly_share)

# Products and categories.
category_pnl = _sales_report(products.category_pnl)
subcategory_share = _sales_report(products.subcategory_share)
discount_bands = _sales_report(products.discount_bands)
top_products = _sales_report(products.top_products)
top_products_per_category = _sales_report(products.top_products_per_category)
product_return_outliers = _sales_report(products.product_return_outliers)

# Customers.
segment_performance = _sales_report(customers.segment_performance)
customer_lifetime_value = _sales_report(customers.customer_lifetime_value)
customer_summary = _sales_report(customers.customer_summary)
cohort_retention = _sales_report(customers.cohort_retention)
loyalty_tier_history = _sales_report(customers.loyalty_tier_history)
repeat_purchase_gaps = _sales_report(customers.repeat_purchase_gaps)
top_customers = _sales_report(customers.top_customers)
rfm_scores = _sales_report(customers.rfm_scores)
revenue_concentration = _sales_report(customers.revenue_concentration)
time_to_next_purchase = _sales_report(purchases.time_to_next_purchase)
next_category_sequences = _sales_report(purchases.next_category_sequences)

# Prices and levels.
price_before_order = _sales_report(pricing.price_before_order)
promotion_uplift = _sales_report(pricing.promotion_uplift)
price_elasticity = _sales_report(pricing.price_elasticity)
revenue_change_points = _sales_report(change_points.revenue_change_points)

# Channels and geography.
channel_performance = _sales_report(channels.channel_performance)
state_growth = _sales_report(channels.state_growth)
city_tier_channel = _sales_report(channels.city_tier_channel)
channel_year_pivot = _sales_report(channels.channel_year_pivot)
revenue_rollup_state_channel_year = _sales_report(channels.revenue_rollup_state_channel_year)
delivery_performance = _sales_report(channels.delivery_performance)
order_basket_stats = _sales_report(channels.order_basket_stats)

# Returns, feedback and payments.
returns_by_category_channel = _sales_report(returns.returns_by_category_channel)
return_reason_impact = _sales_report(returns.return_reason_impact)
return_rate_trend = _sales_report(returns.return_rate_trend)
nps_by_category_channel = _sales_report(returns.nps_by_category_channel)
payment_breakdown = _sales_report(payments.payment_breakdown)
payment_risk_by_state = _sales_report(payments.payment_risk_by_state)

# Baskets.
category_affinity = _sales_report(baskets.category_affinity)
same_order_category_pairs = _sales_report(baskets.same_order_category_pairs)
frequent_category_sets = _sales_report(baskets.frequent_category_sets)

# Audits and cleaning.
calendar_consistency_audit = _sales_report(audits.calendar_consistency_audit)
financial_consistency_audit = _sales_report(audits.financial_consistency_audit)
label_variant_audit = _sales_report(audits.label_variant_audit)


def _store_sales(spark: SparkSession, purpose: str, sales: DataFrame) -> tuple[str, DataFrame]:
    """Store ``sales`` as the sales table of a fresh database on the shared work folder.

    Returns the work folder and the stored table read back; a rerun writes a new
    database, so the stored table never mixes two runs.
    """
    root, database = _fresh_database(spark, purpose)
    return root, tables.replace_sales_table(sales, SALES, database=database)


def _fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new work folder and a database created on it."""
    root = fresh_work_dir(spark, purpose)
    database = f"{purpose}_{root.rstrip('/').rsplit('/', 1)[-1][:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
    return root, database


def standardize_sales_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales table with canonical payment status and channel spellings.

    The rows changed per column are written beside the table (``<work folder>/label_changes``).
    """
    sales = _sales(spark, source_dir)
    root, stored = _store_sales(spark, "standardize_sales_labels", audits.standardize_sales_labels(sales))
    audits.label_changes(sales).write.mode("overwrite").json(f"{root}/label_changes")
    return stored


def exact_duplicate_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales table with repeated identical rows kept once.

    The numbers of rows read, kept and removed are written beside the table
    (``<work folder>/removed``).
    """
    sales = _sales(spark, source_dir)
    root, stored = _store_sales(spark, "exact_duplicate_removal", audits.exact_duplicate_removal(sales))
    read, kept = sales.count(), stored.count()
    spark.createDataFrame([(read, kept, read - kept)], "rows_read long, rows_kept long, rows_removed long").write.mode(
        "overwrite"
    ).json(f"{root}/removed")
    return stored


conflicting_line_versions = _sales_report(audits.conflicting_line_versions)
column_profile = _sales_report(audits.column_profile)
column_dependencies = _sales_report(dependencies.column_dependencies)


def sales_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the nightly refresh would change in the sales table, line by line."""
    return audits.sales_table_diff(_sales(spark, source_dir), nightly_sales_refresh(spark, source_dir))


# Corrections.
def apply_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table with the corrections merged, published in a fresh database.

    Changes naming lines that do not exist are written beside it (``<work folder>/orphans``).
    """
    root, database = _fresh_database(spark, "apply_line_changes")
    return refresh.correct_sales(_sales(spark, source_dir), _changes(spark, source_dir), database, root)


line_state_as_of = _corrected_report(corrections.line_state_as_of)
latest_payment_status = _corrected_report(corrections.latest_payment_status)


def line_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrections.line_change_history(_changes(spark, source_dir))


orphan_line_changes = _corrected_report(corrections.orphan_line_changes)
monthly_revenue_restatement = _corrected_report(corrections.monthly_revenue_restatement)


def nightly_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table with delivered lines, corrections and standard labels, stored in a fresh database."""
    root, database = _fresh_database(spark, "nightly_sales_refresh")
    return refresh.refresh_sales(
        _sales(spark, source_dir), _feed(spark, source_dir), _changes(spark, source_dir), database, root
    )


def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales table as facts and dimensions in a fresh database; returns them joined again."""
    _, database = _fresh_database(spark, "sales_star_schema")
    return star_schema.store_star_schema(_sales(spark, source_dir), database)


# Delivered files.
def load_sales_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Validate every line of the CSV files at ``csv_path``, then store the typed lines as the sales table of a fresh database.

    All or nothing: the first invalid line raises ``InvalidFeedError`` and nothing is written.
    """
    lines = feed.load_sales_csv(feed.read_csv_lines(spark, csv_path))
    _, database = _fresh_database(spark, "load_sales_csv")
    return tables.replace_sales_table(lines, SALES, database=database)


def ingest_sales_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append the valid delivered lines to a sales table on the shared work folder, quarantining the rest.

    Loaded lines are recorded there, so running the load again with the same ``root``
    loads nothing twice. Returns the lines this run appended.
    """
    root = root or fresh_work_dir(spark, "ingest_sales_files")
    return feed.append_feed_files(_feed(spark, source_dir), root)


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_rejects(_feed(spark, source_dir))


def feed_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_file_summary(_feed(spark, source_dir))


# Streaming jobs: each run consumes everything available now. A run given the ``root`` of an earlier one
# goes on where that one stopped; without it, the job starts in a fresh work folder.
def stream_monthly_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_monthly_revenue")
    return streaming.stream_monthly_revenue(conform_sales(stream_table(spark, source_dir, SALES)), root)


def stream_daily_state_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_daily_state_revenue")
    return streaming.stream_daily_state_revenue(conform_sales(stream_table(spark, source_dir, SALES)), root)


def stream_payment_status(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_payment_status")
    return streaming.stream_payment_status(
        _sales(spark, source_dir), stream_table(spark, source_dir, LINE_CHANGES), root
    )


def stream_line_changes_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_line_changes_merge")
    return streaming.stream_line_changes_merge(
        _sales(spark, source_dir), stream_table(spark, source_dir, LINE_CHANGES), root
    )


def stream_change_windows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_change_windows")
    return streaming.stream_change_windows(stream_table(spark, source_dir, LINE_CHANGES), root)


def stream_feed_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_work_dir(spark, "stream_feed_ingest")
    return streaming.stream_feed_ingest(stream_table(spark, source_dir, FEED_FILES), root)


# Approximate answers.
approx_monthly_customers = _sales_report(sketches.approx_monthly_customers)
approx_order_value_quantiles = _sales_report(sketches.approx_order_value_quantiles)
approx_heavy_products = _sales_report(sketches.approx_heavy_products)


def channel_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of the customers of each day, state and channel, and answer from these alone."""
    folder = fresh_work_dir(spark, "customer_sets")
    sketches.daily_customer_sets(_sales(spark, source_dir)).write.parquet(folder)
    return sketches.channel_customer_overlap(spark.read.parquet(folder))


# Models.
def return_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on 2019-2023, keep the fitted model and its held-out AUC, and score the 2024 lines."""
    root = fresh_work_dir(spark, "return_propensity_model")
    sales = _sales(spark, source_dir)
    fitted = models.train_return_model(sales, model_path=f"{root}/model")
    spark.createDataFrame([(fitted.held_out_auc,)], "held_out_auc double").write.mode("overwrite").json(
        f"{root}/metrics"
    )
    return models.score_returns(fitted.model, sales)


monthly_revenue_forecast = _sales_report(models.monthly_revenue_forecast)
customer_value_clusters = _sales_report(models.customer_value_clusters)


def repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer's chance to buy again; the model and its held-out AUC are stored in the work folder."""
    root, sales = fresh_work_dir(spark, "repurchase_propensity"), _sales(spark, source_dir)
    model = retention.train_repurchase_model(sales)
    if model is not None:
        model.save(f"{root}/model")
    scores = retention.score_repurchase(model, sales)
    auc = retention.repurchase_auc(scores, sales)
    spark.createDataFrame([(auc,)], "held_out_auc double").write.json(f"{root}/metrics")
    return scores


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten new products for every customer; their hits in the following months are stored beside them."""
    root, sales = fresh_work_dir(spark, "product_recommendations"), _sales(spark, source_dir)
    retention.product_recommendations(sales).write.parquet(f"{root}/recommendations")
    recommended = spark.read.parquet(f"{root}/recommendations")
    hits = retention.recommendation_hits(recommended, sales)
    spark.createDataFrame([(hits,)], "hits long").write.json(f"{root}/metrics")
    return recommended


# Publishing.
def publish_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every sales report as a table in a fresh database on the shared work folder."""
    root = fresh_work_dir(spark, "publish_report_tables")
    database = "sales_reports_" + root.rstrip("/").rsplit("/", 1)[-1][:12]
    return publish.publish_report_tables(_sales(spark, source_dir), database, location=f"{root}/warehouse")


def replace_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales table, partitioned by order year, in a fresh database; return it read back."""
    root = fresh_work_dir(spark, "replace_sales_table")
    database = "sales_store_" + root.rstrip("/").rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
    return tables.replace_sales_table(_sales(spark, source_dir), "retail_sales", database=database)
