"""Streaming jobs over order lines, correction messages and delivered file lines.

Every job is a Structured Streaming query with a checkpoint folder and a batch log
(see ``batch_log``): the stateful part runs in update mode with no watermark, so rows
and messages for any earlier day, month or hour still count, and each micro-batch's
updated groups land in their own folder. The current result is the latest row per
key across the log. Stopping and restarting a job at any point resumes from its
checkpoint without losing or double-counting input.

State is bounded by the number of groups (months, days × states, hours × sources ×
kinds, lines); nothing is held per raw row except the ids of correction messages and
the digests of delivered lines, which re-sent copies require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.bitmap import split_by_partner
from orderlens.operators import corrections
from orderlens.schema import SALES_COLUMN_NAMES, SALES_SCHEMA
from orderlens.sources import feed
from orderlens.streaming.batch_log import batch_path, hour_start, latest_rows, read_log, run_to_completion, write_batch

MONEY_SUM = T.DecimalType(22, 2)


def _update_log(root: str, name: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, name, batch_id)

    return on_batch


# ---------------------------------------------------------------- running revenue totals


_MONTHLY_KEYS = ["order_year", "order_month"]
_MONTHLY_VALUES = ["lines", "gross_revenue", "net_revenue", "total_returns", "returned_lines"]
_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("gross_revenue", MONEY_SUM),
        T.StructField("net_revenue", MONEY_SUM),
        T.StructField("total_returns", MONEY_SUM),
        T.StructField("returned_lines", T.LongType()),
    ]
)


def stream_monthly_revenue(sales_stream: DataFrame, root: str) -> DataFrame:
    """Keep monthly totals current while order lines stream in; returns the current totals.

    Lines for months already reported update those months. Sums are exact decimals.
    """
    totals = sales_stream.groupBy(*_MONTHLY_KEYS).agg(
        F.count("order_id").alias("lines"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("return_value").alias("total_returns"),
        F.sum("return_flag").cast("bigint").alias("returned_lines"),
    )
    run_to_completion(totals, f"{root}/checkpoint", _update_log(root, "updates"))
    return monthly_revenue_result(sales_stream.sparkSession, root)


def monthly_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    """The current monthly totals kept by ``stream_monthly_revenue`` under ``root``."""
    log = read_log(spark, root, "updates", _MONTHLY_SCHEMA)
    return latest_rows(log, _MONTHLY_KEYS, _MONTHLY_VALUES)


_DAILY_KEYS = ["order_date", "state"]
_DAILY_VALUES = ["lines", "gross_revenue", "net_revenue", "return_value"]
_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("gross_revenue", MONEY_SUM),
        T.StructField("net_revenue", MONEY_SUM),
        T.StructField("return_value", MONEY_SUM),
    ]
)


def stream_daily_state_revenue(sales_stream: DataFrame, root: str) -> DataFrame:
    """Keep daily revenue per state current while order lines stream in; returns the current totals."""
    totals = sales_stream.groupBy(*_DAILY_KEYS).agg(
        F.count("order_id").alias("lines"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("return_value").alias("return_value"),
    )
    run_to_completion(totals, f"{root}/checkpoint", _update_log(root, "updates"))
    return daily_state_revenue_result(sales_stream.sparkSession, root)


def daily_state_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    """The current daily totals kept by ``stream_daily_state_revenue`` under ``root``."""
    return latest_rows(read_log(spark, root, "updates", _DAILY_SCHEMA), _DAILY_KEYS, _DAILY_VALUES)


# ---------------------------------------------------------------- correction messages

_AT_ID = [T.StructField("_at", T.TimestampType()), T.StructField("_id", T.LongType())]
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("order_line_id", T.StringType()),
        T.StructField("_last", T.StructType(_AT_ID + [T.StructField("kind", T.StringType())])),
        T.StructField("_pay", T.StructType(_AT_ID + [T.StructField("v", T.StringType())])),
        T.StructField(
            "_ret",
            T.StructType(
                _AT_ID
                + [
                    T.StructField("flag", T.IntegerType()),
                    T.StructField("reason", T.StringType()),
                    T.StructField("value", T.DecimalType(12, 2)),
                ]
            ),
        ),
    ]
)


def _latest_per_line(changes_stream: DataFrame) -> DataFrame:
    """Streaming per-line latest changes; ``max`` over ordered structs ignores re-sent copies."""
    return changes_stream.groupBy("order_line_id").agg(*corrections.latest_change_aggregates())


_MERGES_SCHEMA = T.StructType([T.StructField("batches", T.LongType())])


def _current_latest(spark: SparkSession, root: str, merge_after: int) -> DataFrame:
    """The latest changes of every line: the last merged state and all batches since.

    Once ``merge_after`` batches have gathered they are merged into a new state, so a run
    reads few batches however long the stream has been going. Call it only between runs of the stream.
    """
    last = read_log(spark, root, "merges", _MERGES_SCHEMA).agg(F.max("batch_id")).first()[0]
    log = read_log(spark, root, "latest", LATEST_SCHEMA)
    if last is None:
        latest = log.drop("batch_id")
    else:
        log = log.where(F.col("batch_id") > last)
        state = spark.read.schema(LATEST_SCHEMA).parquet(batch_path(root, "merged_latest", last))
        latest = log.drop("batch_id").unionByName(state)
    latest = corrections.merge_latest(latest)
    batches, newest = log.agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if not batches or batches < merge_after:
        return latest
    write_batch(latest, root, "merged_latest", newest)
    write_batch(spark.createDataFrame([(batches,)], _MERGES_SCHEMA), root, "merges", newest)
    return spark.read.schema(LATEST_SCHEMA).parquet(batch_path(root, "merged_latest", newest))


def stream_payment_status(sales: DataFrame, changes_stream: DataFrame, root: str, merge_after: int = 20) -> DataFrame:
    """Keep each line's current payment status as payment corrections stream in.

    Returns the same rows as ``latest_payment_status`` over all messages consumed so far. The
    stored batches are merged whenever ``merge_after`` new ones have gathered.
    """
    run_to_completion(_latest_per_line(changes_stream), f"{root}/checkpoint", _update_log(root, "latest"))
    return corrections.payment_status_from(sales, _current_latest(sales.sparkSession, root, merge_after))


_YEARS_SCHEMA = T.StructType([T.StructField("order_year", T.IntegerType())])


def stream_line_changes_merge(sales: DataFrame, changes_stream: DataFrame, root: str) -> DataFrame:
    """Apply correction messages to the stored sales table as they stream in.

    Each batch rewrites only the order years that hold a line it corrects, as
    ``<root>/merged/batch_id=n``, and then lists these years in ``<root>/merged_years``; all
    other years stay as they are. A batch carries the full latest state of every line it
    names, so earlier batches are not read again. The returned rows equal
    ``apply_line_changes`` over every message consumed so far. ``sales`` is the table before
    any correction and must be the same at every restart. Superseded years stay on disk.
    """
    spark = sales.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "latest", batch_id)
        latest = spark.read.schema(LATEST_SCHEMA).parquet(batch_path(root, "latest", batch_id))
        named, _ = split_by_partner(sales.select(*SALES_COLUMN_NAMES), latest, "order_line_id")
        years = named.join(latest, "order_line_id", "left_semi").select("order_year").distinct()
        touched = [row["order_year"] for row in years.collect()]  # one row per order year
        if not touched:
            return
        merged = merged_sales_result(sales, root, before_batch=batch_id).where(_in_years(touched))
        candidates, others = split_by_partner(merged, latest, "order_line_id")
        corrected = named.where(_in_years(touched)).join(latest, "order_line_id", "left_semi")
        rewritten = (
            others.unionByName(candidates.join(latest, "order_line_id", "left_anti").select(*SALES_COLUMN_NAMES))
            .unionByName(corrections.apply_latest(corrected.select(*SALES_COLUMN_NAMES), latest))
        )
        write_batch(rewritten, root, "merged", batch_id)
        write_batch(spark.createDataFrame([(year,) for year in touched], _YEARS_SCHEMA), root, "merged_years", batch_id)

    run_to_completion(_latest_per_line(changes_stream), f"{root}/checkpoint", on_batch)
    return merged_sales_result(sales, root)


def _in_years(years: list[int | None]) -> Column:
    """Whether a row's order year is one of ``years``, NULL a year like any other."""
    known = F.coalesce(F.col("order_year").isin([year for year in years if year is not None]), F.lit(False))
    return known | F.col("order_year").isNull() if None in years else known


def merged_sales_result(sales: DataFrame, root: str, before_batch: int | None = None) -> DataFrame:
    """The sales table with each order year as the latest batch of ``stream_line_changes_merge`` left it.

    With ``before_batch``, as it stood before that batch.
    """
    spark = sales.sparkSession
    log = read_log(spark, root, "merged_years", _YEARS_SCHEMA)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    years_of: dict[int, list[int | None]] = {}
    for row in log.groupBy("order_year").agg(F.max("batch_id").alias("batch_id")).collect():  # one row per order year
        years_of.setdefault(row["batch_id"], []).append(row["order_year"])
    result = sales.where(~_in_years([year for years in years_of.values() for year in years])).select(*SALES_COLUMN_NAMES)
    for batch_id, years in years_of.items():
        stored = spark.read.schema(SALES_SCHEMA).parquet(batch_path(root, "merged", batch_id))
        result = result.unionByName(stored.where(_in_years(years)).select(*SALES_COLUMN_NAMES))
    return result


_WINDOW_KEYS = ["window_start", "source_system", "change_kind", "order_line_id"]
_WINDOW_VALUES = ["messages", "returned_value", "first_changed_at", "last_changed_at"]
_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("order_line_id", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("returned_value", MONEY_SUM),
        T.StructField("first_changed_at", T.TimestampType()),
        T.StructField("last_changed_at", T.TimestampType()),
    ]
)


def stream_change_windows(changes_stream: DataFrame, root: str) -> DataFrame:
    """Count correction messages per UTC hour, source and kind while they stream in.

    Re-sent messages count once. Hours already reported are updated when late messages
    arrive, however late. State is kept per (hour, source, kind, line), so distinct
    lines per hour come out exact.
    """
    per_line = (
        changes_stream.dropDuplicates(["change_id"])
        .withColumn("window_start", hour_start(F.col("changed_at")))
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("return_value").alias("returned_value"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    run_to_completion(per_line, f"{root}/checkpoint", _update_log(root, "updates"))
    return change_windows_result(changes_stream.sparkSession, root)


def change_windows_result(spark: SparkSession, root: str) -> DataFrame:
    """The current hourly message counts kept by ``stream_change_windows`` under ``root``."""
    current = latest_rows(read_log(spark, root, "updates", _WINDOW_SCHEMA), _WINDOW_KEYS, _WINDOW_VALUES)
    return current.groupBy("window_start", "source_system", "change_kind").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.sum("messages").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("returned_value").cast(MONEY_SUM).alias("returned_value"),
        F.min("first_changed_at").alias("first_changed_at"),
        F.max("last_changed_at").alias("last_changed_at"),
    ).select(
        "window_start",
        "window_end",
        "source_system",
        "change_kind",
        "messages",
        "lines",
        "returned_value",
        "first_changed_at",
        "last_changed_at",
    )


# ---------------------------------------------------------------- delivered files

_FEED_SALES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + list(SALES_SCHEMA.fields)
)
_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column", T.StringType()),
    ]
)


def stream_feed_ingest(feed_stream: DataFrame, root: str) -> DataFrame:
    """Ingest delivered file lines as they arrive: validate, quarantine bad lines, append good ones.

    A line delivered again (same file, number and text) in any later batch is dropped by
    the stream's de-duplication state, which keeps a digest of each line, so a file
    delivered twice loads once. Each batch
    appends its valid lines to ``<root>/sales`` and its rejects to ``<root>/quarantine``.
    Returns every appended line so far.
    """
    spark = feed_stream.sparkSession
    line = F.to_json(F.struct("file_name", "line_no", "line_text"))
    lines = feed_stream.withColumn("_line", F.sha2(line, 256)).dropDuplicates(["_line"]).drop("_line")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_feed_lines(batch).where(F.col("kind") == "data").persist()
        valid = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *SALES_COLUMN_NAMES)
        rejects = parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line_text", "reason", "column"
        )
        write_batch(valid, root, "sales", batch_id)
        write_batch(rejects, root, "quarantine", batch_id)
        parsed.unpersist()

    run_to_completion(lines, f"{root}/checkpoint", on_batch, output_mode="append")
    return ingested_lines(spark, root)


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line appended so far by ``stream_feed_ingest`` under ``root``."""
    return read_log(spark, root, "sales", _FEED_SALES_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line quarantined so far by ``stream_feed_ingest`` under ``root``."""
    return read_log(spark, root, "quarantine", _REJECT_SCHEMA).drop("batch_id")


# Reference SQL (DuckDB) for the final state of the running totals after the whole input.
MONTHLY_REVENUE_SQL = """
SELECT order_year, order_month, count(order_id) AS lines,
       CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(return_value) AS DECIMAL(22,2)) AS total_returns,
       CAST(sum(return_flag) AS BIGINT) AS returned_lines
FROM retail_sales GROUP BY order_year, order_month
"""

DAILY_STATE_REVENUE_SQL = """
SELECT order_date, state, count(order_id) AS lines,
       CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(return_value) AS DECIMAL(22,2)) AS return_value
FROM retail_sales GROUP BY order_date, state
"""
