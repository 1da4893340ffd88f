"""Results worked out by hand on a few made-up order lines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions.ranking import rank_with_ties
from orderlens.functions.rounding import ratio_half_up
from orderlens.operators import audits, customers, models, returns
from orderlens.schema import SALES_SCHEMA


def _sales(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SALES_SCHEMA) for r in rows], SALES_SCHEMA)


def test_returned_value_is_checked_only_where_the_flag_is_known(spark):
    rows = [{"return_value": Decimal(5), "return_flag": flag} for flag in (1, 0, None)]
    audit = {r["rule"]: r for r in audits.financial_consistency_audit(_sales(spark, rows)).collect()}
    found = audit["return_value_without_flag"]
    assert (found["checked"], found["violations"], found["violation_pct"]) == (2, 1, 50.0)


def test_recency_counts_from_the_latest_day_of_the_whole_table(spark):
    rows = [
        {"order_id": "O1", "customer_id": "C1", "order_date": date(2024, 1, 1), "net_revenue": Decimal(10)},
        {"order_id": "O2", "customer_id": "C2", "order_date": date(2024, 1, 5), "net_revenue": Decimal(20)},
        {"order_id": "O3", "customer_id": None, "order_date": date(2024, 1, 11), "net_revenue": Decimal(1)},
    ]
    scores = {r["customer_id"]: r for r in customers.rfm_scores(_sales(spark, rows)).collect()}
    assert {c: r["recency_days"] for c, r in scores.items()} == {"C1": 10, "C2": 6}
    assert scores["C2"]["rfm_code"] == "555"


def test_label_variants_fold_case_like_python(spark):
    labels = ["Straße", "STRASSE", "ΟΔΟΣ", "οδος", " Nord", "nord", "Süd"]
    frame = spark.createDataFrame([(v,) for v in labels], "v string")
    folded = frame.select("v", audits._normal_form(F.col("v")).alias("f")).collect()
    assert all(r["f"] == r["v"].strip().casefold() for r in folded)
    # Every assigned character with a case, between two letters.
    cased = [f"a{c}b" for c in map(chr, range(0x20000)) if c.isalpha() and c != c.casefold() or c.upper() != c]
    frame = spark.createDataFrame([(v,) for v in cased], "v string")
    folded = frame.select("v", audits._normal_form(F.col("v")).alias("f")).collect()
    assert [r["v"] for r in folded if r["f"] != r["v"].casefold()] == []


def test_ratios_of_large_counts_do_not_overflow(spark):
    row = spark.sql("SELECT 3000000000000 AS a, 4000000000000 AS b")
    assert row.select(ratio_half_up(F.col("a") * 100, F.col("b"), 4)).first()[0] == 75.0


def test_ranks_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_with_ties(spark.range(50_000).withColumn("v", F.col("id") * 7 % 50_021), "v", False, "r")
        order = ranked.select("v", "r").orderBy("v").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r["r"] for r in order] == list(range(1, 50_001))


def test_forecast_starts_after_the_last_month_and_follows_a_steady_trend(spark):
    months = [date(2022 + k // 12, k % 12 + 1, 3) for k in range(24)]
    rows = [{"channel": "Online", "order_date": d, "net_revenue": Decimal(1000 + 10 * k)} for k, d in enumerate(months) for _ in (1, 2)]
    rows.append({"channel": "In-Store", "order_date": date(2024, 1, 1), "net_revenue": Decimal(1)})
    forecast = models.monthly_revenue_forecast(_sales(spark, rows), horizon=2).where("channel = 'Online'").orderBy("month").collect()
    assert [r["month"] for r in forecast] == [date(2024, 2, 1), date(2024, 3, 1)]
    assert abs(forecast[0]["forecast_net_revenue"] - 2 * (1000 + 10 * 25)) < 25


def test_monthly_return_rate(spark):
    rows = [
        {"order_id": "O1", "order_year": 2024, "order_month": 2, "return_flag": flag, "return_value": Decimal(value), "gross_revenue": Decimal(100)}
        for flag, value in ((1, 50), (0, 0), (0, 0), (0, 0))
    ]
    row = returns.return_rate_trend(_sales(spark, rows)).first().asDict()
    assert row["order_year"] == 2024 and 25.0 in row.values()
