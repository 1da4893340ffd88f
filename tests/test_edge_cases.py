"""Small made-up order lines that pin down the reports' trickier rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.operators import baskets, channels, customers, kpis, quality, returns, trends
from orderlens.schema import SALES_COLUMNS, SALES_SCHEMA

D = Decimal
# Made-up constants for columns a case does not care about.
DEFAULTS = {
    "order_id": "O1", "order_line_id": "L1", "order_date": dt.date(2024, 1, 1), "order_year": 2024,
    "order_month": 1, "order_quarter": "Q1", "order_day_of_week": "Monday", "customer_id": "C1",
    "customer_segment": "Regular", "loyalty_tier": "Gold", "channel": "Online", "state": "Avaris",
    "city_tier": "Tier 1", "product_id": "P1", "category": "A", "subcategory": "S", "brand_tier": "Mid",
    "unit_price": D("100.00"), "quantity": 1, "discount_event": "None", "discount_pct": D("0.0000"),
    "discount_amt": D("0.00"), "gross_revenue": D("100.00"), "gross_profit": D("40.00"),
    "gross_margin_pct": D("0.4000"), "return_flag": 0, "return_value": D("0.00"), "net_revenue": D("100.00"),
    "payment_method": "Card", "payment_status": "Paid", "rating": 4,
}


def sales(spark, rows: list[dict]):
    full = [tuple(r.get(name, DEFAULTS.get(name)) for name, _, _ in SALES_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_audits_count_rows_and_nulls(spark):
    df = sales(spark, [
        dict(order_line_id="L1", order_id="O1", customer_id="C1", gross_revenue=D(100), quantity=1),
        dict(order_line_id="L1", order_id="O1", customer_id="C1", gross_revenue=D(-5), quantity=0),
        dict(order_line_id=None, order_id="O2", customer_id=None, gross_revenue=None, quantity=-1),
        dict(order_line_id=None, order_id=None, customer_id="C2", gross_revenue=D(0), quantity=None),
    ])
    p = quality.quality_profile(df).first()
    assert (p["total_rows"], p["unique_orders"], p["unique_customers"]) == (4, 2, 2)
    assert (p["negative_revenue"], p["zero_qty_rows"], p["null_customers"]) == (1, 2, 1)
    assert quality.null_audit(df).first()["null_revenue"] == 1
    assert sorted(map(tuple, quality.duplicate_lines(df).collect()), key=str) == sorted([("L1", 2), (None, 2)], key=str)


def test_kpis_are_paid_only_and_rounded_half_up(spark):
    df = sales(spark, [dict(payment_status="Paid", gross_revenue=D("1234.50")),
                       dict(payment_status="Failed", gross_revenue=D("1000.00"))])
    assert kpis.business_kpis(df).first()["avg_order_value"] == "1,235"
    assert kpis.revenue_waterfall(df).first()["gross_revenue"] == 2235.0


def test_lifetime_value_truncates_integer_means(spark):
    df = sales(spark, [
        dict(customer_id="C1", order_id="O1", order_date=dt.date(2024, 1, 1), net_revenue=D("100.25")),
        dict(customer_id="C1", order_id="O2", order_date=dt.date(2024, 1, 16), net_revenue=D("100.25")),
        dict(customer_id="C2", order_id="O3", order_date=dt.date(2024, 1, 1), net_revenue=D("100.00")),
    ])
    r = customers.customer_lifetime_value(df).first()
    assert (r["customers"], r["avg_orders"], r["avg_clv"], r["max_clv"]) == (2, 1, 151.0, 201.0)
    assert (r["avg_order_value"], r["avg_lifespan_days"], r["avg_monthly_value"]) == (100.0, 7, 402.0)


def test_growth_counts_rows_not_months(spark):
    df = sales(spark, [dict(order_month=m, net_revenue=v) for m, v in
                       [(1, D("10.40")), (3, D("20.80")), (4, D(0)), (5, D(5))]])
    growth = [r["mom_growth_pct"] for r in trends.monthly_trend(df).collect()]
    assert growth == [None, 100.0, -100.0, None]


def test_top_category_ignores_return_flag(spark):
    df = sales(spark, [dict(return_reason="Late", return_flag=1, category="A"),
                       dict(return_reason="Late", return_flag=0, category="B"),
                       dict(return_reason="Late", return_flag=0, category="B"),
                       dict(return_reason=None, return_flag=1, category="A")])
    got = {r["return_reason"]: (r["return_count"], r["top_category"]) for r in returns.return_reason_impact(df).collect()}
    assert got == {"Late": (1, "B"), None: (1, None)}


def test_affinity_excludes_same_order_pairs(spark):
    df = sales(spark, [dict(customer_id="C1", order_id="O1", category=c) for c in "AAB"]
               + [dict(customer_id="C1", order_id="O2", category=c) for c in "BB"]
               + [dict(customer_id="C2", order_id="O3", category=c) for c in "AC"])
    assert [tuple(r) for r in baskets.category_affinity(df).collect()] == [("A", "B", 4, 200.0)]


def test_years_outside_the_report_window(spark):
    df = sales(spark, [dict(order_year=2019, order_date=dt.date(2019, 6, 1))])
    s = channels.state_growth(df).first()
    assert (s["rev_2022"], s["rev_2023"], s["rev_2024"], s["yoy_growth_pct_2024"], s["rev_rank_2024"]) == (
        0.0, 0.0, 0.0, None, 1)
    p = channels.channel_year_pivot(df).collect()
    assert len(p) == 1 and all(p[0][str(y)] is None for y in range(2020, 2025))


def test_weekday_from_date_and_exact_status(spark):
    df = sales(spark, [dict(order_date=dt.date(2024, 1, 7), payment_status="Paid"),
                       dict(order_date=dt.date(2024, 1, 7), payment_status="paid")])
    assert {r["day_number"] for r in trends.weekday_pattern(df).collect()} == {1}
    assert kpis.business_kpis(df).first()["total_orders"] == "1"
