"""Restatements, the nightly refresh, the star schema and the two customer retention jobs."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderlens.operators import corrections, retention
from orderlens.plans import refresh, star_schema
from orderlens.schema import SALES_SCHEMA

CHANGES = (
    "change_id long, order_line_id string, change_kind string, changed_at timestamp, payment_status string,"
    " return_flag int, return_reason string, return_value decimal(12,2), source_system string"
)


def _sales(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SALES_SCHEMA) for r in rows], SALES_SCHEMA)


@pytest.fixture
def database(spark, tmp_path):
    name = f"upkeep_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    return name


def test_restatement_of_made_up_months(spark):
    def line(line_id, month, net):
        money = None if net is None else Decimal(net)
        return {"order_line_id": line_id, "order_year": 2024, "order_month": month, "gross_revenue": Decimal(100), "net_revenue": money}

    rows = [line("A", 1, 100), line("B", 1, 100), line("C", 2, None), line(None, 2, 7), line("D", 3, 100), line("E", None, 100)]
    day = datetime(2024, 5, 1)
    changes = [
        (1, "A", "return", day, None, 1, "Damaged", Decimal(30), "returns_desk"),
        (2, "B", "delete", day, None, None, None, None, "store_pos"),
        (3, "C", "return_cancel", day, None, 0, None, Decimal(0), "returns_desk"),
        (4, "E", "delete", day, None, None, None, None, "store_pos"),
    ]
    found = corrections.monthly_revenue_restatement(_sales(spark, rows), spark.createDataFrame(changes, CHANGES)).collect()
    assert {r["order_month"]: tuple(map(int, r[2:])) for r in found} == {
        1: (200, 70, -130, 1, 1),
        2: (7, 107, 100, 0, 1),
        3: (100, 100, 0, 0, 0),
        None: (100, 0, -100, 1, 0),
    }


def test_broken_keys_are_reported(spark):
    keys = {n: spark.createDataFrame([(1,)], f"{n}_key long") for n in star_schema.DIMENSIONS}
    facts = spark.createDataFrame([(1, 1, 1)], "customer_key long, product_key long, location_key long")
    star_schema.check_keys(facts, keys)
    with pytest.raises(star_schema.BrokenKeyError, match="missing"):
        star_schema.check_keys(facts.withColumn("product_key", facts["product_key"] + 1), keys)
    with pytest.raises(star_schema.BrokenKeyError, match="twice"):
        star_schema.check_keys(facts, keys | {"customer": keys["customer"].union(keys["customer"])})
