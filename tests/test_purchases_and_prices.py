"""Purchase, price, dependency and upkeep reports against reference SQL or plain Python."""

from __future__ import annotations

import itertools
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from orderlens.operators import change_points, pricing
from orderlens.operators.audits import sales_table_diff, standardize_sales_labels


def test_cuts_are_the_cheapest_of_all():
    draws = np.random.default_rng(2)
    for penalty in (0.0, 2.0, 15.0):
        series = np.round(np.concatenate([draws.normal(0, 1, 6), draws.normal(5, 1, 5), draws.normal(2, 1, 4)]), 2)
        ways = []
        for n_cuts in range(5):
            for cuts in itertools.combinations(range(1, 15), n_cuts):
                runs = np.split(series, cuts)
                if min(map(len, runs)) >= 3:
                    ways.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * n_cuts, 9), n_cuts, cuts))
        assert change_points.best_cuts(series, 3, penalty) == min(ways)[2]
    assert change_points.best_cuts(np.full(200, 7.1), 28, 0.0) == ()


def test_change_points_find_a_planted_shift(spark, small_dirs):
    """Made-up revenue of two states: one doubles on a day, the other never changes its level."""
    days = spark.range(1827).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"), "id")
    state = F.explode(F.array(F.lit("moved"), F.lit("steady"))).alias("state")
    level = F.when((F.col("state") == "moved") & (F.col("id") >= 900), 200).otherwise(100)
    sales = days.select("*", state).withColumn("net_revenue", (level + F.col("id") % 3).cast("decimal(12,2)"))
    found = change_points.revenue_change_points(sales).collect()
    assert [(r["state"], str(r["change_date"])) for r in found] == [("moved", "2022-06-19")]
    assert found[0]["mean_before"] == pytest.approx(101) and found[0]["mean_after"] == pytest.approx(201)


def deliver(table, folder, name, part):
    """Adds a third of a table's rows to a watched folder, as one file."""
    staged = os.path.join(folder, f"staged_{name}_{part}")
    table.where(F.pmod(F.xxhash64(*table.columns[:2]), F.lit(3)) == part).coalesce(1).write.parquet(staged)
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for file in os.listdir(staged):
        if file.endswith(".parquet"):
            shutil.copyfile(os.path.join(staged, file), os.path.join(target, f"{part}_{file}"))


def test_price_elasticity_finds_planted_slopes(spark):
    """Made-up products: many months each in one category, three months each in the other."""
    draw = np.random.default_rng(3)
    rows, slopes = [], {}
    for category, months, centre in (("long", 48, -2.0), ("short", 3, -1.0)):
        for k in range(40):
            product = f"{category}{k}"
            slopes[product] = centre + draw.normal(0, 0.4)
            for month in range(months):
                price = round(float(np.exp(4 + draw.normal(0, 0.2))), 2)
                season = 0.5 * np.sin(month)
                units = round(float(np.exp(14 + season + slopes[product] * np.log(price) + draw.normal(0, 0.1))))
                rows.append((category, product, f"{2020 + month // 12}-{month % 12 + 1:02d}-05", price, max(units, 1)))
    rows += [("long", "steady", None, 5.0, 3), ("long", None, "2020-01-05", 5.0, 3), ("alone", "x", "2020-01-05", 5.0, 3)]
    sales = spark.createDataFrame(rows, "category string, product_id string, d string, selling_price double, quantity int")
    sales = sales.withColumn("order_date", F.to_date("d"))
    found = {r["product_id"]: r for r in pricing.price_elasticity(sales).collect()}
    assert set(found) == set(slopes) | {"x"} and found["x"]["elasticity"] is None

    def error(column, category):
        return np.sqrt(np.mean([(found[p][column] - s) ** 2 for p, s in slopes.items() if p.startswith(category)]))

    assert error("elasticity", "long") < 0.12
    assert error("elasticity", "short") < min(error("own_elasticity", "short"), 0.45)
    assert all(0 <= r["own_weight"] <= 1 for r in found.values())
    assert pricing.price_elasticity(sales.limit(0)).count() == 0
