"""Deeper data audits and cleaning steps for the sales table.

Calendar and arithmetic consistency, label spelling variants, label standardisation,
exact duplicate removal, conflicting versions of one line, and a profile of every column.
Each is a single pass or a single aggregation over the table.
"""

from __future__ import annotations

import sys
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.bitmap import split_by_partner
from orderlens.functions.keys import join_on_keys
from orderlens.functions.rounding import pct_half_up
from orderlens.schema import SALES_COLUMN_NAMES, SALES_COLUMNS


def calendar_consistency_audit(sales: DataFrame) -> DataFrame:
    """Dated rows whose stored year, month, quarter or weekday label disagrees with the date.

    Labels compare exactly; a NULL stored part counts as disagreeing. Repeated rows
    appear repeatedly; the week number is not checked.
    """
    date = F.col("order_date")

    def agrees(stored: Column, expected: Column) -> Column:
        return F.coalesce(stored == expected, F.lit(False))

    checked = sales.where(date.isNotNull()).select(
        "order_line_id",
        "order_date",
        "order_year",
        "order_month",
        "order_quarter",
        "order_day_of_week",
        agrees(F.col("order_year"), F.year(date)).alias("year_ok"),
        agrees(F.col("order_month"), F.month(date)).alias("month_ok"),
        agrees(F.col("order_quarter"), F.concat(F.lit("Q"), F.quarter(date).cast("string"))).alias("quarter_ok"),
        agrees(F.col("order_day_of_week"), F.date_format(date, "EEEE")).alias("weekday_ok"),
    )
    return checked.where(~(F.col("year_ok") & F.col("month_ok") & F.col("quarter_ok") & F.col("weekday_ok")))


CALENDAR_CONSISTENCY_AUDIT_SQL = """
SELECT * FROM (
    SELECT order_line_id, order_date, order_year, order_month, order_quarter, order_day_of_week,
           coalesce(order_year = year(order_date), false) AS year_ok,
           coalesce(order_month = month(order_date), false) AS month_ok,
           coalesce(order_quarter = 'Q' || CAST(quarter(order_date) AS VARCHAR), false) AS quarter_ok,
           coalesce(order_day_of_week = dayname(order_date), false) AS weekday_ok
    FROM retail_sales WHERE order_date IS NOT NULL
) WHERE NOT (year_ok AND month_ok AND quarter_ok AND weekday_ok)
"""


def _financial_rules() -> list[tuple[str, list[str], Column]]:
    """(rule, inputs that must all be present, violation test) for each arithmetic rule."""
    c = F.col
    tolerance = F.lit(Decimal("0.0001"))
    return [
        ("gross_eq_price_x_qty", ["gross_revenue", "selling_price", "quantity"],
         c("gross_revenue") != c("selling_price") * c("quantity")),
        ("discount_eq_list_minus_gross", ["discount_amt", "unit_price", "quantity", "gross_revenue"],
         c("discount_amt") != c("unit_price") * c("quantity") - c("gross_revenue")),
        ("profit_eq_gross_minus_cogs", ["gross_profit", "gross_revenue", "cogs"],
         c("gross_profit") != c("gross_revenue") - c("cogs")),
        ("net_eq_gross_minus_returns", ["net_revenue", "gross_revenue", "return_value"],
         c("net_revenue") != c("gross_revenue") - c("return_value")),
        ("return_value_without_flag", ["return_value", "return_flag"],
         (c("return_value") != 0) & (c("return_flag") != 1)),
        ("margin_matches", ["gross_margin_pct", "gross_profit", "gross_revenue"],
         F.abs(c("gross_margin_pct") - c("gross_profit") / c("gross_revenue")) > tolerance),
    ]


def financial_consistency_audit(sales: DataFrame) -> DataFrame:
    """One row per arithmetic rule: rows checked, violations and the violation rate.

    A row is checked when every input of the rule is present (and, for the margin rule,
    revenue is not 0). Equalities are exact on decimals. All six rules are computed in a
    single aggregation and then unpivoted.
    """
    aggs = []
    for i, (_, inputs, broken) in enumerate(_financial_rules()):
        present = F.lit(True)
        for col in inputs:
            present = present & F.col(col).isNotNull()
        if "gross_margin_pct" in inputs:
            present = present & (F.col("gross_revenue") != 0)
        aggs.append(F.count(F.when(present, 1)).alias(f"checked_{i}"))
        aggs.append(F.count(F.when(present & broken, 1)).alias(f"violations_{i}"))
    totals = sales.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"checked_{i}").alias("checked"),
                F.col(f"violations_{i}").alias("violations"),
            )
            for i, (name, _, _) in enumerate(_financial_rules())
        ]
    )
    return totals.select(F.inline(rows)).select(
        "rule",
        "checked",
        "violations",
        pct_half_up(F.col("violations"), F.col("checked"), 4).alias("violation_pct"),
    )


# Label columns whose spellings are compared for case and white-space variants.
LABEL_COLUMNS: list[str] = [
    "payment_status",
    "channel",
    "state",
    "category",
    "customer_segment",
    "loyalty_tier",
    "discount_event",
    "return_reason",
]


# Lower-case characters that case folding still changes, such as sharp s, final sigma and ligatures.
REFOLDED = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.lower() == c != c.casefold()}


def _normal_form(col: Column) -> Column:
    """Trimmed of white space at both ends and case-folded, accents kept.

    Lower case alone tells ``Straße`` from ``STRASSE`` and one form of sigma from the other.
    """
    lowered = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+\z", ""))
    refolded = F.create_map(*[F.lit(c) for pair in REFOLDED.items() for c in pair])
    characters = F.regexp_extract_all(lowered, F.lit("(?s)(.)"))
    return F.array_join(F.transform(characters, lambda c: F.coalesce(refolded[c], c)), "")


def label_variant_audit(sales: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Label values that differ only in case or surrounding white space from another value of their column.

    All label columns are unpivoted into (column, value) pairs in one pass and counted
    together, so the table is read once.
    """
    pairs = sales.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        )
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    normal = counts.withColumn("normal_form", _normal_form(F.col("value")))
    group = Window.partitionBy("column_name", "normal_form")
    return (
        normal.select("*", F.count(F.lit(1)).over(group).alias("variants"))
        .where(F.col("variants") > 1)
        .select("column_name", "value", "normal_form", "rows", "variants")
    )


# Canonical spellings: payment statuses and sales channels.
CANONICAL_PAYMENT_STATUS: list[str] = ["Paid", "Pending", "Failed", "Refunded"]
CANONICAL_CHANNEL: list[str] = ["Online", "Mobile App", "In-Store"]


def _canonical(col: Column, spellings: list[str]) -> Column:
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    expr = None
    for s in spellings:
        cond = F.lower(trimmed) == s.lower()
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr.otherwise(trimmed)


def standardize_sales_labels(sales: DataFrame) -> DataFrame:
    """The sales rows with payment status and channel trimmed and mapped to canonical spellings.

    Other columns are unchanged; unknown spellings stay trimmed; applying it twice
    changes nothing.
    """
    replaced = {
        "payment_status": _canonical(F.col("payment_status"), CANONICAL_PAYMENT_STATUS),
        "channel": _canonical(F.col("channel"), CANONICAL_CHANNEL),
    }
    return sales.select(*[(replaced[c] if c in replaced else F.col(c)).alias(c) for c in SALES_COLUMN_NAMES])


def label_changes(sales: DataFrame) -> DataFrame:
    """How many rows standardisation changes in each of its two columns."""
    changed = [
        F.count(F.when(~F.col(c).eqNullSafe(_canonical(F.col(c), spellings)), 1)).alias(c)
        for c, spellings in [("payment_status", CANONICAL_PAYMENT_STATUS), ("channel", CANONICAL_CHANNEL)]
    ]
    return sales.agg(*changed)


def sales_table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Line ids whose rows differ between two versions of the sales table, with the columns that changed.

    Repeats of a row count once, NULL ids form one line. Rows are first compared by a 128-bit
    hash, so that only lines with a difference are shuffled whole and compared column by column.
    """
    sides = old.select(*SALES_COLUMN_NAMES, F.lit(1).alias("in_old"), F.lit(0).alias("in_new")).unionByName(
        new.select(*SALES_COLUMN_NAMES, F.lit(0).alias("in_old"), F.lit(1).alias("in_new"))
    )
    # Hashes skip NULLs, so the places of the NULLs are hashed too.
    content = [*SALES_COLUMN_NAMES, *[F.col(c).isNull() for c in SALES_COLUMN_NAMES]]
    hashes = [F.xxhash64(F.lit(k), *content).alias(f"hash_{k}") for k in range(2)]
    rows = sides.select("order_line_id", *hashes, "in_old", "in_new").groupBy("order_line_id", "hash_0", "hash_1").agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    differs = F.max((F.col("in_old") != F.col("in_new")).cast("int"))
    lines = rows.groupBy("order_line_id").agg(
        F.sum("in_old").alias("old_rows"), F.sum("in_new").alias("new_rows"), differs.alias("differs")
    )
    lines = lines.where("differs = 1").drop("differs")
    changed = lines.where("old_rows > 0 AND new_rows > 0").select("order_line_id")
    values = F.array(*[F.struct(F.lit(k).alias("at"), F.xxhash64(c).alias("value")) for k, c in enumerate(SALES_COLUMN_NAMES)])
    line = F.xxhash64("order_line_id").alias("line")
    candidates, _ = split_by_partner(sides.select("*", line), changed.select(line), "line")
    compared = join_on_keys(candidates, changed, ["order_line_id"], "left_semi").select(
        "order_line_id", "in_old", "in_new", F.inline(values)
    )
    held = compared.groupBy("order_line_id", "at", "value").agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    moved = held.where("in_old != in_new").groupBy("order_line_id").agg(F.sort_array(F.collect_set("at")).alias("moved"))
    names = F.array(*map(F.lit, SALES_COLUMN_NAMES))
    kind = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return join_on_keys(lines, moved, ["order_line_id"], "left").select(
        "order_line_id",
        kind.alias("difference"),
        "old_rows",
        "new_rows",
        F.transform(F.coalesce("moved", F.array().cast("array<int>")), lambda at: F.get(names, at)).alias("changed_columns"),
    )


def exact_duplicate_removal(sales: DataFrame) -> DataFrame:
    """One row per distinct row over all 46 columns (NULLs equal); differing versions all stay.

    Equal rows have equal line ids, so only rows whose id occurs more than once are compared.
    """
    lines = sales.select(*SALES_COLUMN_NAMES, F.xxhash64("order_line_id").alias("line"))
    several = lines.groupBy("line").count().where("count > 1")
    repeated, single = split_by_partner(lines, several, "line")
    return repeated.drop("line").distinct().unionByName(single.drop("line"))


def conflicting_line_versions(sales: DataFrame) -> DataFrame:
    """Line ids held by two or more distinct rows, with the columns whose values differ.

    Only ids held by more than one row can conflict, so those rows are picked first and no
    others are shuffled whole; both groupings then share one partitioning by line id.
    A column differs when its distinct rows mix NULL and non-NULL values or have
    different minimum and maximum, which plain aggregates decide without counting
    distinct values.
    """
    keyed = sales.where(F.col("order_line_id").isNotNull())
    keyed = keyed.select(*SALES_COLUMN_NAMES, F.xxhash64("order_line_id").alias("line"))
    candidates, _ = split_by_partner(keyed, keyed.groupBy("line").count().where("count > 1"), "line")
    candidates = candidates.repartition("order_line_id")
    per_row = candidates.groupBy(*SALES_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in SALES_COLUMN_NAMES if c != "order_line_id"]
    per_line = per_row.groupBy("order_line_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        *[
            agg
            for c in others
            for agg in (
                F.count(c).alias(f"_c_{c}"),
                (F.min(c) != F.max(c)).alias(f"_m_{c}"),
            )
        ],
    )

    def differs(c: str) -> Column:
        mixed = (F.col(f"_c_{c}") > 0) & (F.col(f"_c_{c}") < F.col("versions"))
        return mixed | F.coalesce(F.col(f"_m_{c}"), F.lit(False))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others]))
    return per_line.where(F.col("versions") > 1).select(
        "order_line_id", "rows", "versions", differing.alias("differing_columns")
    )


def _as_text(col: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_profile(sales: DataFrame) -> DataFrame:
    """Per column of the sales table: NULLs, distinct values, minimum, maximum and longest string.

    Minimum and maximum follow the column's own type and are written as plain text
    (decimals with their scale, dates as YYYY-MM-DD). Each column is read alone and its rows
    are counted per value; everything else comes from the distinct values.
    """

    def profile(ordinal: int, name: str, dtype: str) -> DataFrame:
        value = F.col(name)
        return sales.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).agg(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
            F.count(value).alias("distinct_values"),
            _as_text(F.min(value), dtype).alias("min_value"),
            _as_text(F.max(value), dtype).alias("max_value"),
            (F.max(F.char_length(value)) if dtype == "string" else F.lit(None).cast("int")).alias("max_length"),
        )

    return reduce(DataFrame.unionByName, [profile(i + 1, name, dtype) for i, (name, dtype, _) in enumerate(SALES_COLUMNS)])
