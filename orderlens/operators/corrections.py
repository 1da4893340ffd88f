"""Later corrections to sales lines: payment, return, return-cancel and delete messages.

Messages can be re-sent (same change_id, identical row), arrive late, or name a line
that does not exist. Changes to one line are ordered by (changed_at, change_id). The
latest change of each kind is found with a plain aggregate per line (``max`` of a struct
that leads with the ordering keys), so Spark combines it map-side and never sorts a
line's history; the result joins back to the sales rows on the exact line id.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.bitmap import split_by_partner
from orderlens.schema import SALES_COLUMN_NAMES

PAYMENT = "payment"
RETURN = "return"
RETURN_CANCEL = "return_cancel"
DELETE = "delete"

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def unique_messages(changes: DataFrame) -> DataFrame:
    """One row per change_id; re-sent copies of a message are identical, so any copy will do."""
    return changes.dropDuplicates(["change_id"])


def _ordered(*payload: Column) -> Column:
    """A struct ordered by (changed_at, change_id), carrying ``payload`` after the keys."""
    return F.struct(F.col("changed_at").alias("_at"), F.col("change_id").alias("_id"), *payload)


def latest_change_aggregates() -> list[Column]:
    """Aggregates giving, per line, the last change overall, the last payment and the last return state.

    Each is a ``max`` over structs led by (changed_at, change_id), so it is order-free,
    unaffected by re-sent copies, and mergeable across batches of a stream.
    """
    kind = F.col("change_kind")
    return [
        F.max(_ordered(kind.alias("kind"))).alias("_last"),
        F.max(F.when(kind == PAYMENT, _ordered(F.col("payment_status").alias("v")))).alias("_pay"),
        F.max(
            F.when(
                kind.isin(RETURN, RETURN_CANCEL),
                _ordered(
                    F.col("return_flag").alias("flag"),
                    F.col("return_reason").alias("reason"),
                    F.col("return_value").alias("value"),
                ),
            )
        ).alias("_ret"),
    ]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per line id: the last change's kind, the last payment status, and the last return state."""
    return changes.groupBy("order_line_id").agg(*latest_change_aggregates())


def merge_latest(latest: DataFrame) -> DataFrame:
    """Combine several partial results of ``latest_changes`` (for example one per stream batch)."""
    return latest.groupBy("order_line_id").agg(
        F.max("_last").alias("_last"), F.max("_pay").alias("_pay"), F.max("_ret").alias("_ret")
    )


def apply_line_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales rows with every correction applied; the 46 columns.

    A line whose last change is a delete loses all its rows. Otherwise the last payment
    change sets the payment status, and the last return or cancel sets the return flag,
    reason and value, with net revenue recomputed as gross less the returned value.
    Changes to lines absent from the sales table are ignored. Rows that no change can
    name, such as those without a line id, bypass the join and are never shuffled.
    """
    return apply_latest(sales.select(*SALES_COLUMN_NAMES), latest_changes(changes))


def apply_latest(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply per-line latest changes (as from ``latest_changes``) to the sales rows.

    Returns the columns of ``sales``, which may be a selection of them: the line id, and gross
    revenue if it has net revenue.
    """
    latest = latest.select("order_line_id", F.col("_last")["kind"].alias("_last_kind"), "_pay", "_ret")
    named, unchanged = split_by_partner(sales, latest, "order_line_id")
    joined = named.join(latest, "order_line_id", "left").where(
        F.col("_last_kind").isNull() | (F.col("_last_kind") != DELETE)
    )
    has_pay = F.col("_pay").isNotNull()
    has_ret = F.col("_ret").isNotNull()
    replaced = {
        "payment_status": F.when(has_pay, F.col("_pay")["v"]).otherwise(F.col("payment_status")),
        "return_flag": F.when(has_ret, F.col("_ret")["flag"]).otherwise(F.col("return_flag")),
        "return_reason": F.when(has_ret, F.col("_ret")["reason"]).otherwise(F.col("return_reason")),
        "return_value": F.when(has_ret, F.col("_ret")["value"]).otherwise(F.col("return_value")),
        "net_revenue": _corrected_net_revenue(),
    }
    merged = joined.select(
        *[
            (replaced[c].cast(sales.schema[c].dataType) if c in replaced else F.col(c)).alias(c)
            for c in sales.columns
        ]
    )
    return merged.unionByName(unchanged)


def _corrected_net_revenue() -> Column:
    """Net revenue of a sales row joined with its line's latest changes."""
    corrected = F.col("gross_revenue") - F.col("_ret")["value"]
    return F.when(F.col("_ret").isNotNull(), corrected).otherwise(F.col("net_revenue"))


def monthly_revenue_restatement(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Net revenue of each stored month before and after all corrections, with the rows that changed.

    Every stored (order_year, order_month) has a row, NULLs included; a month that no
    correction touches is restated by 0. NULL revenue counts as 0 in the sums, but a row
    whose revenue turns into or from NULL is a revised one. Only months leave the join, and
    rows without a line id bypass it.
    """
    months, money = ["order_year", "order_month"], "decimal(12,2)"
    latest = latest_changes(changes).select("order_line_id", F.col("_last")["kind"].alias("_kind"), "_ret")
    keyed = sales.where(F.col("order_line_id").isNotNull()).join(latest, "order_line_id", "left")
    unkeyed = sales.where(F.col("order_line_id").isNull())
    before = F.col("net_revenue").alias("before")
    rows = keyed.select(
        *months,
        before,
        _corrected_net_revenue().cast(money).alias("after"),
        F.col("_kind").eqNullSafe(DELETE).alias("deleted"),
    ).unionByName(unkeyed.select(*months, before, F.col("net_revenue").alias("after"), F.lit(False).alias("deleted")))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)")

    revised = ~F.col("deleted") & ~F.col("before").eqNullSafe(F.col("after"))
    return (
        rows.groupBy(*months)
        .agg(
            total(F.col("before")).alias("stored_net_revenue"),
            total(F.when(~F.col("deleted"), F.col("after"))).alias("corrected_net_revenue"),
            F.count_if("deleted").alias("deleted_rows"),
            F.count_if(revised).alias("revised_rows"),
        )
        .select(
            *months,
            "stored_net_revenue",
            "corrected_net_revenue",
            (F.col("corrected_net_revenue") - F.col("stored_net_revenue")).cast("decimal(22,2)").alias("restatement"),
            "deleted_rows",
            "revised_rows",
        )
    )


def line_state_as_of(sales: DataFrame, changes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sales table as it stood at ``as_of`` (UTC): only corrections made by then are applied.

    The cut compares epoch microseconds, so it does not depend on the session time zone.
    """
    cut = int(calendar.timegm(as_of.timetuple())) * 1_000_000 + as_of.microsecond
    counted = changes.where(F.unix_micros(F.col("changed_at")) <= F.lit(cut))
    return apply_line_changes(sales, counted)


def latest_payment_status(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Current payment status per line id after every payment correction.

    The last payment message wins ('change'). Without one, the stored status stands when
    all rows of the line agree (NULL counting as a value), else NULL ('stored'). Lines
    whose last message is a delete are left out.
    """
    return payment_status_from(sales, latest_changes(changes))


def payment_status_from(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Current payment status per line id given per-line latest changes (as from ``latest_changes``)."""
    status = F.col("payment_status")
    stored = (
        sales.where(F.col("order_line_id").isNotNull())
        .groupBy("order_line_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count(status).alias("_nonnull"),
            F.min(status).alias("_lo"),
            F.max(status).alias("_hi"),
        )
    )
    agree = ((F.col("_nonnull") == F.col("_rows")) & (F.col("_lo") == F.col("_hi"))) | (F.col("_nonnull") == 0)
    latest = latest.select("order_line_id", F.col("_last")["kind"].alias("_last_kind"), "_pay")
    joined = stored.join(latest, "order_line_id", "left").where(
        F.col("_last_kind").isNull() | (F.col("_last_kind") != DELETE)
    )
    from_change = F.col("_pay").isNotNull()
    return joined.select(
        "order_line_id",
        F.when(from_change, F.col("_pay")["v"]).when(agree, F.col("_lo")).alias("payment_status"),
        F.when(from_change, F.lit("change")).otherwise(F.lit("stored")).alias("source"),
    )


def line_change_history(changes: DataFrame) -> DataFrame:
    """Each distinct message with its position in its line's history and arrival-order flags.

    ``arrived_late``: a message of the same line has a later changed_at but a smaller
    change_id. ``tied``: another message of the line has the same changed_at. Windows run
    per line over that line's messages only.
    """
    msgs = unique_messages(changes).select("order_line_id", "change_id", "change_kind", "changed_at")
    line = Window.partitionBy("order_line_id")
    by_time = line.orderBy("changed_at", "change_id")
    earlier_ids = line.orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    same_time = Window.partitionBy("order_line_id", "changed_at")
    return msgs.select(
        "order_line_id",
        "change_id",
        "change_kind",
        "changed_at",
        F.row_number().over(by_time).cast("int").alias("seq"),
        F.coalesce(F.max("changed_at").over(earlier_ids) > F.col("changed_at"), F.lit(False)).alias("arrived_late"),
        (F.count(F.lit(1)).over(same_time) > 1).alias("tied"),
    )


def orphan_line_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct messages naming a line id that no sales row holds (exact match).

    Only the ids of sales rows that a message may name are shuffled.
    """
    known, _ = split_by_partner(sales.select("order_line_id"), changes, "order_line_id")
    return unique_messages(changes).join(known, "order_line_id", "left_anti").select(
        "change_id", "order_line_id", "change_kind", "changed_at", "source_system"
    )


ORPHAN_LINE_CHANGES_SQL = """
SELECT DISTINCT ON (change_id) change_id, order_line_id, change_kind, timezone('UTC', changed_at) AS changed_at, source_system
FROM line_changes c
WHERE NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.order_line_id = c.order_line_id)
"""


def _changes_sql(where: str = "") -> str:
    """DuckDB CTEs: distinct messages and each line's last change, last payment and last return."""
    def last(kind_filter: str, name: str, cols: str) -> str:
        return (
            f"{name} AS (SELECT order_line_id, {cols} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY order_line_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM msgs {kind_filter}) "
            f"WHERE rn = 1)"
        )

    return (
        f"msgs AS (SELECT DISTINCT ON (change_id) * FROM line_changes {where}), "
        + last("", "last_any", "change_kind AS last_kind")
        + ", "
        + last("WHERE change_kind = 'payment'", "last_pay", "payment_status AS pay_status")
        + ", "
        + last(
            "WHERE change_kind IN ('return', 'return_cancel')",
            "last_ret",
            "return_flag AS ret_flag, return_reason AS ret_reason, return_value AS ret_value",
        )
    )


def _apply_sql(where: str = "") -> str:
    replaced = {
        "payment_status": "CASE WHEN p.order_line_id IS NOT NULL THEN p.pay_status ELSE s.payment_status END",
        "return_flag": "CASE WHEN r.order_line_id IS NOT NULL THEN r.ret_flag ELSE s.return_flag END",
        "return_reason": "CASE WHEN r.order_line_id IS NOT NULL THEN r.ret_reason ELSE s.return_reason END",
        "return_value": "CASE WHEN r.order_line_id IS NOT NULL THEN r.ret_value ELSE s.return_value END",
        "net_revenue": "CAST(CASE WHEN r.order_line_id IS NOT NULL THEN s.gross_revenue - r.ret_value "
        "ELSE s.net_revenue END AS DECIMAL(12,2))",
    }
    cols = ", ".join(f"{replaced[c]} AS {c}" if c in replaced else f"s.{c}" for c in SALES_COLUMN_NAMES)
    return (
        f"WITH {_changes_sql(where)} SELECT {cols} FROM retail_sales s "
        "LEFT JOIN last_any a ON s.order_line_id = a.order_line_id "
        "LEFT JOIN last_pay p ON s.order_line_id = p.order_line_id "
        "LEFT JOIN last_ret r ON s.order_line_id = r.order_line_id "
        "WHERE a.last_kind IS DISTINCT FROM 'delete'"
    )


APPLY_LINE_CHANGES_SQL = _apply_sql()

LINE_STATE_AS_OF_SQL = _apply_sql("WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'")

LATEST_PAYMENT_STATUS_SQL = f"""
WITH {_changes_sql()},
stored AS (
    SELECT order_line_id, count(*) AS n, count(payment_status) AS nn,
           min(payment_status) AS lo, max(payment_status) AS hi
    FROM retail_sales WHERE order_line_id IS NOT NULL GROUP BY order_line_id
)
SELECT st.order_line_id,
       CASE WHEN p.order_line_id IS NOT NULL THEN p.pay_status
            WHEN (nn = n AND lo = hi) OR nn = 0 THEN lo END AS payment_status,
       CASE WHEN p.order_line_id IS NOT NULL THEN 'change' ELSE 'stored' END AS source
FROM stored st
LEFT JOIN last_any a ON st.order_line_id = a.order_line_id
LEFT JOIN last_pay p ON st.order_line_id = p.order_line_id
WHERE a.last_kind IS DISTINCT FROM 'delete'
"""

LINE_CHANGE_HISTORY_SQL = """
WITH msgs AS (SELECT DISTINCT ON (change_id) order_line_id, change_id, change_kind, changed_at FROM line_changes)
SELECT order_line_id, change_id, change_kind, timezone('UTC', changed_at) AS changed_at,
       CAST(row_number() OVER (PARTITION BY order_line_id ORDER BY changed_at, change_id) AS INTEGER) AS seq,
       coalesce(max(changed_at) OVER (PARTITION BY order_line_id ORDER BY change_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > changed_at, false)
           AS arrived_late,
       count(*) OVER (PARTITION BY order_line_id, changed_at) > 1 AS tied
FROM msgs
"""

CHANGE_WINDOWS_SQL = """
WITH msgs AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
hours AS (SELECT *, timezone('UTC', to_timestamp(floor(epoch(changed_at) / 3600) * 3600)) AS window_start FROM msgs)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, source_system, change_kind,
       count(*) AS messages, count(DISTINCT order_line_id) AS lines,
       CAST(sum(return_value) AS DECIMAL(22,2)) AS returned_value,
       timezone('UTC', min(changed_at)) AS first_changed_at, timezone('UTC', max(changed_at)) AS last_changed_at
FROM hours
GROUP BY window_start, source_system, change_kind
"""
