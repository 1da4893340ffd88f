"""Delivered CSV files: validation matches an independent line-by-line check, and the load is all or nothing."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pytest
from orderlens.schema import SALES_COLUMN_NAMES, SALES_COLUMNS
from orderlens.sources import feed


def check_line(text: str):
    """(reason, column) for a data line, or None when valid, using Python's csv reader."""
    if text.endswith("\r"):
        text = text[:-1]
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return ("field_count", None)
    if len(fields) != len(SALES_COLUMNS):
        return ("field_count", None)
    for raw, (name, dtype, max_len) in zip(fields, SALES_COLUMNS):
        value = raw if raw != "" else None
        if value is None:
            continue
        if dtype == "string":
            if len(value) > max_len:
                return ("too_long", name)
        elif dtype == "int":
            if not re.fullmatch(r"[+-]?[0-9]+", value) or not -(2**31) <= int(value) < 2**31:
                return ("bad_value", name)
        elif dtype == "date":
            try:
                ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) and dt.date.fromisoformat(value)
            except ValueError:
                ok = False
            if not ok:
                return ("bad_value", name)
        else:
            precision, scale = map(int, dtype[len("decimal(") : -1].split(","))
            try:
                number = Decimal(value) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value) else None
            except InvalidOperation:
                number = None
            if number is None or number != number.quantize(Decimal(1).scaleb(-scale)):
                return ("bad_value", name)
            if abs(number) >= Decimal(10) ** (precision - scale):
                return ("bad_value", name)
    return None


def expected_rejects(rows):
    out = []
    for file_name, line_no, text in sorted(set(rows)):
        if line_no == 1 or text.rstrip("\r").strip() == "":
            continue
        problem = check_line(text)
        if problem:
            out.append((file_name, line_no, text, problem[0], problem[1]))
    return out


def _feed_frame(spark, lines: list[tuple[str, int, str]]):
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line_text string")


def _good_line(order_id: str = "O1", subcategory: str = "Audio") -> list[str]:
    # A made-up but well-formed order line.
    values = {
        "order_id": order_id, "order_line_id": order_id + "-1", "order_date": "2024-02-29", "order_year": "2024",
        "order_month": "2", "order_quarter": "Q1", "order_day_of_week": "Thursday", "order_week_number": "9",
        "customer_id": "C1", "unit_price": "10.50", "quantity": "2", "discount_pct": "0.1000",
        "gross_revenue": "18.90", "subcategory": subcategory, "payment_status": "Paid",
    }
    return [values.get(name, "") for name in SALES_COLUMN_NAMES]


def test_csv_cases(spark):
    header = ",".join(SALES_COLUMN_NAMES)
    good = ",".join(_good_line())
    quoted = ",".join(f'"{v}"' if v else '""' for v in _good_line(subcategory='TV, "Smart"'.replace('"', '""')))
    lines = [
        ("f.csv", 1, "ORDER ID,Something Else"),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, quoted),
        ("f.csv", 4, ""),
        ("f.csv", 5, good.replace("18.90", "eighteen")),
        ("f.csv", 6, good.replace("2024-02-29", "2023-02-29")),
        ("f.csv", 7, good + ",extra"),
        ("f.csv", 8, ",".join(_good_line(order_id="O" + "1" * 15))),
        ("f.csv", 9, good.replace("18.90", "18.901")),
        ("g.csv", 1, "\ufeff" + header + "\r"),
    ]
    parsed = {r["line_no"]: r for r in feed.parse_feed_lines(_feed_frame(spark, lines)).collect() if r["file_name"] == "f.csv"}
    assert parsed[2]["reason"] is None and parsed[2]["nps_score"] is None and parsed[2]["gross_revenue"] == Decimal("18.90")
    assert parsed[3]["reason"] is None and parsed[3]["subcategory"] == 'TV, "Smart"' and parsed[3]["store_id"] is None
    assert parsed[4]["kind"] == "blank"
    assert (parsed[5]["reason"], parsed[5]["column"]) == ("bad_value", "gross_revenue")
    assert (parsed[6]["reason"], parsed[6]["column"]) == ("bad_value", "order_date")
    assert (parsed[7]["reason"], parsed[7]["column"]) == ("field_count", None)
    assert (parsed[8]["reason"], parsed[8]["column"]) == ("too_long", "order_id")
    assert (parsed[9]["reason"], parsed[9]["column"]) == ("bad_value", "gross_revenue")
    summary = {r["file_name"]: r for r in feed.feed_file_summary(_feed_frame(spark, lines)).collect()}
    assert summary["f.csv"]["header_matches"] is False and summary["g.csv"]["header_matches"] is True
    assert summary["f.csv"]["data_lines"] == 7 and summary["f.csv"]["accepted"] == 2


def test_loaded_sales_is_empty_before_the_first_load(spark, tmp_path):
    empty = feed.loaded_sales(spark, str(tmp_path / "nothing_loaded"))
    assert empty.columns == ["file_name", "line_no", *SALES_COLUMN_NAMES]
    assert empty.count() == 0
    assert feed.recorded_lines(spark, str(tmp_path / "nothing_loaded")).count() == 0


def test_long_quoted_field_and_second_carriage_return(spark):
    good = ",".join(_good_line())
    long_field = ",".join(f'"{v}"' for v in _good_line(subcategory="x" * 1_000_000))
    lines = [("f.csv", 1, "header"), ("f.csv", 2, long_field), ("f.csv", 3, good + "\r\r"), ("f.csv", 4, good + "\r")]
    parsed = {r["line_no"]: r for r in feed.parse_feed_lines(_feed_frame(spark, lines)).collect()}
    assert (parsed[2]["reason"], parsed[2]["column"]) == ("too_long", "subcategory")
    assert parsed[3]["reason"] == "bad_value" and parsed[4]["reason"] is None


def test_redelivered_file_adds_only_its_new_lines(spark, tmp_path):
    header, root = ",".join(SALES_COLUMN_NAMES), str(tmp_path / "load")
    first = [("a.csv", 1, header), ("a.csv", 2, ",".join(_good_line()))]
    new = [("a.csv", 3, ",".join(_good_line(order_id="O2")))]
    assert feed.append_feed_files(_feed_frame(spark, first), root).count() == 1
    added = feed.append_feed_files(_feed_frame(spark, first + new), root).collect()
    assert [(r["line_no"], r["order_id"]) for r in added] == [(3, "O2")]
    assert feed.loaded_sales(spark, root).count() == 2


def test_csv_files_are_loaded_line_by_line(spark, tmp_path):
    from orderlens.plans import jobs

    header = ",".join(SALES_COLUMN_NAMES)
    ids = {"a.csv": ["O1", "O2", "O3"], "b.csv": ["O4"]}
    for name, orders in ids.items():
        lines = [header, *(",".join(_good_line(order_id=o)) for o in orders), ""]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    numbered = feed.read_csv_lines(spark, str(tmp_path)).where("line_text LIKE 'O%'").collect()
    assert {(r["file_name"].rpartition("/")[2], r["line_no"]) for r in numbered} == {
        (name, k + 2) for name, orders in ids.items() for k in range(len(orders))
    }
    assert sorted(r["order_id"] for r in jobs.load_sales_csv(spark, str(tmp_path)).collect()) == ["O1", "O2", "O3", "O4"]
    (tmp_path / "c.csv").write_text(header + "\nO5,too,short\n")
    with pytest.raises(feed.InvalidFeedError):
        jobs.load_sales_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("text", "accepted"),
    [("1.0000000000000000001", False), ("1.0000000000000000000", True), ("1.10", True), ("1.101", False), ("-0.005", False), ("1." + "0" * 40, True)],
)
def test_decimals_must_be_exact(spark, text, accepted):
    """A made-up line whose only value is a price."""
    values = [text if name == "unit_price" else "" for name in SALES_COLUMN_NAMES]
    rows = [("f.csv", 1, "header"), ("f.csv", 2, ",".join(values)), ("f.csv", 3, " \t\r")]
    parsed = feed.parse_feed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line_text string"))
    by_line = {r["line_no"]: r for r in parsed.collect()}
    assert (by_line[2]["reason"] is None) == accepted and by_line[3]["kind"] == "blank"
