"""Bringing the sales table up to date while others read it: corrections alone, or the whole nightly refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderlens.operators import audits, corrections
from orderlens.schema import SALES_COLUMN_NAMES
from orderlens.sources import feed
from orderlens.sources.tables import SALES, replace_sales_table


def publish_sales(sales: DataFrame, database: str) -> DataFrame:
    """Put ``sales`` in place of ``retail_sales`` of ``database``; returns the published rows.

    The rows are stored as a table of their own, and then the view ``retail_sales`` is pointed
    at it. Readers see the old table until the new one is complete, ``sales`` may itself be
    read from the old one, and a run that fails leaves it in place. Superseded tables stay
    until their owner drops them.
    """
    spark, version = sales.sparkSession, uuid.uuid4().hex
    replace_sales_table(sales, f"{SALES}_{version}", database=database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{SALES}` AS SELECT * FROM `{database}`.`{SALES}_{version}`")
    return spark.table(f"`{database}`.`{SALES}`").select(*SALES_COLUMN_NAMES)


def correct_sales(sales: DataFrame, changes: DataFrame, database: str, root: str) -> DataFrame:
    """Publish ``sales`` with the corrections merged; changes to unknown lines are stored under ``root``.

    Running again over the published rows with the same changes gives the same rows.
    """
    corrections.orphan_line_changes(sales, changes).write.parquet(f"{root}/orphans/{uuid.uuid4().hex}")
    return publish_sales(corrections.apply_line_changes(sales, changes), database)


def refresh_sales(sales: DataFrame, lines: DataFrame, changes: DataFrame, database: str, root: str) -> DataFrame:
    """Bring ``sales`` up to date and publish it as ``retail_sales`` of ``database``; returns the published rows.

    File lines that an earlier run with the same ``root`` published are not parsed again, so
    ``sales`` must be that run's result. Lines count as taken only once the new table is
    published; if a run stops between the two, the next one adds them again and drops the
    repeats. Invalid lines, with reasons, and changes to unknown lines are stored under
    ``root``. Running again over the published rows with the same files and changes gives the
    same rows.
    """
    with feed.unloaded_lines(lines, root) as delivered:
        everything = sales.select(*SALES_COLUMN_NAMES).unionByName(delivered.select(*SALES_COLUMN_NAMES))
        corrections.orphan_line_changes(everything, changes).write.parquet(f"{root}/orphans/{uuid.uuid4().hex}")
        corrected = audits.standardize_sales_labels(corrections.apply_line_changes(everything, changes))
        return publish_sales(audits.exact_duplicate_removal(corrected), database)
