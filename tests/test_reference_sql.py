"""Each report equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from comparing import bag, duck
from orderlens.operators import (
    corrections,
    customers,
)
from orderlens.plans import jobs
from orderlens.streaming import jobs as streaming_jobs


JOB_CASES = [
    ("apply_line_changes", corrections.APPLY_LINE_CHANGES_SQL),
    ("line_state_as_of", corrections.LINE_STATE_AS_OF_SQL),
    ("latest_payment_status", corrections.LATEST_PAYMENT_STATUS_SQL),
    ("line_change_history", corrections.LINE_CHANGE_HISTORY_SQL),
    ("stream_change_windows", corrections.CHANGE_WINDOWS_SQL),
    ("stream_monthly_revenue", streaming_jobs.MONTHLY_REVENUE_SQL),
    ("stream_daily_state_revenue", streaming_jobs.DAILY_STATE_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[n for n, _ in JOB_CASES])
def test_job_matches_reference_sql(spark, small_dirs, name, sql):
    """Correction jobs and the final state of the streaming totals equal their reference SQL."""
    for source in small_dirs:
        result = getattr(jobs, name)(spark, source)
        expected = duck(source).execute(sql)
        assert result.columns == [d[0] for d in expected.description]
        assert bag(result.collect()) == bag(expected.fetchall()), source
