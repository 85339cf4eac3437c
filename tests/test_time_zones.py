"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickforge.jobs import audit, reports

QUERIES = [
    (reports.daily_app_event_counts, ["app_id", "day", "event_name", "n_events"]),
    (audit.load_window_coverage, ["config_id", "environment_name", "day", "n_failed_runs"]),
    (audit.plan_runs, ["config_id", "run_id", "start_run_timestamp", "end_run_timestamp"]),
    (reports.late_arrival_report, ["hub", "arrival_date", "n_events", "n_prev_day"]),
]


def snapshot(df, cols):
    exprs = [F.unix_micros(F.col(c)).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols]
    return sorted(tuple(r) for r in df.select(*exprs).collect())


@pytest.mark.parametrize("query,cols", QUERIES, ids=[q.__name__ for q, _c in QUERIES])
def test_same_result_in_another_session_time_zone(spark, small, query, cols):
    before = snapshot(query(spark, small), cols)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot(query(spark, small), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
