"""Load planning and the run ledger on small made-up control tables."""

from __future__ import annotations

import datetime as dt

import pytest

from clickforge.functions.timefns import today_midnight
from clickforge.plans import audit
from clickforge.plans.ledger import LEDGER_SCHEMA, RunLedger, latest_state

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 6, 29, 1, 0, tzinfo=UTC)
MIDNIGHT = dt.datetime(2025, 6, 28, 16, 0, tzinfo=UTC)
YESTERDAY = MIDNIGHT - dt.timedelta(days=1)

CONFIG = ("config_id bigint, group_id int, environment_name string, conn_name string, active_flag string, "
          "run_mode string, run_frequency string, target_table_name string, event_struct_layout string")
CONN = ("env string, db_name string, event_namespace string, event_hub string, event_consumer_group string, "
        "event_storage_account string, event_container_name string, event_folder_location string, "
        "kv_scope string, secret_url string")


def run(run_id, config_id, env, start, end, status, version=1, created=None, updated=None, records=None):
    created = created or dt.datetime(2025, 6, 20, tzinfo=UTC)
    return (run_id, config_id, env, start, end, "t", status, None, None, records, created, updated or created, version)


@pytest.fixture(scope="module")
def tables(spark):
    configs = spark.createDataFrame([
        (1, 0, "prod", "c1", "y", "batch", "daily", "t1", "a STRING"),
        (2, 0, "prod", "c1", "y", "batch", "daily", "t2", "a STRING"),
        (3, 0, "prod", "c1", "y", "batch", "daily", "t3", "a STRING"),
        (4, 0, "prod", "c1", "Y", "batch", "daily", "t4", "a STRING"),
        (5, 1, "prod", "c1", "y", "batch", "hourly", "t5", "a STRING,"),
        (6, 1, "prod", "nope", "y", "stream", None, None, None),
        (7, 2, "Prod", "c1", None, "batch", "Daily", "", "a STRING"),
    ], CONFIG)
    conns = spark.createDataFrame([
        ("prod", "c1", "ns", "hub-a", "g2", "acct", "cont", "folder", "kv", "url"),
        ("prod", "c1", "ns", "hub-b", "g1", "acct", "cont", None, "kv", "url"),
        ("Prod", "c1", "ns", "hub-a", "g1", "acct", "cont", None, "kv", "url"),
    ], CONN)
    ledger = spark.createDataFrame([
        run(1, 1, "prod", YESTERDAY, MIDNIGHT, "failed"),
        run(4, 2, "prod", YESTERDAY, MIDNIGHT, "running"),
        run(3, 3, "dev", YESTERDAY, MIDNIGHT, "success"),
        run(2, 3, "prod", YESTERDAY - dt.timedelta(days=2), YESTERDAY - dt.timedelta(days=1), "success"),
        run(9, 5, "prod", None, None, "stopped"),
    ], LEDGER_SCHEMA)
    return configs, conns, ledger


def test_failed_today_is_done_running_is_pending_environment_ignored(tables):
    configs, _conns, ledger = tables
    pending = sorted(r["config_id"] for r in audit.pending_loads(configs, ledger, MIDNIGHT).collect())
    # 1 failed today (done), 3 has a success today in another environment (done), 4 flag 'Y', 6 stream, 7 flag null
    assert pending == [2, 5]


def test_next_load_and_explicit_override(tables):
    configs, _conns, ledger = tables
    rows = {(r["group_id"], r["environment_name"]): r for r in audit.next_load(configs, ledger, MIDNIGHT).collect()}
    assert (rows[(0, "prod")]["config_id"], rows[(0, "prod")]["code"]) == (2, "0")
    assert (rows[(1, "prod")]["config_id"], rows[(1, "prod")]["code"]) == (5, "0")
    assert (rows[(2, "Prod")]["config_id"], rows[(2, "Prod")]["code"], rows[(2, "Prod")]["message"]) == (
        None, "-99", "Nothing more to process")
    forced = audit.next_load(configs, ledger, MIDNIGHT, config_id=6).collect()
    assert {r["config_id"] for r in forced} == {6}
    with pytest.raises(audit.UnknownConfig):
        audit.next_load(configs, ledger, MIDNIGHT, config_id=99)


def test_count_group_configs_raises_for_empty_pair(tables):
    configs, _conns, _ledger = tables
    assert audit.count_group_configs(configs, 0, "prod").collect()[0]["n_configs"] == 4
    with pytest.raises(audit.ParameterError):
        audit.count_group_configs(configs, 9, "dev")


def test_plan_runs_windows(tables):
    configs, _conns, ledger = tables
    plans = {r["config_id"]: r for r in audit.plan_runs(configs, ledger, AS_OF).collect()}
    assert (plans[1]["run_id"], plans[1]["start_run_timestamp"], plans[1]["end_run_timestamp"]) == (
        2, YESTERDAY.replace(tzinfo=None), MIDNIGHT.replace(tzinfo=None))
    # success in prod ended two days ago: the window starts there and absorbs the failed day
    assert plans[3]["start_run_timestamp"] == (YESTERDAY - dt.timedelta(days=1)).replace(tzinfo=None)
    assert plans[3]["run_id"] == 3
    # no history: run 1, yesterday to today
    assert (plans[4]["run_id"], plans[4]["start_run_timestamp"]) == (1, YESTERDAY.replace(tzinfo=None))
    # non-daily: no window
    assert plans[5]["start_run_timestamp"] is None and plans[5]["end_run_timestamp"] is None
    assert all(r["last_known_status"] == "running" and r["version"] == 1 for r in plans.values())
    start, end = dt.datetime(2025, 6, 9, 16, tzinfo=UTC), dt.datetime(2025, 6, 11, 16, tzinfo=UTC)
    forced = {r["config_id"]: r for r in audit.plan_runs(configs, ledger, AS_OF, start, end, "bf").collect()}
    assert (forced[5]["start_run_timestamp"], forced[5]["target_table_name"]) == (start.replace(tzinfo=None), "bf")


def test_today_midnight_is_hong_kong():
    assert today_midnight("2025-06-29T01:00:00Z") == MIDNIGHT
    assert today_midnight("2025-06-28T15:59:59Z") == MIDNIGHT - dt.timedelta(days=1)


def test_connections_exact_and_lowest_consumer_group(tables):
    configs, conns, _ledger = tables
    resolved = audit.resolve_connections(configs, conns).collect()
    assert sorted((r["config_id"], r["event_hub"]) for r in resolved if r["config_id"] == 1) == [
        (1, "hub-a"), (1, "hub-b")]
    single = {r["config_id"]: r for r in audit.single_connection(configs, conns).collect()}
    assert (single[1]["n_connections"], single[1]["event_consumer_group"]) == (2, "g1")
    assert 6 not in single


def test_adhoc_lookup_ignores_flag(tables, spark):
    configs, conns, _ledger = tables
    req = spark.createDataFrame([("Prod", "ns", "hub-a"), ("prod", "ns", "hub-b"), ("prod", "ns", "zzz")],
                                "env string, namespace string, hub string")
    got = {r["hub"] + r["env"]: (r["config_id"], r["code"]) for r in audit.find_adhoc_config(configs, conns, req).collect()}
    assert got == {"hub-aProd": (7, "0"), "hub-bprod": (1, "0"), "zzzprod": (None, "-98")}


def test_latest_state_tie_breaks_and_lower_version_changes_nothing(spark):
    t0 = dt.datetime(2025, 6, 1, tzinfo=UTC)
    rows = [
        run(1, 1, "prod", None, None, "running", 1, t0, t0),
        run(1, 1, "prod", None, None, "success", 2, t0, t0),
        run(1, 1, "prod", None, None, "failed", 2, t0, t0),
        run(1, 1, "prod", None, None, "failed", 2, t0, t0),
        run(1, 1, "dev", None, None, "running", 1, t0, t0),
    ]
    latest = {(r["environment_name"], r["run_id"]): r for r in latest_state(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert len(latest) == 2
    assert latest[("prod", 1)]["last_known_status"] == "failed"
    more = rows + [run(1, 1, "prod", None, None, "stopped", 1, t0, t0)]
    again = {(r["environment_name"], r["run_id"]): r for r in latest_state(spark.createDataFrame(more, LEDGER_SCHEMA)).collect()}
    assert again[("prod", 1)]["last_known_status"] == "failed"


def test_ledger_append_then_high_water_mark(spark, tables, scratch):
    configs, _conns, ledger = tables
    book = RunLedger(spark, ledger, f"{scratch}/ledger")
    planned = audit.plan_runs(configs, book.frame(), AS_OF).filter("config_id = 2")
    opened = book.append(planned).collect()
    hwm = {r["config_id"]: r for r in audit.run_high_water_marks(book.frame()).collect()}
    assert hwm[2]["max_run_id"] == opened[0]["run_id"] == 5
    closing = audit.finish_run(book.frame(), 2, "prod", 5, "success", 10, None, None, AS_OF)
    book.append(closing)
    state = {r["run_id"]: r for r in latest_state(book.frame()).filter("config_id = 2").collect()}
    assert (state[5]["last_known_status"], state[5]["final_records_processed"], state[5]["version"]) == ("success", 10, 2)
    with pytest.raises(audit.UnknownConfig):
        audit.finish_run(book.frame(), 2, "prod", 77, "failed", 0, None, None, AS_OF)


def test_stuck_runs_and_coverage(spark, tables):
    configs, _conns, ledger = tables
    stuck = {r["config_id"] for r in audit.stuck_runs(ledger, AS_OF, 6.0).collect()}
    assert stuck == {2}
    gaps = {(r["config_id"], r["day"]): r["n_failed_runs"] for r in audit.load_window_coverage(configs, ledger, AS_OF).collect()}
    # config 1: only a failed run on 28 June; config 3 (prod): success 25 June, nothing after
    assert gaps[(1, dt.date(2025, 6, 28))] == 1
    assert (3, dt.date(2025, 6, 25)) not in gaps and (3, dt.date(2025, 6, 27)) in gaps


def test_integrity_codes(spark, tables):
    configs, conns, _ledger = tables
    problems = {r["config_id"]: list(r["problems"]) for r in audit.config_integrity_report(spark, configs, conns).collect()}
    assert problems[4] == ["flag_spelling", "many_connections"]
    assert problems[5] == ["bad_layout", "many_connections"]
    assert problems[6] == ["no_connection", "no_layout", "no_target"]
    assert problems[7] == ["env_spelling", "flag_null", "frequency_spelling", "no_target"]


def test_second_planning_call_gets_next_run_id(spark, small):
    from clickforge.jobs.audit import plan_scheduled_load
    first = {r["group_id"]: r for r in plan_scheduled_load(spark, small).collect() if r["code"] == "0"}
    second = {r["group_id"]: r for r in plan_scheduled_load(spark, small).collect() if r["code"] == "0"}
    assert first and set(first) == set(second)
    for g, r in first.items():
        assert second[g]["config_id"] == r["config_id"] and second[g]["run_id"] == r["run_id"] + 1


def test_scheduler_call_for_unknown_pair_raises(spark, small):
    from clickforge.jobs.audit import plan_scheduled_load
    with pytest.raises(audit.ParameterError):
        plan_scheduled_load(spark, small, group_id=9, env="dev")
