"""The tracker transform against an independent plain-Python restatement of its rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from clickforge.jobs import clickstream as cs
from clickforge.operators import pipeline


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["medium", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    expected = {e["key"]: e for e in bf.run(load(folder, "tracker_messages"), load(folder, "schema_repositories"),
                                            load(folder, "schema_documents"))}
    enriched = cs.enriched_events(spark, folder)
    got = {tuple(r[:5]): r for r in enriched.select(
        "namespace", "hub", "partition", "sequence_number", "event_index", "typed_codes", "registry_codes",
        "error_codes", "readable", "payload_schema", "fields", "app_id", "user_id", "se_label",
        "derived_tstamp", "collector_tstamp", "dvce_created_tstamp", "event").collect()}
    return folder, expected, got


def test_every_event_and_unreadable_message_appears_once(case):
    _folder, expected, got = case
    assert set(got) == set(expected)


def test_error_codes_match(case):
    _folder, expected, got = case
    diffs = [(k, e["codes"], list(got[k]["error_codes"])) for k, e in expected.items()
             if list(got[k]["error_codes"]) != e["codes"]]
    assert not diffs[:5]
    typed = [k for k, e in expected.items() if e["readable"] and list(got[k]["typed_codes"]) != e["typed"]]
    checked = [k for k, e in expected.items() if e["readable"] and list(got[k]["registry_codes"]) != e["checked"]]
    assert not typed[:5] and not checked[:5]


def test_fields_kept_exactly_and_payload_schema_unescaped(case):
    _folder, expected, got = case
    for k, e in expected.items():
        if not e["readable"]:
            assert got[k]["fields"] is None
            continue
        assert dict(got[k]["fields"]) == e["fields"]
        assert got[k]["payload_schema"] == e["payload_schema"]


def test_nulls_and_text(case):
    _folder, expected, got = case
    for k, e in expected.items():
        if not e["readable"]:
            continue
        f = e["fields"]
        assert got[k]["user_id"] == (f.get("uid") or None)
        assert got[k]["app_id"] == (f.get("aid") or None)
        assert got[k]["se_label"] == (f.get("se_la") or None)


def test_timestamps(case):
    _folder, expected, got = case
    for k, e in expected.items():
        if not e["readable"]:
            continue
        collector, created, sent, derived = bf.derived(e["fields"], e["msg"]["enqueued_time"])
        row = got[k]
        assert row["collector_tstamp"].replace(tzinfo=None) == collector.replace(tzinfo=None)
        assert row["derived_tstamp"].replace(tzinfo=None) == derived.replace(tzinfo=None)
        if created is not None and abs(created.year) < 9999:
            assert row["dvce_created_tstamp"].replace(tzinfo=None) == created.replace(tzinfo=None)


def test_good_plus_bad_equals_events_plus_unreadable(spark, case):
    folder, expected, _got = case
    good = cs.flatten_tracker_events(spark, folder).count()
    bad = cs.format_bad_rows(spark, folder).count()
    assert good == sum(1 for e in expected.values() if not e["codes"])
    assert good + bad == len(expected)
    per_msg = cs.split_good_bad(spark, folder).collect()
    assert all(r["n_good"] + r["n_bad"] == r["n_events"] for r in per_msg if r["readable"])
    assert sum(r["n_good"] + r["n_bad"] for r in per_msg) == good + bad


def test_bad_rows_carry_whole_body(spark, case):
    folder, expected, _got = case
    rows = cs.format_bad_rows(spark, folder).collect()
    for r in rows:
        key = (r["namespace"], r["hub"], r["partition"], r["sequence_number"], r["event_index"])
        e = expected[key]
        assert r["line"] == bf.b64(e["msg"]["body"])
        assert list(r["error_codes"]) == e["codes"]
        assert [x["code"] for x in r["errors"]] == e["codes"]


def test_transform_is_native_and_shuffles_once(spark, medium):
    flat = cs.flatten_tracker_events(spark, medium)
    plan = flat._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert pipeline.FLAT_COLUMNS == flat.columns
