"""Edge cases of the tracker transform on small made-up messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import messages as m
from clickforge.jobs.clickstream import load_registry
from clickforge.operators import payload, pipeline


@pytest.fixture(scope="module")
def registry(spark, small):
    return load_registry(spark, small)


def enrich(spark, registry, rows):
    return pipeline.enrich(m.frame(spark, rows), registry, as_of="2025-06-29T01:00:00Z")


def by_key(df):
    return {(r["sequence_number"], r["event_index"]): r for r in df.collect()}


def test_golden_timestamps_and_struct_event(spark, registry):
    out = by_key(enrich(spark, registry, [m.row(1, m.body([m.se_event()]))]))
    r = out[(1, 0)]
    assert r["dvce_created_tstamp"] == dt.datetime(2018, 12, 19, 3, 41, 40, 547000)
    assert r["dvce_sent_tstamp"] == dt.datetime(2018, 12, 19, 3, 41, 41, 404000)
    assert r["collector_tstamp"] == dt.datetime(2019, 1, 12, 5, 54, 49)
    assert r["derived_tstamp"] == dt.datetime(2019, 1, 12, 5, 54, 48, 143000)
    assert (r["event"], r["event_vendor"], r["event_name"], r["event_format"], r["event_version"]) == (
        "struct", "com.google.analytics", "event", "jsonschema", "1-0-0")
    assert list(r["error_codes"]) == []


def test_five_events_fan_out_and_unknown_vendor_fails_only_its_event(spark, registry):
    events = [m.se_event(eid=f"6e1c2a5e-1f4b-4c0a-9a51-00000000000{i}") for i in range(4)]
    misspelt = json.dumps({"schema": m.UNSTRUCT, "data": {
        "schema": "iglu:com.exmaple.snowplowanalytics.snowplow/screen_view/jsonschema/1-0-0",
        "data": {"id": "x", "name": "x"}}})
    events.append(m.se_event(eid="6e1c2a5e-1f4b-4c0a-9a51-000000000009", e="ue", ue_pr=misspelt))
    out = by_key(enrich(spark, registry, [m.row(1, m.body(events))]))
    assert len(out) == 5
    assert [list(out[(1, i)]["error_codes"]) for i in range(4)] == [[]] * 4
    assert list(out[(1, 4)]["error_codes"]) == ["schema_unknown"]


@pytest.mark.parametrize("raw", [
    b"", b"not json", b'{"schema": "x", "data": [{"e": "se"}', b"\xc3\x28",
    b'{"schema": "s", "schema": "s", "data": []}', b'{"schema": "s", "data": [{"e": 1}]}',
    b'{"schema": 5, "data": []}', b'[1, 2]', b'{"schema": "s", "data": [{"e": null}]}',
])
def test_unreadable_bodies_give_one_failure(spark, registry, raw):
    out = by_key(enrich(spark, registry, [m.row(1, raw)]))
    assert list(out) == [(1, None)]
    assert list(out[(1, None)]["error_codes"]) == ["body_unreadable"]


def test_empty_data_array_gives_no_rows(spark, registry):
    assert enrich(spark, registry, [m.row(1, m.body([]))]).count() == 0


def test_text_preserved_and_empty_ids_null(spark, registry):
    label = "null\ttab\u0001ctrl 中文 مرحبا 😀"
    ev = m.se_event(se_la=label, uid="", duid="")
    out = by_key(enrich(spark, registry, [m.row(1, m.body([ev]))]))
    r = out[(1, 0)]
    assert r["se_label"] == label
    assert r["user_id"] is None and r["domain_userid"] is None
    assert list(r["error_codes"]) == []


def test_escaped_slashes_and_context_order_do_not_matter(spark, registry):
    plain = m.body([m.se_event()])
    escaped = plain.replace(b"/", b"\\\\/").replace(b'\\\\/', b"\\/")
    reordered = m.body([m.se_event(co=m.contexts(m.mobile_ctx(), m.session_ctx()))])
    out = by_key(enrich(spark, registry, [m.row(1, plain), m.row(2, escaped), m.row(3, reordered)]))
    assert out[(2, 0)]["payload_schema"] == out[(1, 0)]["payload_schema"] == m.PAYLOAD
    assert [list(out[(s, 0)]["error_codes"]) for s in (1, 2, 3)] == [[], [], []]


def test_previous_session_null_is_valid_and_string_index_is_not(spark, registry):
    ok = m.se_event(co=m.contexts(m.session_ctx(previous=None)))
    bad_index = m.se_event(co=m.contexts({**m.session_ctx(), "data": {**m.session_ctx()["data"], "sessionIndex": "7"}}))
    out = by_key(enrich(spark, registry, [m.row(1, m.body([ok])), m.row(2, m.body([bad_index]))]))
    assert list(out[(1, 0)]["error_codes"]) == []
    assert list(out[(2, 0)]["error_codes"]) == ["schema_invalid"]


def test_typed_field_faults(spark, registry):
    cases = {
        1: (m.se_event(dtm="17.5e11"), ["field_type"]),
        2: (m.se_event(se_va="N/A"), ["field_type"]),
        3: (m.se_event(res="750*1334"), ["field_type"]),
        4: (m.se_event(eid="not-a-uuid"), ["event_id"]),
        5: (m.se_event(e="xx"), ["event_type"]),
        6: (m.se_event(se_ca=""), ["struct_fields"]),
        7: (m.se_event(f_pdf="2"), ["field_type"]),
        8: (m.se_event(se_va="1e3", res="1242x2208"), []),
    }
    out = by_key(enrich(spark, registry, [m.row(s, m.body([ev])) for s, (ev, _c) in cases.items()]))
    assert {s: list(out[(s, 0)]["typed_codes"]) for s in cases} == {s: c for s, (_e, c) in cases.items()}


def test_malformed_contexts_and_missing_custom_event(spark, registry):
    cut = m.se_event(co=m.contexts(m.session_ctx())[:-5])
    ue_without = m.se_event(e="ue")
    out = by_key(enrich(spark, registry, [m.row(1, m.body([cut])), m.row(2, m.body([ue_without]))]))
    assert list(out[(1, 0)]["registry_codes"]) == ["contexts"]
    assert list(out[(2, 0)]["registry_codes"]) == ["custom_event"]


def test_repeated_rows_count_once_and_same_eid_in_two_messages_kept(spark, registry):
    b = m.body([m.se_event()])
    rows = [m.row(1, b), m.row(1, b), m.row(2, b)]
    flat = pipeline.flatten_tracker_events(enrich(spark, registry, rows))
    assert sorted(r["sequence_number"] for r in flat.collect()) == [1, 2]


def test_explode_payload_numbers_events_from_zero(spark):
    rows = [m.row(1, m.body([{"e": "se"}, {"e": "pv"}])), m.row(2, b"junk")]
    out = payload.explode_payload(m.frame(spark, rows)).orderBy("sequence_number", "event_index").collect()
    assert [(r["sequence_number"], r["event_index"], r["readable"]) for r in out] == [
        (1, 0, True), (1, 1, True), (2, None, False)]
    assert out[2]["payload_schema"] is None and out[2]["fields"] is None
