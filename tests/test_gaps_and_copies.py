"""Gaps of a stream are filled once from the archive, copies of events merge, messages without events count."""

from __future__ import annotations

import pytest
from messages import body, frame, row, se_event

from clickforge.jobs.clickstream import load_registry
from clickforge.operators import copies, pipeline
from clickforge.operators.envelope import EVENT_KEY
from clickforge.reports.events import payload_version_mix
from clickforge.sinks.writers import append_bad_rows, append_events, read_bad_rows
from clickforge.streaming import gaps
from clickforge.streaming.ingest import bad_rows_path, events_path, read_events

ID = "6e1c2a5e-1f4b-4c0a-9a51-00000000000"


@pytest.fixture(scope="module")
def registry(spark, small):
    return load_registry(spark, small)


def write_outputs(spark, registry, messages, root, load_id):
    enriched = pipeline.enrich(messages, registry).selectExpr("*", f"'{load_id}' as load_id")
    append_events(pipeline.flatten_tracker_events(enriched).selectExpr("*", f"'{load_id}' as load_id"), events_path(root))
    append_bad_rows(pipeline.format_bad_rows(enriched, extra=("load_id",)), bad_rows_path(root))


def keys(events):
    return sorted(tuple(r) for r in events.select(*EVENT_KEY).collect())


def test_gaps_are_filled_once_also_after_a_crash(spark, registry, scratch, monkeypatch):
    mixed = body([se_event(f"{ID}1"), {"e": "se"}])  # one good and one bad event
    rows = [row(i, mixed) for i in range(1, 9)] + [row(9, b"not json"), row(10, body([])), row(11, b"not json")]
    write_outputs(spark, registry, frame(spark, rows[:4] + rows[10:]), f"{scratch}/out", "stream-0")
    archived = frame(spark, rows + rows[5:7])
    write = gaps.append_bad_rows

    def crash(*_):
        raise RuntimeError("made-up crash between the two outputs")

    monkeypatch.setattr(gaps, "append_bad_rows", crash)
    with pytest.raises(RuntimeError):
        gaps.fill_stream_gaps(spark, archived, registry, f"{scratch}/out")
    monkeypatch.setattr(gaps, "append_bad_rows", write)
    added = gaps.fill_stream_gaps(spark, archived, registry, f"{scratch}/out", target_table="shown.filled_gaps")
    assert [k[3] for k in keys(added)] == [5, 6, 7, 8] == sorted(r[3] for r in keys(spark.table("shown.filled_gaps")))
    assert gaps.fill_stream_gaps(spark, archived, registry, f"{scratch}/out").count() == 0
    write_outputs(spark, registry, frame(spark, rows), f"{scratch}/whole", "stream-0")
    for read in (read_events, lambda s, root: read_bad_rows(s, bad_rows_path(root))):
        assert keys(read(spark, f"{scratch}/out")) == keys(read(spark, f"{scratch}/whole"))


def test_copies_merge_and_shared_ids_stay(spark, registry):
    first = se_event(f"{ID}1")
    later = dict(reversed(first.items()), stm="1545190999999")  # sent again: another order and sending time
    other = se_event(f"{ID}1", se_la="another label")
    rows = [row(3, body([later])), row(1, body([first, se_event(f"{ID}2")])), row(1, body([first, se_event(f"{ID}2")])),
            row(2, body([other, first]))]
    merged = copies.count_same_ids(copies.first_copies(pipeline.enrich(frame(spark, rows), registry)))
    got = sorted((r["event_id"][-1], r["sequence_number"], r["event_index"], r["n_copies"], r["n_same_id"]) for r in merged.collect())
    assert got == [("1", 1, 0, 3, 2), ("1", 2, 0, 1, 2), ("2", 1, 1, 1, 1)]


def test_messages_without_events_are_counted(spark, registry):
    rows = [row(1, body([])), row(2, body([se_event(f"{ID}1"), {"e": "se"}])), row(3, b"{")]
    enriched = pipeline.enrich(frame(spark, rows), registry, keep_empty=True)
    counts = sorted((r["sequence_number"], r["readable"], r["n_events"], r["n_good"], r["n_bad"])
                    for r in pipeline.split_good_bad(enriched).collect())
    assert counts == [(1, True, 0, 0, 0), (2, True, 2, 1, 1), (3, False, 0, 0, 1)]
    mix = {r["payload_schema"]: tuple(r)[2:] for r in payload_version_mix(enriched).collect()}
    assert sorted(mix.values()) == [(1, 0, 0, 1), (2, 2, 1, 1)]
