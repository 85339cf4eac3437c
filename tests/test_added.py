"""Queries added beyond the pipeline's own outputs: status gaps and the registry rule report."""

from __future__ import annotations

import datetime as dt
import json

from clickforge.operators.registry import registry_rule_report
from clickforge.streaming.progress import record_stream_progress, stream_status_gaps


def progress(qid, run, batch, name="q"):
    # made-up progress records in the shape Structured Streaming reports
    return json.dumps({"id": qid, "runId": run, "name": name, "timestamp": "2025-06-01T00:00:00.000Z",
                       "batchId": batch, "numInputRows": 5, "durationMs": {"triggerExecution": 1000},
                       "sources": [{"description": "s", "startOffset": None,
                                    "endOffset": json.dumps({"hub": {"0": batch}}), "numInputRows": 5}]})


def test_status_gaps(spark):
    t = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(t, "q", progress("a", "r1", b)) for b in (0, 1, 4, 4, 6)] + [(t, "q", progress("a", "r2", 0))] + [
        (t, "q", None), (t, "q", "{broken")]
    samples = spark.createDataFrame(rows, "sampled_at timestamp, query_name string, progress_json string")
    status = record_stream_progress(samples)
    assert status.count() == 5
    gaps = sorted((r["run_id"], r["batch_id"]) for r in stream_status_gaps(status).collect())
    assert gaps == [("r1", 2), ("r1", 3), ("r1", 5)]


def test_registry_rule_report(spark):
    repos = spark.createDataFrame([("main", 0, ["com.acme"], "u"), ("spare", 1, None, "u")],
                                  "name string, priority int, vendor_prefixes array<string>, uri string")
    docs = spark.createDataFrame([
        ("main", "com.acme", "a", "jsonschema", "1-0-0", json.dumps({"type": "object"})),
        ("spare", "com.acme", "a", "jsonschema", "1-0-0", json.dumps({"type": "object"})),
        ("spare", "com.acme", "b", "jsonschema", "1-0-0", json.dumps({"type": "object", "format": "date"})),
        ("gone", "com.acme", "c", "jsonschema", "1-0-0", json.dumps({"type": "object"})),
    ], "repository string, vendor string, name string, format string, version string, schema_json string")
    got = {(r["repository"], r["name"]): r for r in registry_rule_report(spark, repos, docs).collect()}
    assert got[("main", "a")]["chosen"] and not got[("spare", "a")]["chosen"]
    assert got[("spare", "b")]["compiles"] is False and "format" in got[("spare", "b")]["problem"]
    assert got[("gone", "c")]["repository_listed"] is False and not got[("gone", "c")]["chosen"]
