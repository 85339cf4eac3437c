"""Loads and stream batches show in their target tables only when complete, and once, also after a crash."""

from __future__ import annotations

import datetime as dt
import os

import messages as m
import pytest
from pyspark.sql import functions as F

from clickforge.jobs import loads
from clickforge.jobs.audit import open_ledger
from clickforge.jobs.clickstream import load_registry
from clickforge.operators import pipeline
from clickforge.operators.envelope import EVENT_KEY
from clickforge.plans.ledger import RunLedger
from clickforge.sinks.writers import publish_loads
from clickforge.sources.capture import capture_glob, read_capture_archive
from clickforge.sources.tables import Tables
from clickforge.streaming import ingest


def test_crash_and_rerun_leave_each_event_once(spark, small, scratch, monkeypatch):
    out, ledger_path = f"{scratch}/out", f"{scratch}/ledger"
    append, calls = RunLedger.append, []

    def crash_at_close(self, rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made-up crash after the outputs were written")
        return append(self, rows)

    monkeypatch.setattr(RunLedger, "append", crash_at_close)
    with pytest.raises(RuntimeError):
        loads.daily_batch_load(spark, small, out, ledger_path, env="prod")
    ledger = open_ledger(spark, small, ledger_path, "daily_batch_load")
    schema = loads.load_schema(spark, small)
    assert spark.read.parquet(loads.events_root(out)).count() > 0
    assert loads.published_events(spark, schema, out, ledger).count() == 0
    assert loads.published_bad_rows(spark, out, ledger).count() == 0

    seen = loads.resume_broken_loads(spark, small, out, ledger_path)
    rows = seen.collect()
    assert rows and len({(r["config_id"], *(r[k] for k in EVENT_KEY)) for r in rows}) == len(rows)
    counts = {r["load_id"]: r["final_records_processed"] for r in loads.complete_loads(ledger).collect()}
    assert sum(counts.values()) == len(rows)
    # the catalog's tables hold the same rows
    tables = [r["target_table_name"] for r in loads.complete_loads(ledger).filter("final_records_processed > 0")
              .select("target_table_name").distinct().collect() if r["target_table_name"]]
    own = F.col("load_id").isin(list(counts))
    assert sum(spark.table(t).filter(own).count() for t in tables) == loads.published_events(
        spark, schema, out, ledger).filter(F.col("target_table_name").isin(tables)).count()
    assert sorted(loads.resume_broken_loads(spark, small, out, ledger_path).collect()) == sorted(rows)


def test_every_stream_batch_shows_in_the_table(spark, small, scratch):
    source = f"{scratch}/source"
    Tables(spark, small).tracker_messages.repartition(4).write.parquet(source)
    batches = []
    q = ingest.ingest_tracker_stream(spark, source, load_registry(spark, small), f"{scratch}/out", f"{scratch}/checkpoint",
                                     max_files_per_trigger=1, target_table="shown.stream_batches", on_batch=batches.append)
    q.awaitTermination()
    assert len(batches) == 4
    table = spark.table("shown.stream_batches")
    assert table.select("load_id").distinct().count() == 4
    assert table.count() == ingest.read_events(spark, f"{scratch}/out").count() > 0


def test_unpublished_partitions_stay_unseen(spark, scratch):
    rows = spark.createDataFrame([(1, "a b'c"), (2, "x=1"), (3, "unfinished")], "n int, load_id string")
    rows.write.partitionBy("load_id").parquet(f"{scratch}/t")
    for loads_shown in (["a b'c"], ["x=1"], ["x=1", "a b'c"]):
        publish_loads(spark, "shown.partitions", rows.schema, f"{scratch}/t", loads_shown)
    assert sorted(tuple(r) for r in spark.table("shown.partitions").collect()) == [(1, "a b'c"), (2, "x=1")]
    with pytest.raises(ValueError):
        publish_loads(spark, "/lake/path", rows.schema, f"{scratch}/t", ["x=1"])


def write_archive(spark, root, messages, scratch):
    """Each message as a capture file of its own, named by the second it arrived."""
    from clickforge.sources.capture import AVRO
    for i, r in enumerate(messages):
        tmp = f"{scratch}/tmp-{i}"
        spark.createDataFrame([(int(r["offset"]), r["sequence_number"], r["enqueued_time"], bytes(r["body"]))],
                              "offset bigint, sequence_number bigint, enqueued_time timestamp, body binary"
                              ).coalesce(1).write.format(AVRO).save(tmp)
        file = next(n for n in os.listdir(tmp) if n.endswith(".avro"))
        utc = r["enqueued_time"].astimezone(dt.timezone.utc)
        leaf = f"{root}/{r['namespace']}/{r['hub']}/{r['partition']}/{utc:%Y/%m/%d/%H/%M}"
        os.makedirs(leaf, exist_ok=True)
        os.rename(f"{tmp}/{file}", f"{leaf}/{utc:%S}.avro")


def test_archive_backfill_equals_hub_backfill(spark, small, scratch):
    day = dt.datetime(2025, 6, 3, 16, tzinfo=dt.timezone.utc)  # 4 June in Hong Kong
    in_day = (F.col("enqueued_time") >= F.lit(day)) & (F.col("enqueued_time") < F.lit(day + dt.timedelta(days=1)))
    hub = (F.col("namespace") == "ns-mobile-hk-1") & (F.col("hub") == "wallet-app")
    messages = Tables(spark, small).tracker_messages.filter(hub & in_day).dropDuplicates(
        ["partition", "enqueued_time"]).limit(12).collect()
    root = f"{scratch}/archive"
    write_archive(spark, root, messages, scratch)
    got = loads.backfill_from_archive(spark, small, root, dt.date(2025, 6, 1), dt.date(2025, 6, 9), out_root=f"{scratch}/a",
                                      ledger_path=f"{scratch}/ledger")
    table = spark.createDataFrame(messages, Tables(spark, small).tracker_messages.schema)
    wanted = pipeline.flatten_tracker_events(pipeline.enrich(table, load_registry(spark, small))).select(*EVENT_KEY, "event_id")
    assert sorted(got.select(*EVENT_KEY, "event_id").collect()) == sorted(wanted.collect()) != []
    # days, hubs and whole archives without files are no error
    assert loads.backfill_from_archive(spark, small, root, dt.date(2024, 1, 1), dt.date(2024, 1, 3), out_root=f"{scratch}/b",
                                       ledger_path=f"{scratch}/ledger").count() == 0
    assert read_capture_archive(spark, f"{scratch}/none", start=day, end=day).count() == 0
    assert capture_glob("r", start=day, end=day + dt.timedelta(hours=1)) == "r/*/*/*/{2025/06/02,2025/06/03}/*/*/*.avro"


def test_a_load_keeps_only_what_it_writes(spark, small):
    run = (1, "prod", 1, "ns-test", "wallet-app", dt.datetime(2019, 1, 12), dt.datetime(2019, 1, 13), "lake_events.x")
    runs = spark.createDataFrame([run], "config_id long, environment_name string, run_id int, event_namespace string, event_hub string, "
                                        "start_run_timestamp timestamp, end_run_timestamp timestamp, target_table_name string")
    sent = m.frame(spark, [m.row(1, m.body([m.se_event()])), m.row(2, b"no JSON, made up for the test")])
    good, bad, kept = loads.load_events(spark, small, runs, dt.datetime(2019, 1, 14), messages=sent)
    assert not {"_docs", "fields", "typed_codes", "registry_codes"} & set(kept.columns)
    assert [r["body"] is None for r in kept.orderBy("sequence_number").collect()] == [True, False]
    assert [r["sequence_number"] for r in good.collect()] == [1]
    assert [(r["sequence_number"], r["line"] is None) for r in bad.collect()] == [(2, False)]
    kept.unpersist()
