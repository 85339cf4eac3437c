"""Structured Streaming ingestion: stream equals batch, restarts and retries add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickforge.jobs.clickstream import load_registry
from clickforge.operators import pipeline
from clickforge.sources.tables import Tables
from clickforge.streaming import ingest, monitor

AS_OF = "2025-06-29T01:00:00Z"


def land(spark, small, folder):
    """Split the sample table into three landing files; copies of one message go into two of them."""
    msgs = Tables(spark, small).tracker_messages.withColumn("_b", F.abs(F.hash("sequence_number", "hub")) % 3)
    for b in range(3):
        part = msgs.filter(F.col("_b") == b).drop("_b")
        if b == 2:
            part = part.unionByName(msgs.filter(F.col("_b") == 0).drop("_b").limit(5))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{b}"))
    return [os.path.join(folder, f"batch{b}") for b in range(3)]


def copy_into(src_dir, landing):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_dir, name), os.path.join(landing, os.path.basename(src_dir) + "-" + name))


def batch_result(spark, small):
    enriched = pipeline.enrich(Tables(spark, small).tracker_messages, load_registry(spark, small), as_of=AS_OF)
    return pipeline.flatten_tracker_events(enriched), pipeline.format_bad_rows(enriched, as_of=AS_OF)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_with_restart_equals_batch(spark, small, scratch):
    parts = land(spark, small, f"{scratch}/parts")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    registry = load_registry(spark, small)
    copy_into(parts[0], landing)
    ingest.ingest_tracker_stream(spark, landing, registry, out, ckpt, as_of=AS_OF).awaitTermination()
    copy_into(parts[1], landing)
    copy_into(parts[2], landing)
    q = ingest.ingest_tracker_stream(spark, landing, registry, out, ckpt, as_of=AS_OF, max_files_per_trigger=1)
    q.awaitTermination()
    good, bad = batch_result(spark, small)
    streamed = spark.read.parquet(ingest.events_path(out))
    assert rows(streamed, pipeline.FLAT_COLUMNS) == rows(good, pipeline.FLAT_COLUMNS)
    bad_lines = spark.read.text(ingest.bad_rows_path(out))
    assert bad_lines.count() == bad.count()


def test_retried_batch_replaces_its_output(spark, small, scratch):
    registry = load_registry(spark, small)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(ckpt)
    with open(os.path.join(ckpt, "metadata"), "w") as f:
        f.write('{"id":"00000000-0000-0000-0000-000000000001"}\n')
    write = ingest.batch_writer(registry, out, ckpt, AS_OF, pipeline.DEFAULT_ETL_VERSION)
    batch = Tables(spark, small).tracker_messages
    write(batch, 0)
    first = spark.read.parquet(ingest.events_path(out)).count()
    write(batch, 0)
    assert spark.read.parquet(ingest.events_path(out)).count() == first
    write(batch, 1)
    assert spark.read.parquet(ingest.events_path(out)).count() == 2 * first


def test_live_rate_counts_every_event_once(spark, small, scratch):
    registry = load_registry(spark, small)
    out = f"{scratch}/live"
    monitor.live_event_rate_stream(spark, f"{small}/tracker_messages.parquet", registry, out,
                                   f"{out}/_ckpt", as_of=AS_OF).awaitTermination()
    view = monitor.live_event_rate_view(spark, out)
    good, bad = batch_result(spark, small)
    totals = view.agg(F.sum("n_events"), F.sum("n_bad_rows")).collect()[0]
    assert (totals[0], totals[1]) == (good.count(), bad.count())
    assert view.groupBy("app_id", "window_start").count().filter("count > 1").count() == 0


def test_stream_job_records_every_batch(spark, small, scratch):
    from clickforge.jobs.streams import ingest_tracker_stream
    out = f"{scratch}/job"
    events = ingest_tracker_stream(spark, small, out_root=out)
    assert events.count() > 0
    status = spark.read.parquet(f"{out}/_status").collect()
    assert status and len({(r["query_id"], r["run_id"], r["batch_id"]) for r in status}) == len(status)
    assert sum(r["num_input_rows"] for r in status) == Tables(spark, small).tracker_messages.count()


def test_streams_keep_only_what_their_outputs_need(spark, small):
    enriched = pipeline.enrich(Tables(spark, small).tracker_messages, load_registry(spark, small), distinct=True)
    assert "Exchange" not in enriched._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in enriched._jdf.queryExecution().sparkPlan().toString()
    assert monitor.rated_rows(enriched).columns == ["app_id", "window_start", "is_good", "user_id"]
    kept = pipeline.for_outputs(enriched)
    assert not {"fields", "_docs"} & set(kept.columns)
    assert kept.filter("is_good").count() > 0 == kept.filter("is_good and body is not null").count()
    assert kept.filter("not is_good and body is null").count() == 0
