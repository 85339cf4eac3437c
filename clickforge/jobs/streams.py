"""Streaming jobs over a folder of tables: each takes ``(spark, folder)``.

The tracker table is read as a file stream (``availableNow``: consume what
is present, then stop), so a job over the table gives the same rows a
long-running stream would have written by then.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.jobs.audit import open_ledger
from clickforge.jobs.clickstream import enriched_events, load_registry
from clickforge.operators import pipeline
from clickforge.plans import audit
from clickforge.plans.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, conform
from clickforge.reports.events import partition_summary
from clickforge.session import checkpoint_root, scratch_path
from clickforge.settings import run_clock
from clickforge.sinks.writers import is_table_name
from clickforge.sources.tables import Tables, table_path
from clickforge.streaming import ingest, monitor, progress


def ingest_tracker_stream(spark: SparkSession, folder: str, out_root: str | None = None,
                          checkpoint: str | None = None, target_table: str = "lake_events.tracker_events") -> DataFrame:
    """Stream the tracker table through the transform into both sinks; returns the good events written.

    Every completed batch's progress is recorded by a listener and appended to
    the stream status table under ``<out_root>/_status``.
    """
    out_root = out_root or scratch_path(spark, "stream-out")
    checkpoint = checkpoint or f"{out_root}/_checkpoint"
    recorder = progress.ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        q = ingest.ingest_tracker_stream(spark, table_path(folder, "tracker_messages"), load_registry(spark, folder),
                                         out_root, checkpoint, as_of=run_clock(spark), target_table=target_table,
                                         query_name="ingest_tracker_messages")
        q.awaitTermination()
        # listener events arrive asynchronously; the query's own recent progress is complete once it stops,
        # and status rows are keyed by (query, run, batch), so a batch seen twice counts once
        recorder.records.extend(getattr(p, "json", None) or json.dumps(p, default=str) for p in q.recentProgress)
    finally:
        spark.streams.removeListener(recorder)
    recorder.flush(spark, f"{out_root}/_status", run_clock(spark))
    schema = pipeline.flatten_tracker_events(enriched_events(spark, folder)).schema
    return ingest.read_events(spark, out_root, schema).select(*pipeline.FLAT_COLUMNS)


def audited_stream_run(spark: SparkSession, folder: str, out_root: str | None = None,
                       ledger_path: str | None = None, config_id: int | None = None) -> DataFrame:
    """Run each active stream config with exactly one connection under the ledger.

    Opens the run, streams the connection's hub until every present message
    is consumed, stops, and closes the run as 'stopped' with the good events
    this run wrote and their first and last collector time.
    """
    t = Tables(spark, folder)
    as_of = run_clock(spark)
    out_root = out_root or scratch_path(spark, "stream-runs")
    ledger = open_ledger(spark, folder, ledger_path, "audited_stream_run")
    conns = audit.single_connection(t.load_config, t.conn_config).filter(F.col("n_connections") == 1)
    streams = t.load_config.filter((F.col("run_mode") == "stream") & (F.col("active_flag") == "y")).select(
        F.col("config_id").cast("bigint"), "environment_name", "target_table_name")
    if config_id is not None:
        streams = streams.filter(F.col("config_id") == config_id)
    eligible = streams.join(conns, ["config_id", "environment_name"], "inner").collect()
    registry = load_registry(spark, folder)
    history = ledger.frame()
    schema = pipeline.flatten_tracker_events(enriched_events(spark, folder, registry=registry)).schema.add("load_id", "string")
    started = []
    # every config's stream runs at the same time, each with its own checkpoint and output
    for cfg in eligible:
        planned = audit.plan_runs(t.load_config, history, as_of).filter(
            (F.col("config_id") == cfg["config_id"]) & (F.col("environment_name") == cfg["environment_name"]))
        opened = ledger.append(planned)
        root = f"{out_root}/config_id={cfg['config_id']}"
        checkpoint = f"{root}/_checkpoint"
        batches: list[int] = []
        target = cfg["target_table_name"]
        q = ingest.ingest_tracker_stream(
            spark, table_path(folder, "tracker_messages"), registry, root, checkpoint, as_of=as_of,
            hub_filter=(cfg["event_namespace"], cfg["event_hub"]), query_name=f"ingest_cfg{cfg['config_id']}",
            target_table=target if is_table_name(target) else None, on_batch=batches.append)
        started.append((opened, root, checkpoint, q, batches))
    closed = []
    for opened, root, checkpoint, q, batches in started:
        q.awaitTermination()
        if batches:
            # the batches of one run follow each other; their numbers end the load ids
            number = F.substring_index("load_id", "-", -1).cast("long")
            written = ingest.read_events(spark, root, schema).filter(
                F.col("load_id").startswith(ingest.query_id(spark, checkpoint)) & number.between(min(batches), max(batches)))
            stats = written.agg(F.count(F.lit(1)).alias("n"), F.min("collector_tstamp").alias("lo"),
                                F.max("collector_tstamp").alias("hi"))
        else:
            stats = spark.createDataFrame([(0, None, None)], "n bigint, lo timestamp, hi timestamp")
        closing = opened.crossJoin(stats).select(
            *[c for c in LEDGER_COLUMNS if c not in (
                "last_known_status", "final_records_processed", "first_processed_record_timestamp",
                "last_processed_record_timestamp", "update_timestamp", "version")],
            F.lit("stopped").alias("last_known_status"), F.col("n").alias("final_records_processed"),
            F.col("lo").alias("first_processed_record_timestamp"), F.col("hi").alias("last_processed_record_timestamp"),
            F.lit(as_of).cast("timestamp").alias("update_timestamp"), (F.col("version") + 1).alias("version"))
        closed.append(ledger.append(conform(closing)))
    if not closed:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    out = closed[0]
    for df in closed[1:]:
        out = out.unionByName(df)
    return out


def live_event_rate(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Good events, bad rows and users per app and minute, from a stream over the tracker table."""
    out_root = out_root or scratch_path(spark, "live-rate")
    q = monitor.live_event_rate_stream(spark, table_path(folder, "tracker_messages"), load_registry(spark, folder),
                                       out_root, f"{out_root}/_checkpoint", as_of=run_clock(spark))
    q.awaitTermination()
    return monitor.live_event_rate_view(spark, out_root)


def stream_status(spark: SparkSession, folder: str) -> DataFrame:
    """Polled progress as one status row per query run and batch (no side effects)."""
    return progress.record_stream_progress(Tables(spark, folder).progress_samples)


def record_stream_progress(spark: SparkSession, folder: str, status_table: str | None = None) -> DataFrame:
    """Polled progress turned into one status row per query run and batch.

    Batches not yet in the status table are appended to it (by default a
    folder kept for this application under the checkpoint root).
    """
    import hashlib
    import os
    status = stream_status(spark, folder)
    if status_table is None:
        digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
        status_table = os.path.join(checkpoint_root(spark), "stream-status", spark.sparkContext.applicationId, digest)
    progress.append_status(status, status_table)
    return status


def stream_throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream throughput per query and hour."""
    return progress.stream_throughput_report(stream_status(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each stream's last committed offsets trail the newest messages."""
    parts = partition_summary(Tables(spark, folder).tracker_messages)
    return progress.consumer_lag(stream_status(spark, folder), parts)


def stream_status_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of each recorded stream run that no progress poll saw."""
    return progress.stream_status_gaps(stream_status(spark, folder))
