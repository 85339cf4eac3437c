"""Stream status: progress records as one row per (query, run, batch), and reports over them.

Progress comes either from polled samples (a table of progress JSON) or from
a ``StreamingQueryListener`` that records every batch as it completes, so no
batch is skipped or repeated.  Durations and offsets are kept as maps, so any
source and any number of hubs or partitions fit the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickforge.functions.timefns import local_hour

PROGRESS_SCHEMA = (
    "id string, runId string, name string, timestamp string, batchId bigint, numInputRows bigint, "
    "inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string,bigint>, "
    "sources array<struct<description:string, startOffset:string, endOffset:string, numInputRows:bigint>>")

OFFSETS = "map<string,map<string,bigint>>"
STATUS_KEY = ["query_id", "run_id", "batch_id"]


def record_stream_progress(samples: DataFrame) -> DataFrame:
    """One status row per (query id, run id, batch id) seen by at least one poll."""
    parsed = samples.select("sampled_at", F.from_json("progress_json", PROGRESS_SCHEMA).alias("p"))
    parsed = parsed.filter(F.col("p.id").isNotNull() & F.col("p.runId").isNotNull() & F.col("p.batchId").isNotNull())
    sources = F.transform(F.col("p.sources"), lambda s: F.struct(
        s["description"].alias("description"),
        F.from_json(s["startOffset"], OFFSETS).alias("start_offset"),
        F.from_json(s["endOffset"], OFFSETS).alias("end_offset"),
        s["numInputRows"].alias("num_input_rows")))
    rows = parsed.select(
        F.col("p.id").alias("query_id"), F.col("p.runId").alias("run_id"), F.col("p.batchId").alias("batch_id"),
        F.col("p.name").alias("query_name"),
        F.to_timestamp(F.col("p.timestamp")).alias("batch_timestamp"),
        F.col("p.numInputRows").alias("num_input_rows"),
        F.col("p.inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("p.processedRowsPerSecond").alias("processed_rows_per_second"),
        F.col("p.durationMs").alias("duration_ms"),
        sources.alias("sources"),
        "sampled_at")
    cols = [c for c in rows.columns if c not in STATUS_KEY + ["sampled_at"]]
    first = rows.groupBy(*STATUS_KEY).agg(
        F.min_by(F.struct(*cols), F.col("sampled_at")).alias("r"), F.min("sampled_at").alias("first_sampled_at"))
    return first.select(*STATUS_KEY, *[F.col(f"r.{c}").alias(c) for c in cols], "first_sampled_at")


def append_status(status: DataFrame, table_path: str) -> DataFrame:
    """Append status rows not yet in the status table (replay-safe); returns the new rows."""
    spark = status.sparkSession
    try:
        existing = spark.read.parquet(table_path).select(*STATUS_KEY)
        new = status.join(existing, STATUS_KEY, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        new = status
    new.write.mode("append").parquet(table_path)
    return new


def stream_throughput_report(status: DataFrame) -> DataFrame:
    """Batches, runs, rows and busy time per query and UTC hour."""
    trig = F.try_element_at("duration_ms", F.lit("triggerExecution"))
    hour = local_hour(F.col("batch_timestamp"), "UTC")
    rows = status.select("query_name", hour.alias("hour"), "run_id", "num_input_rows", trig.alias("_trig"))
    out = rows.groupBy("query_name", "hour").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.countDistinct("run_id").alias("n_runs"),
        F.sum("num_input_rows").cast("bigint").alias("rows"),
        (F.coalesce(F.sum("_trig"), F.lit(0)) / 1000.0).alias("busy_s"),
        F.max("_trig").alias("max_trigger_ms"))
    return out.select("query_name", "hour", "n_batches", "n_runs", "rows", "busy_s",
                      F.when(F.col("busy_s") > 0, F.col("rows") / F.col("busy_s")).alias("rows_per_second"),
                      "max_trigger_ms")


def consumer_lag(status: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per query and hub partition: committed end offset of its latest batch versus the newest message."""
    latest = status.groupBy("query_name").agg(
        F.max_by(F.struct("batch_id", "sources"), F.struct("batch_timestamp", "batch_id")).alias("b"))
    offsets = latest.select("query_name", F.col("b.batch_id").alias("batch_id"),
                            F.explode("b.sources").alias("s"))
    hubs = offsets.select("query_name", "batch_id", F.explode("s.end_offset").alias("hub", "parts"))
    parts = hubs.select("query_name", "batch_id", "hub", F.explode("parts").alias("partition", "committed"))
    committed = parts.groupBy("query_name", "hub", "partition").agg(
        F.max("batch_id").alias("batch_id"), F.max("committed").alias("committed"))
    newest = partitions.groupBy("hub", "partition").agg(F.max("last_sequence_number").alias("latest"))
    out = committed.join(newest, ["hub", "partition"], "left")
    return out.select("query_name", "hub", "partition", "batch_id", "committed", "latest",
                      (F.col("latest") - F.col("committed")).alias("lag"))


def stream_status_gaps(status: DataFrame) -> DataFrame:
    """Batches of each stream run that no status row covers, between its first and last recorded batch.

    Polling every minute misses batches that finish faster; the gaps show how
    much of a run's history the status table lacks.
    """
    runs = status.groupBy("query_id", "run_id").agg(
        F.first("query_name").alias("query_name"), F.min("batch_id").alias("_lo"), F.max("batch_id").alias("_hi"),
        F.count(F.lit(1)).alias("n_recorded"))
    expected = runs.select("query_id", "run_id", "query_name", "n_recorded",
                           F.explode(F.sequence("_lo", "_hi")).alias("batch_id"))
    seen = status.select("query_id", "run_id", "batch_id")
    missing = expected.join(seen, ["query_id", "run_id", "batch_id"], "left_anti")
    return missing.select("query_id", "run_id", "query_name", "batch_id")


class ProgressRecorder(StreamingQueryListener):
    """Keeps the JSON of every completed batch's progress, to be written with ``flush``."""

    def __init__(self):
        self.records: list[str] = []

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.records.append(event.progress.json)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def flush(self, spark: SparkSession, table_path: str, sampled_at) -> DataFrame:
        """Append the recorded batches to the status table and forget them."""
        taken, self.records = self.records, []
        samples = spark.createDataFrame(
            [(sampled_at, None, r) for r in taken], "sampled_at timestamp, query_name string, progress_json string")
        return append_status(record_stream_progress(samples), table_path)
