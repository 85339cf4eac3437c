"""Structured Streaming ingestion of tracker messages.

``readStream`` -> message-key deduplication (state in the checkpoint, so a
message redelivered in a later micro-batch counts once) -> ``foreachBatch``
running the shared transform and writing both sinks.  Each micro-batch
writes under ``load_id = <query id>-<batch id>`` with dynamic partition
overwrite, so a retried batch replaces its own output, and a new checkpoint
(new query id) never overwrites an older one's output.  The stream keeps no
state beyond source offsets and the set of message keys already seen.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickforge.operators import pipeline
from clickforge.operators.envelope import MESSAGE_KEY
from clickforge.operators.registry import Registry
from clickforge.sinks.writers import append_bad_rows, append_events, publish_loads
from clickforge.sources.envelope import read_event_stream


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The stream's id, kept in its checkpoint (stable across restarts of the same checkpoint)."""
    first = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()
    return json.loads(first[0])["id"]


def events_path(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/events"


def bad_rows_path(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/bad_rows"


def batch_writer(registry: Registry, out_root: str, checkpoint: str, as_of, v_etl: str,
                 target_table: str | None = None, on_batch: Callable[[int], None] | None = None):
    """The ``foreachBatch`` function: transform one micro-batch, write both outputs, then show them in the target table.

    The stream has dropped repeated messages.  ``on_batch`` is called with the id of each batch once it is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}"
        enriched = pipeline.for_outputs(pipeline.enrich(batch, registry, as_of=as_of, v_etl=v_etl, distinct=True)).persist()
        try:
            good = pipeline.flatten_tracker_events(enriched).withColumn("load_id", F.lit(load_id))
            bad = pipeline.format_bad_rows(enriched, as_of=as_of).withColumn("load_id", F.lit(load_id))
            append_events(good, events_path(out_root))
            append_bad_rows(bad, bad_rows_path(out_root))
        finally:
            enriched.unpersist()
        if target_table:
            publish_loads(batch.sparkSession, target_table, good.schema, events_path(out_root), [load_id],
                          database_root=f"{out_root.rstrip('/')}/catalog")
        if on_batch:
            on_batch(batch_id)

    return write


def ingest_tracker_stream(spark: SparkSession, source: str, registry: Registry, out_root: str, checkpoint: str,
                          as_of=None, v_etl: str = pipeline.DEFAULT_ETL_VERSION, available_now: bool = True,
                          processing_time: str | None = None, max_files_per_trigger: int | None = None,
                          hub_filter: tuple[str, str] | None = None, target_table: str | None = None,
                          query_name: str | None = None,
                          on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the ingestion stream; returns the running query.

    ``available_now`` consumes what is present and stops (backfills, tests);
    otherwise the stream runs on the default or ``processing_time`` trigger.
    ``hub_filter`` restricts the stream to one (namespace, hub).
    """
    stream = read_event_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    if hub_filter is not None:
        stream = stream.filter((F.col("namespace") == hub_filter[0]) & (F.col("hub") == hub_filter[1]))
    deduped = stream.dropDuplicates(MESSAGE_KEY)
    writer = deduped.writeStream.foreachBatch(
        batch_writer(registry, out_root, checkpoint, as_of, v_etl, target_table, on_batch)).option(
        "checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_events(spark: SparkSession, out_root: str, schema=None) -> DataFrame:
    """Good events written by the stream (all loads)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(events_path(out_root))
