"""Replay of stored bad rows after the registry changes.

A bad row carries its whole original message (base64), its key, offset and
collector time.  Replay rebuilds the messages from the bad rows, runs the
shared transform with the new registry, and keeps only the events whose own
bad row is being replayed and that now pass; events that were good the
first time are never emitted again.  Whole-message failures never replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.operators import pipeline
from clickforge.operators.envelope import EVENT_KEY, MESSAGE_KEY
from clickforge.operators.registry import Registry


def messages_from_bad_rows(bad_rows: DataFrame) -> DataFrame:
    """One tracker message per distinct key among replayable bad rows."""
    rows = bad_rows.filter(F.col("event_index").isNotNull())
    msgs = rows.select(
        *MESSAGE_KEY, F.col("offset").cast("string").alias("offset"),
        F.col("collector_tstamp").alias("enqueued_time"),
        F.lit(None).cast("string").alias("partition_key"),
        F.unbase64("line").alias("body"))
    return msgs.dropDuplicates(MESSAGE_KEY)


def replay_bad_rows(bad_rows: DataFrame, registry: Registry, as_of=None,
                    v_etl: str = pipeline.DEFAULT_ETL_VERSION) -> DataFrame:
    """Events of replayable bad rows that pass with ``registry``, as flattened good events."""
    enriched = pipeline.enrich(messages_from_bad_rows(bad_rows), registry, as_of=as_of, v_etl=v_etl)
    wanted = bad_rows.filter(F.col("event_index").isNotNull()).select(*EVENT_KEY).distinct()
    good = enriched.filter(F.col("is_good")).join(wanted, EVENT_KEY, "left_semi")
    return good.select(*pipeline.FLAT_COLUMNS)


def write_replay(replayed: DataFrame, bad_rows: DataFrame, out_root: str, load_id: str) -> DataFrame:
    """Append replayed events under ``load_id`` and record which bad rows were replayed.

    Both writes replace the partition of ``load_id``, so running a replay
    again under the same id changes nothing.  Returns the events written.
    The marks are taken from these, so that the replay runs once.
    """
    from clickforge.sinks.writers import append_events, write_partitioned
    root = out_root.rstrip("/")
    append_events(replayed.withColumn("load_id", F.lit(load_id)), f"{root}/events")
    written = replayed.sparkSession.read.schema(replayed.schema.add("load_id", "string")).parquet(f"{root}/events").filter(
        F.col("load_id") == load_id).drop("load_id")
    marks = bad_rows.join(written.select(*EVENT_KEY), EVENT_KEY, "left_semi").select(
        *EVENT_KEY, F.lit(load_id).alias("load_id"))
    write_partitioned(marks, f"{root}/replayed", ["load_id"])
    return written
