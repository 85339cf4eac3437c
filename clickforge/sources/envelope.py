"""Sources of tracker messages: a stream, one partition's range, and the capture archive layout.

Every source yields the same envelope (namespace, hub, partition, offset,
sequence_number, enqueued_time, partition_key, body), so the shared
transform runs unchanged on a stream, a daily slice or a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType, LongType, StringType, StructField, StructType, TimestampType,
)

from clickforge.operators.envelope import MESSAGE_KEY, distinct_messages, integer_text

ENVELOPE_SCHEMA = StructType([
    StructField("namespace", StringType()),
    StructField("hub", StringType()),
    StructField("partition", StringType()),
    StructField("offset", StringType()),
    StructField("sequence_number", LongType()),
    StructField("enqueued_time", TimestampType()),
    StructField("partition_key", StringType()),
    StructField("body", BinaryType()),
])


def read_event_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Unbounded read of tracker messages landed as files (or any format with the envelope)."""
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(stream_glob(path))


def from_event_hub_records(records: DataFrame, namespace: str, hub: str) -> DataFrame:
    """The envelope of event-hub records, which name neither their namespace nor their hub."""
    return records.select(
        F.lit(namespace).alias("namespace"), F.lit(hub).alias("hub"), "partition", "offset",
        F.col("sequenceNumber").cast("bigint").alias("sequence_number"), F.col("enqueuedTime").alias("enqueued_time"),
        F.col("partitionKey").alias("partition_key"), "body")


def from_kafka_records(records: DataFrame, namespace: str) -> DataFrame:
    """The envelope of Kafka records: the topic is the hub, and the record's offset numbers the messages of a partition.

    There is no byte offset, so ``offset`` is null.
    """
    return records.select(
        F.lit(namespace).alias("namespace"), F.col("topic").alias("hub"), F.col("partition").cast("string").alias("partition"),
        F.lit(None).cast("string").alias("offset"), F.col("offset").cast("bigint").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"), F.col("key").cast("string").alias("partition_key"),
        F.col("value").alias("body"))


def land_messages(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream of messages in the envelope to files under ``out``, where every job can read them.

    Each record is written once; a new start with the same checkpoint goes on where the last one stopped.
    """
    writer = messages.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_partition_range(messages: DataFrame, hub: str, partition: str, from_offset: int = -1) -> DataFrame:
    """Distinct messages of one hub partition whose integer offset is above ``from_offset``.

    ``-1`` reads from the start.  The hub and partition filters reach the
    Parquet scan as pushed predicates.
    """
    selected = messages.filter((F.col("hub") == F.lit(hub)) & (F.col("partition") == F.lit(partition)))
    if from_offset is not None and from_offset >= 0:  # before the shuffle that finds copies
        selected = selected.filter(integer_text(F.col("offset")) > F.lit(int(from_offset)))
    elif from_offset is not None and from_offset < -1:
        raise ValueError("from_offset must be -1 (from the start) or a non-negative offset")
    typed = distinct_messages(selected).withColumn("offset", integer_text(F.col("offset")))
    return typed.select("namespace", "hub", "partition", "sequence_number", "offset",
                        "enqueued_time", "partition_key", "body")


def stream_glob(path: str) -> str:
    """A path the file stream source accepts.

    The file source reads folders (or globs); a single local file is turned
    into a glob matching exactly that file, by bracketing its last character.
    """
    import os
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
