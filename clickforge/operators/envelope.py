"""Stream envelope: distinct messages, typed offsets, decoded bodies, collector record.

A message is identified by (namespace, hub, partition, sequence_number);
redelivered rows with that key are copies and count once.  Deduplication is
the one shuffle of the tracker transform and is keyed on the full message
key, so a hot producer or partition still spreads over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.timefns import truncate_seconds

MESSAGE_KEY = ["namespace", "hub", "partition", "sequence_number"]
EVENT_KEY = MESSAGE_KEY + ["event_index"]

# Integer text: optional sign, digits only, nothing around it.
INTEGER_RE = r"\A[+-]?[0-9]+\z"

# The collector this pipeline stands in for: every message comes from a hub,
# so the request metadata of an HTTP collector is always absent.
COLLECTOR_NAME = "EventHub"
COLLECTOR_PATH = "/com.snowplowanalytics.snowplow/tp2"
COLLECTOR_ENCODING = "UTF-8"
COLLECTOR_CONTENT_TYPE = "application/json"
COLLECTOR_PAYLOAD_SCHEMA = "iglu:com.snowplowanalytics.snowplow/CollectorPayload/thrift/1-0-0"


def integer_text(text: Column, type_: str = "bigint") -> Column:
    """``text`` as an integer when it is exactly an integer literal, else null."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast(type_))


def utf8_text(body: Column) -> Column:
    """Body decoded as UTF-8; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per message key; repeated deliveries are exact copies."""
    return raw.dropDuplicates(MESSAGE_KEY)


def normalize_envelope(raw: DataFrame) -> DataFrame:
    """Typed envelope: numeric offset, enqueue epoch seconds, raw and decoded body."""
    msgs = distinct_messages(raw)
    return msgs.select(
        *MESSAGE_KEY,
        integer_text(F.col("offset")).alias("offset"),
        "enqueued_time",
        F.floor(F.unix_micros("enqueued_time") / F.lit(1_000_000)).cast("bigint").alias("enqueued_epoch_s"),
        "body",
        utf8_text(F.col("body")).alias("body_text"),
        F.octet_length("body").cast("int").alias("body_bytes"),
    )


def collector_fields(raw: DataFrame) -> DataFrame:
    """The collector record a hub message stands in for, one row per message."""
    msgs = distinct_messages(raw)
    null_str = F.lit(None).cast("string")
    return msgs.select(
        *MESSAGE_KEY,
        truncate_seconds(F.col("enqueued_time")).alias("collector_tstamp"),
        F.lit(COLLECTOR_NAME).alias("collector"),
        F.lit(COLLECTOR_PATH).alias("path"),
        F.lit(COLLECTOR_ENCODING).alias("encoding"),
        F.lit(COLLECTOR_CONTENT_TYPE).alias("content_type"),
        F.lit(COLLECTOR_PAYLOAD_SCHEMA).alias("payload_schema"),
        null_str.alias("ip_address"),
        null_str.alias("user_agent"),
        null_str.alias("referer_uri"),
        null_str.alias("hostname"),
        null_str.alias("network_userid"),
        null_str.alias("query_string"),
        utf8_text(F.col("body")).alias("body_text"),
    )
