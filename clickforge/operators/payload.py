"""Tracker payload: body parsing and fan-out into one row per event.

A body is readable when it is valid UTF-8 JSON: an object with a string
``schema`` and an array ``data`` of objects whose values are all strings, with
no key repeated anywhere.  Readable messages become one row per event
(numbered from 0); an unreadable message becomes one failure row with a null
``event_index``.  Everything is a narrow projection: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import is_string, strict_json, vget
from clickforge.functions.timefns import truncate_seconds
from clickforge.operators.envelope import MESSAGE_KEY, distinct_messages, integer_text, utf8_text

EVENT_MAP = "array<map<string,variant>>"


def parse_payload(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct messages with ``readable``, ``payload_schema`` and ``events`` (array of string maps).

    Carries the envelope columns later stages need (offset as bigint, enqueue
    time, collector time, partition key and the raw body).  ``distinct`` says that
    ``raw`` has no message twice, which spares a shuffle of all bodies.
    """
    msgs = raw if distinct else distinct_messages(raw)
    staged = msgs.select(
        *MESSAGE_KEY,
        integer_text(F.col("offset")).alias("offset"),
        "enqueued_time",
        "partition_key",
        "body",
        strict_json(utf8_text(F.col("body"))).alias("_v"),
    )
    staged = staged.select(
        "*",
        vget(F.col("_v"), "$.data", EVENT_MAP).alias("_data"),
    )
    all_strings = F.forall(
        F.col("_data"),
        lambda m: m.isNotNull() & F.forall(F.map_values(m), lambda x: is_string(x)),
    )
    # a string at $.schema implies the body is an object, without typing the whole body
    readable = (
        F.col("_v").isNotNull()
        & is_string(vget(F.col("_v"), "$.schema"))
        & F.col("_data").isNotNull()
        & F.coalesce(all_strings, F.lit(False))
    )
    events = F.transform(
        F.col("_data"),
        lambda m: F.transform_values(m, lambda _k, x: F.try_variant_get(x, "$", "string")),
    )
    return staged.select(
        *MESSAGE_KEY,
        "offset",
        "enqueued_time",
        truncate_seconds(F.col("enqueued_time")).alias("collector_tstamp"),
        "partition_key",
        "body",
        readable.alias("readable"),
        F.when(readable, F.try_variant_get(F.col("_v"), "$.schema", "string")).alias("payload_schema"),
        F.when(readable, events).alias("events"),
    )


def explode_events(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per event of readable messages, one failure row per unreadable message.

    With ``keep_empty``, a readable message without events gives one row without an event_index.
    """
    events = F.col("events")
    if keep_empty:
        events = F.when(F.size("events") > 0, events)
    slots = F.coalesce(F.when(F.col("readable"), events), F.array(F.lit(None).cast("map<string,string>")))
    cols = [c for c in parsed.columns if c != "events"]
    exploded = parsed.select(*cols, F.posexplode(slots).alias("_pos", "fields"))
    return exploded.select(*cols, F.when(F.col("fields").isNotNull(), F.col("_pos")).cast("int").alias("event_index"), "fields")


def explode_payload(raw: DataFrame) -> DataFrame:
    """Fan messages out into events (see module docstring)."""
    return explode_events(parse_payload(raw)).select(
        *MESSAGE_KEY, "event_index", "readable", "payload_schema", "fields")
