"""Events that trackers or producers sent more than once, told apart from different events that share an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.operators.envelope import EVENT_KEY
from clickforge.operators.pipeline import FLAT_COLUMNS, counted

SENDING_TIME = "stm"  # differs between copies of one event


def content_digest(fields: Column) -> Column:
    """Digest of an event's fields as sent, in any order, without the time of sending."""
    entries = F.array_sort(F.map_entries(F.map_filter(fields, lambda key, _: key != SENDING_TIME)))
    return F.sha2(F.to_json(entries), 256)


def first_copies(enriched: DataFrame) -> DataFrame:
    """Good events with copies merged: the columns of the earliest copy, and ``n_copies``."""
    good = counted(enriched).filter(F.col("is_good"))
    order = F.struct("collector_tstamp", *EVENT_KEY)
    merged = good.groupBy("event_id", content_digest(F.col("fields")).alias("content")).agg(
        F.min_by(F.struct(*FLAT_COLUMNS), order).alias("first"), F.count("*").alias("n_copies"))
    return merged.select("first.*", "n_copies")


def count_same_ids(events: DataFrame) -> DataFrame:
    """Add ``n_same_id``: how many of ``events`` carry the same event_id."""
    return events.join(events.groupBy("event_id").agg(F.count("*").alias("n_same_id")), "event_id").select(
        *events.columns, "n_same_id")
