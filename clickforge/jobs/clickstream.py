"""Clickstream jobs over a folder of tables: the transform stages and its two outputs.

Each function takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected except the schema registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators import documents as docs_ops
from clickforge.operators import copies, envelope, fields, payload, pipeline
from clickforge.operators.registry import Registry, resolve_schemas as resolve_keys
from clickforge.functions.jsonfns import iglu_parts, strict_json
from clickforge.session import scratch_path
from clickforge.settings import DEFAULT_ETL_VERSION, run_clock
from clickforge.sources.tables import Tables


def load_registry(spark: SparkSession, folder: str) -> Registry:
    """The folder's resolved registry, as its tables are now."""
    t = Tables(spark, folder)
    return Registry.load(t.schema_repositories, t.schema_documents)


def enriched_events(spark: SparkSession, folder: str, as_of=None, v_etl: str = DEFAULT_ETL_VERSION,
                    messages: DataFrame | None = None, registry: Registry | None = None,
                    keep_empty: bool = False) -> DataFrame:
    """The shared transform over the folder's tracker messages (or ``messages``)."""
    messages = Tables(spark, folder).tracker_messages if messages is None else messages
    return pipeline.enrich(messages, registry or load_registry(spark, folder), as_of=run_clock(spark, as_of), v_etl=v_etl,
                           keep_empty=keep_empty)


def normalize_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Typed envelope, one row per distinct message."""
    return envelope.normalize_envelope(Tables(spark, folder).tracker_messages)


def collector_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Collector record per message: whole-second time, fixed constants, null request metadata."""
    return envelope.collector_fields(Tables(spark, folder).tracker_messages)


def explode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event; one failure row per unreadable message."""
    return payload.explode_payload(Tables(spark, folder).tracker_messages)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return payload.explode_events(payload.parse_payload(Tables(spark, folder).tracker_messages))


def map_tracker_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical names and types of the tracker's short keys."""
    return fields.map_tracker_fields(_events(spark, folder))


def classify_event(spark: SparkSession, folder: str) -> DataFrame:
    """Event kind and the parts of the schema that describes it."""
    return fields.classify_event(_events(spark, folder))


def derive_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Device times and the clock-skew-corrected derived time."""
    return fields.derive_timestamps(_events(spark, folder))


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Empty values as null, real text kept byte for byte."""
    return docs_ops.normalize_nulls(_events(spark, folder))


def split_page_url(spark: SparkSession, folder: str) -> DataFrame:
    """Page URL parts of page-view events."""
    return fields.split_page_url(_events(spark, folder))


def parse_schema_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every self-describing document of every readable event, URI split."""
    return docs_ops.parse_schema_keys(_events(spark, folder))


def resolve_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen registry repository and document for every schema key the events use."""
    t = Tables(spark, folder)
    parsed = payload.parse_payload(t.tracker_messages).filter(F.col("readable"))
    # one pass: per message, its payload schema and the schema of every document of every event
    doc_uris = F.flatten(F.transform(
        F.col("events"),
        lambda m: F.transform(docs_ops.documents(strict_json(m["co"]), strict_json(m["ue_pr"])),
                              lambda d: d["uri"])))
    uris = parsed.select(F.explode(F.concat(F.array(F.col("payload_schema")), doc_uris)).alias("uri"))
    p = iglu_parts(F.col("uri"))
    keys = uris.select(p["vendor"].alias("vendor"), p["name"].alias("name"), p["format"].alias("format"),
                       p["version"].alias("version"))
    return resolve_keys(keys, t.schema_repositories, t.schema_documents)


def check_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for missing, unknown-kind or mistyped tracker fields per readable event."""
    return pipeline.event_errors(enriched_events(spark, folder), "typed_codes")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Codes from checking payload, contexts and custom event against the registry."""
    return pipeline.event_errors(enriched_events(spark, folder), "registry_codes")


def split_good_bad(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: number of events, good events and bad rows."""
    return pipeline.split_good_bad(enriched_events(spark, folder, keep_empty=True))


def flatten_tracker_events(spark: SparkSession, folder: str) -> DataFrame:
    """The batch transform: one validated, typed row per good event."""
    return pipeline.flatten_tracker_events(enriched_events(spark, folder))


def format_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One bad-row record per failed event or unreadable message."""
    as_of = run_clock(spark)
    return pipeline.format_bad_rows(enriched_events(spark, folder, as_of=as_of), as_of=as_of)


def read_partition_range(spark: SparkSession, folder: str, hub: str = "wallet-app", partition: str = "0",
                         from_offset: int = -1) -> DataFrame:
    """Messages of one hub partition after a stored offset (-1: from the start)."""
    from clickforge.sources.envelope import read_partition_range as read_range
    return read_range(Tables(spark, folder).tracker_messages, hub, partition, from_offset)



def registry_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry documents with their choice and whether their rules compile."""
    from clickforge.operators.registry import registry_rule_report as report
    t = Tables(spark, folder)
    return report(spark, t.schema_repositories, t.schema_documents)


def publish_distinct_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return the event table to count from: every good event once, however often it was sent.

    ``n_copies`` says how often that was.  Events that share an id but differ in
    content all stay; ``n_same_id`` counts them.  ``out`` is a new folder.
    """
    merged, out = scratch_path(spark, "merged-events"), out or scratch_path(spark, "distinct-events")
    copies.first_copies(enriched_events(spark, folder)).write.parquet(merged)
    copies.count_same_ids(spark.read.parquet(merged)).write.parquet(out)
    return spark.read.parquet(out)
