"""The shared tracker transform: messages in, validated events and bad rows out.

``enrich`` runs every stage as native expressions: deduplicate messages (the
only shuffle), parse each body once, fan out events, map and type fields,
parse contexts and the custom event once, and compute all error codes.
Stream micro-batches, daily loads, backfills and reports all call it, so
they agree row for row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import vget
from clickforge.operators.documents import documents, parsed_wrappers
from clickforge.operators.envelope import EVENT_KEY, MESSAGE_KEY, COLLECTOR_NAME
from clickforge.operators.fields import (
    classify_columns, event_kind, mapped_columns, timestamp_columns,
)
from clickforge.functions.jsonfns import vstring
from clickforge.operators.payload import explode_events, parse_payload
from clickforge.operators.registry import Registry
from clickforge.operators.validation import error_structs, registry_codes, typed_field_codes

DEFAULT_ETL_VERSION = "spark-etl-1.0.0"

# Columns of a flattened good event, in output order.
FLAT_COLUMNS = [
    "namespace", "hub", "partition", "sequence_number", "event_index", "event_id", "app_id",
    "platform", "event", "event_vendor", "event_name", "event_format", "event_version",
    "name_tracker", "v_tracker", "v_collector", "v_etl", "etl_tstamp", "user_id", "domain_userid",
    "br_lang", "os_timezone", "collector_tstamp", "dvce_created_tstamp", "dvce_sent_tstamp",
    "derived_tstamp", "se_category", "se_action", "se_label", "se_property", "se_value",
    "page_url", "page_title", "page_referrer", "domain_sessionid", "domain_sessionidx",
    "user_fingerprint", "doc_charset", "dvce_screenwidth", "dvce_screenheight", "br_viewwidth",
    "br_viewheight", "doc_width", "doc_height",
]


def stamp_etl(as_of=None, v_etl: str = DEFAULT_ETL_VERSION) -> list:
    """Collector name, pipeline version and processing time columns (the clock is a parameter)."""
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return [F.lit(COLLECTOR_NAME).alias("v_collector"), F.lit(v_etl).alias("v_etl"), as_of_col.alias("etl_tstamp")]


def enrich(raw: DataFrame, registry: Registry, as_of=None, v_etl: str = DEFAULT_ETL_VERSION,
           keep_empty: bool = False, distinct: bool = False) -> DataFrame:
    """All per-event columns: envelope, mapped fields, kind, times, documents and error codes.

    Unreadable messages appear once with ``event_index`` null and the single
    code ``body_unreadable``.  Only for ``message_counts``, ``keep_empty`` also
    keeps a row for each readable message without events.  ``distinct`` says that
    ``raw`` has no message twice.
    """
    events = explode_events(parse_payload(raw, distinct), keep_empty)
    base = [c for c in events.columns]
    staged = events.select(*base, *parsed_wrappers(), event_kind().alias("_kind"))
    staged = staged.select(
        "*",
        documents(F.col("_co"), F.col("_ue")).alias("_docs"),
        vstring(vget(F.col("_ue"), "$.data"), "$.schema").alias("_ue_uri"),
    )
    typed = F.when(F.col("readable"), typed_field_codes())
    checked = F.when(F.col("readable"), registry_codes(registry))
    all_codes = F.when(
        F.col("readable"),
        F.array_sort(F.array_distinct(F.concat(typed, checked))),
    ).otherwise(F.array(F.lit("body_unreadable")))
    return staged.select(
        *base, "_docs",
        *mapped_columns(),
        *classify_columns(F.col("_kind"), F.col("_ue_uri")),
        *timestamp_columns(F.col("collector_tstamp")),
        *stamp_etl(as_of, v_etl),
        typed.alias("typed_codes"),
        checked.alias("registry_codes"),
        all_codes.alias("error_codes"),
    ).withColumn("is_good", F.col("readable") & (F.size("error_codes") == 0))


def counted(enriched: DataFrame) -> DataFrame:
    """``enriched`` with observed counts of rows, good events and unreadable messages.

    Besides reporting counts at no extra pass, the observation point keeps
    Catalyst from pushing a good/bad filter below the projection that parses
    bodies and documents, which would otherwise evaluate that parsing twice.
    """
    name = f"tracker_rows_{uuid.uuid4().hex[:12]}"
    return enriched.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("is_good").cast("long")).alias("good"),
        F.sum((~F.col("readable")).cast("long")).alias("unreadable"),
    )


def for_outputs(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns that good events and bad rows are made of, to keep while both are written.

    The body goes with bad rows only; parsed fields and documents, several times its size, are left out.
    ``extra`` names columns to carry along.
    """
    body = F.when(~F.col("is_good"), F.col("body")).alias("body")
    return enriched.select(*FLAT_COLUMNS, "offset", body, "readable", "error_codes", "is_good", *extra)


def good_events(enriched: DataFrame) -> DataFrame:
    """Good events with the flat columns and the document array (``_docs``) for shredding."""
    return counted(enriched).filter(F.col("is_good")).select(*FLAT_COLUMNS, "_docs", "fields", "enqueued_time")


def flatten_tracker_events(enriched: DataFrame) -> DataFrame:
    """One typed row per good event, in the canonical flat column order."""
    return counted(enriched).filter(F.col("is_good")).select(*FLAT_COLUMNS)


def format_bad_rows(enriched: DataFrame, as_of=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One record per failed event or unreadable message with the whole body in base64.

    ``extra`` names columns to carry along (such as the run a load writes for).
    """
    bad = counted(enriched).filter(~F.col("is_good"))
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return bad.select(
        *MESSAGE_KEY, "event_index", "offset",
        F.translate(F.base64("body"), "\r\n", "").alias("line"),
        F.col("error_codes"),
        error_structs(F.col("error_codes")).alias("errors"),
        as_of_col.alias("failure_tstamp"),
        "collector_tstamp",
        *extra,
    )


def message_counts() -> list:
    """Per row of ``enrich`` with ``keep_empty``: events, good events and bad rows it stands for."""
    is_event = F.col("event_index").isNotNull()
    return [is_event.cast("int").alias("_ev"), (is_event & F.col("is_good")).cast("int").alias("_good"),
            (F.when(is_event, ~F.col("is_good")).otherwise(~F.col("readable"))).cast("int").alias("_bad")]


def split_good_bad(enriched: DataFrame) -> DataFrame:
    """Per message: events, good and bad counts (an unreadable message is one bad row, an empty one counts 0)."""
    return enriched.select(*MESSAGE_KEY, "readable", *message_counts()).groupBy(*MESSAGE_KEY, "readable").agg(
        F.sum("_ev").cast("int").alias("n_events"),
        F.sum("_good").cast("int").alias("n_good"),
        F.sum("_bad").cast("int").alias("n_bad"),
    )


def event_errors(enriched: DataFrame, which: str) -> DataFrame:
    """Codes of one check (``typed_codes`` or ``registry_codes``) per readable event."""
    return enriched.filter(F.col("readable")).select(*EVENT_KEY, F.col(which).alias("error_codes"))
