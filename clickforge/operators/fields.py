"""Tracker fields: canonical names, types, event kind and timestamps.

All columns are expressions over the event's ``fields`` map, so they stay in
one narrow projection.  Values are taken exactly as sent; only empty strings
and absent keys become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import iglu_parts, strict_json, vget, vstring
from clickforge.functions.timefns import epoch_ms_to_timestamp
from clickforge.functions.urlfns import split_url
from clickforge.operators.envelope import EVENT_KEY, INTEGER_RE

# Tracker short key -> canonical column, for values kept as text.
STRING_FIELDS = [
    ("aid", "app_id"), ("p", "platform"), ("e", "event_code"), ("eid", "event_id"),
    ("tna", "name_tracker"), ("tv", "v_tracker"), ("uid", "user_id"), ("duid", "domain_userid"),
    ("lang", "br_lang"), ("tz", "os_timezone"), ("se_ca", "se_category"), ("se_ac", "se_action"),
    ("se_la", "se_label"), ("se_pr", "se_property"), ("url", "page_url"), ("page", "page_title"),
    ("refr", "page_referrer"), ("sid", "domain_sessionid"), ("fp", "user_fingerprint"),
    ("cs", "doc_charset"),
]

# Tracker size keys ('WIDTHxHEIGHT') -> width and height columns.
SIZE_FIELDS = [
    ("res", "dvce_screenwidth", "dvce_screenheight"),
    ("vp", "br_viewwidth", "br_viewheight"),
    ("ds", "doc_width", "doc_height"),
]

SIZE_RE = r"\A([0-9]+)x([0-9]+)\z"
DECIMAL_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
UUID_RE = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Event codes of the tracker protocol and the names they take.
EVENT_KINDS = {"se": "struct", "ue": "unstruct", "pv": "page_view", "pp": "page_ping"}

# Schemas that describe the fixed event kinds: (vendor, name, format, version).
FIXED_EVENT_SCHEMAS = {
    "struct": ("com.google.analytics", "event", "jsonschema", "1-0-0"),
    "page_view": ("com.snowplowanalytics.snowplow", "page_view", "jsonschema", "1-0-0"),
    "page_ping": ("com.snowplowanalytics.snowplow", "page_ping", "jsonschema", "1-0-0"),
}


def raw(key: str) -> Column:
    """The value sent under ``key``, exactly; null when absent."""
    return F.try_element_at(F.col("fields"), F.lit(key))


def text(key: str) -> Column:
    """The value under ``key`` with empty strings as null."""
    return F.nullif(raw(key), F.lit(""))


def int_value(key: str, type_: str = "int") -> Column:
    v = raw(key)
    return F.when(v.rlike(INTEGER_RE), v.try_cast(type_))


def double_value(key: str) -> Column:
    v = raw(key)
    d = v.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(v.rlike(DECIMAL_RE) & finite, d)


def size_part(key: str, idx: int) -> Column:
    v = raw(key)
    return F.when(v.rlike(SIZE_RE), F.regexp_extract(v, SIZE_RE, idx).try_cast("int"))


def mapped_columns() -> list[Column]:
    """Canonical string and typed columns of ``map_tracker_fields``."""
    cols = [text(k).alias(name) for k, name in STRING_FIELDS]
    cols.append(double_value("se_va").alias("se_value"))
    cols.append(int_value("vid").alias("domain_sessionidx"))
    for key, w, h in SIZE_FIELDS:
        cols.append(size_part(key, 1).alias(w))
        cols.append(size_part(key, 2).alias(h))
    return cols


def event_kind() -> Column:
    e = raw("e")
    expr = F.lit(None).cast("string")
    for code, kind in EVENT_KINDS.items():
        expr = F.when(e == F.lit(code), F.lit(kind)).otherwise(expr)
    return expr


def unstruct_inner_uri() -> Column:
    """Schema URI of the document inside ``ue_pr``, escapes undone; null when unusable."""
    ue = strict_json(raw("ue_pr"))
    return vstring(vget(ue, "$.data"), "$.schema")


def classify_columns(kind: Column, inner_uri: Column) -> list[Column]:
    """event plus event_vendor, event_name, event_format, event_version."""
    parts = iglu_parts(inner_uri)
    out = [kind.alias("event")]
    for i, name in enumerate(["event_vendor", "event_name", "event_format", "event_version"]):
        key = ["vendor", "name", "format", "version"][i]
        expr = F.when(kind == "unstruct", parts[key])
        for fixed_kind, values in FIXED_EVENT_SCHEMAS.items():
            expr = F.when(kind == fixed_kind, F.lit(values[i])).otherwise(expr)
        out.append(expr.alias(name))
    return out


def timestamp_columns(collector: Column) -> list[Column]:
    """Device created/sent times and the skew-corrected derived time."""
    created_ms = int_value("dtm", "bigint")
    sent_ms = int_value("stm", "bigint")
    created = epoch_ms_to_timestamp(created_ms)
    sent = epoch_ms_to_timestamp(sent_ms)
    skew_ok = created.isNotNull() & sent.isNotNull() & (sent_ms > created_ms)
    derived_us = F.unix_micros(collector) - (sent_ms - created_ms) * F.lit(1000)
    derived = F.when(skew_ok, F.timestamp_micros(derived_us)).otherwise(collector)
    return [
        created.alias("dvce_created_tstamp"),
        sent.alias("dvce_sent_tstamp"),
        derived.alias("derived_tstamp"),
    ]


def map_tracker_fields(events: DataFrame) -> DataFrame:
    """Rename short keys to canonical columns and type numbers and sizes."""
    readable = events.filter(F.col("readable"))
    return readable.select(*EVENT_KEY, *mapped_columns())


def classify_event(events: DataFrame) -> DataFrame:
    readable = events.filter(F.col("readable"))
    staged = readable.select(*EVENT_KEY, event_kind().alias("_kind"), unstruct_inner_uri().alias("_uri"))
    return staged.select(*EVENT_KEY, *classify_columns(F.col("_kind"), F.col("_uri")))


def derive_timestamps(events: DataFrame) -> DataFrame:
    readable = events.filter(F.col("readable"))
    return readable.select(*EVENT_KEY, F.col("collector_tstamp"), *timestamp_columns(F.col("collector_tstamp")))


def split_page_url(events: DataFrame) -> DataFrame:
    """URL parts of page-view events with a non-empty url."""
    pv = events.filter(F.col("readable") & (raw("e") == "pv") & (text("url").isNotNull()))
    staged = pv.select(*EVENT_KEY, raw("url").alias("page_url"))
    return staged.select(*EVENT_KEY, "page_url", *split_url(F.col("page_url"), "page_url"))
