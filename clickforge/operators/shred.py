"""Shredding: typed columns for contexts and custom events, and the canonical event row.

Column types come from the registry's JSON Schemas, so the output schema is
data (a new schema needs a new query, as a stream's schema is fixed at start).
Every column is a higher-order expression over the event's document array:
no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import IGLU_URI_RE
from clickforge.functions.urlfns import split_url
from clickforge.operators.documents import shred_column_name
from clickforge.operators.fields import raw
from clickforge.operators.pipeline import FLAT_COLUMNS
from clickforge.operators.registry import Registry

import re

# Schemas that wrap other documents and are never shredded into columns.
WRAPPER_NAMES = {"payload_data", "contexts", "unstruct_event"}

# The canonical enriched-event columns, alphabetical (the order of the output).
CANONICAL_COLUMNS = """
app_id base_currency br_colordepth br_cookies br_family br_features_director br_features_flash
br_features_gears br_features_java br_features_pdf br_features_quicktime br_features_realplayer
br_features_silverlight br_features_windowsmedia br_lang br_name br_renderengine br_type br_version
br_viewheight br_viewwidth collector_tstamp derived_tstamp doc_charset doc_height doc_width
domain_sessionid domain_sessionidx domain_userid dvce_created_tstamp dvce_ismobile dvce_screenheight
dvce_screenwidth dvce_sent_tstamp dvce_type etl_tags etl_tstamp event event_fingerprint event_format
event_id event_name event_vendor event_version geo_city geo_country geo_latitude geo_longitude
geo_region geo_region_name geo_timezone geo_zipcode ip_domain ip_isp ip_netspeed ip_organization
mkt_campaign mkt_clickid mkt_content mkt_medium mkt_network mkt_source mkt_term name_tracker
network_userid os_family os_manufacturer os_name os_timezone page_referrer page_title page_url
page_urlfragment page_urlhost page_urlpath page_urlport page_urlquery page_urlscheme platform
pp_xoffset_max pp_xoffset_min pp_yoffset_max pp_yoffset_min refr_device_tstamp refr_domain_userid
refr_medium refr_source refr_term refr_urlfragment refr_urlhost refr_urlpath refr_urlport
refr_urlquery refr_urlscheme se_action se_category se_label se_property se_value ti_category
ti_currency ti_name ti_orderid ti_price ti_price_base ti_quantity ti_sku tr_affiliation tr_city
tr_country tr_currency tr_orderid tr_shipping tr_shipping_base tr_state tr_tax tr_tax_base tr_total
tr_total_base true_tstamp txn_id user_fingerprint user_id user_ipaddress useragent v_collector v_etl
v_tracker
""".split()

# Browser feature flags: tracker key -> canonical column.
FEATURE_FLAGS = {
    "f_dir": "br_features_director", "f_fla": "br_features_flash", "f_gears": "br_features_gears",
    "f_java": "br_features_java", "f_pdf": "br_features_pdf", "f_qt": "br_features_quicktime",
    "f_realp": "br_features_realplayer", "f_ag": "br_features_silverlight",
    "f_wma": "br_features_windowsmedia",
}

# Fields never written to the canonical row.
PII_FIELDS = {"pii"}


def canonical_type(name: str) -> str:
    if name.endswith("_tstamp"):
        return "timestamp"
    if name in ("ti_quantity", "domain_sessionidx") or re.search(
            r"(width|height|_port|offset_(max|min))$", name) or name.endswith("urlport"):
        return "int"
    if name in ("geo_latitude", "geo_longitude", "se_value"):
        return "double"
    if re.search(r"^(ti_price|tr_total|tr_tax|tr_shipping)", name):
        return "decimal(18,2)"
    if name.startswith("br_features_") or name in ("br_cookies", "dvce_ismobile"):
        return "boolean"
    return "string"


def spark_type(schema: dict) -> str:
    """Spark DDL type for values a JSON Schema allows (string when the types mix)."""
    types = schema.get("type")
    types = [t for t in (types if isinstance(types, list) else [types]) if t not in (None, "null")]
    if not types and "enum" in schema:
        kinds = {type(v) for v in schema["enum"] if v is not None}
        types = ["string"] if kinds <= {str} else []
    if len(types) != 1:
        return "string"
    t = types[0]
    if t == "integer":
        return "bigint"
    if t == "number":
        return "double"
    if t == "boolean":
        return "boolean"
    if t == "object":
        props = schema.get("properties") or {}
        if not props:
            return "string"
        fields = ", ".join(f"`{k}`: {spark_type(v)}" for k, v in props.items())
        return f"struct<{fields}>"
    if t == "array":
        items = schema.get("items")
        return f"array<{spark_type(items) if isinstance(items, dict) else 'string'}>"
    return "string"


def shred_targets(registry: Registry) -> list[tuple[str, str, str, str, int, str]]:
    """(kind, column, vendor, name, model, spark type) for every shreddable schema, one per model."""
    seen = {}
    for uri in sorted(registry.schemas):
        m = re.match(IGLU_URI_RE.replace(r"\z", "$"), uri)
        if not m or m.group(2) in WRAPPER_NAMES:
            continue
        vendor, name, model = m.group(1), m.group(2), int(m.group(5))
        stype = spark_type(registry.schemas[uri])
        for kind in ("context", "unstruct"):
            col = shred_column_name(kind, vendor, name, model)
            seen[col] = (kind, col, vendor, name, model, stype)
    return [seen[c] for c in sorted(seen)]


def shred_column(kind: str, vendor: str, name: str, model: int, stype: str) -> Column:
    prefix = f"iglu:{vendor}/{name}/jsonschema/{model}-"
    matches = F.filter(F.col("_docs"), lambda d: (d["kind"] == kind) & d["uri"].startswith(prefix))
    if kind == "context":
        return F.transform(matches, lambda d: F.try_variant_get(d["data"], "$", stype))
    return F.try_variant_get(F.get(matches, 0)["data"], "$", stype)


def shred_contexts(good: DataFrame, registry: Registry) -> DataFrame:
    """Add one array column per context schema of the registry (``contexts_<vendor>_<name>_<model>``)."""
    cols = [shred_column(kind, v, n, m, t).alias(col)
            for kind, col, v, n, m, t in shred_targets(registry) if kind == "context"]
    return good.select("*", *cols)


def shred_custom_event(good: DataFrame, registry: Registry) -> DataFrame:
    """Add one struct column per custom-event schema of the registry (``unstruct_event_<vendor>_<name>_<model>``)."""
    cols = [shred_column(kind, v, n, m, t).alias(col)
            for kind, col, v, n, m, t in shred_targets(registry) if kind == "unstruct"]
    return good.select("*", *cols)


def flag(key: str) -> Column:
    v = raw(key)
    return F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))


def project_canonical(good: DataFrame, registry: Registry) -> DataFrame:
    """The 128 canonical scalar columns in alphabetical order, then shredded document columns."""
    staged = good.select("*", *split_url(F.col("page_url"), "page_url"),
                         *split_url(F.col("page_referrer"), "refr_url"))
    fills = {
        "br_cookies": flag("cookie"),
        "br_colordepth": F.nullif(raw("cd"), F.lit("")),
        **{col: flag(key) for key, col in FEATURE_FLAGS.items()},
    }
    have = set(FLAT_COLUMNS) | {c for c in staged.columns if c.startswith(("page_url", "refr_url"))}
    out = []
    for name in CANONICAL_COLUMNS:
        if name in PII_FIELDS:
            continue
        if name in fills:
            expr = fills[name]
        elif name in have:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(canonical_type(name)).alias(name))
    targets = shred_targets(registry)
    shredded = [shred_column(kind, v, n, m, t).alias(col) for kind, col, v, n, m, t in targets]
    key = ["namespace", "hub", "partition", "sequence_number", "event_index"]
    return staged.select(*key, *out, *shredded)
