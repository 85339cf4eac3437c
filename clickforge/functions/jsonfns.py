"""JSON and self-describing-document helpers built on Spark's VARIANT type.

``try_parse_json`` rejects malformed text and repeated keys at any depth,
and ``schema_of_variant`` tells a JSON string from a number or a JSON null,
so type checks never need a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An Iglu schema URI: iglu:VENDOR/NAME/FORMAT/MODEL-REVISION-ADDITION.
IGLU_URI_RE = r"^iglu:([^/]+)/([^/]+)/([^/]+)/(([0-9]+)-([0-9]+)-([0-9]+))\z"

# Wrapper schemas of the tracker protocol.
CONTEXTS_URI = "iglu:com.snowplowanalytics.snowplow/contexts/jsonschema/1-0-1"
UNSTRUCT_URI = "iglu:com.snowplowanalytics.snowplow/unstruct_event/jsonschema/1-0-0"


# Follows the text in strict_json; any number does that real input is unlikely to end with.
_END = 7261905


def strict_json(text: Column) -> Column:
    """The text as a VARIANT, or null unless all of it is one JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows.  Put
    first in an array, before a known number, the text must end where its value ends.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_END}]")))
    value = F.transform(F.array(whole), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "int") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))
    return F.get(value, F.lit(0))


def vtype(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT<")


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a literal path."""
    return F.try_variant_get(v, path, type_)


def vstring(v: Column, path: str = "$") -> Column:
    """The string at ``path``, or null when it is absent or not a JSON string."""
    sub = vget(v, path)
    return F.when(is_string(sub), F.try_variant_get(sub, "$", "string"))


def iglu_parts(uri: Column) -> dict[str, Column]:
    """Vendor, name, format, version and model of an Iglu URI; nulls when it is not one."""
    ok = uri.rlike(IGLU_URI_RE)
    part = lambda i: F.when(ok, F.regexp_extract(uri, IGLU_URI_RE, i))
    return {
        "vendor": part(1),
        "name": part(2),
        "format": part(3),
        "version": part(4),
        "model": F.when(ok, F.regexp_extract(uri, IGLU_URI_RE, 5).try_cast("int")),
    }
