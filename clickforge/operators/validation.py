"""Event validation: typed tracker fields and registry schemas.

Both checks return sorted arrays of error codes, so an event with several
faults is one bad row carrying all its codes.  The checks are generated as
SQL expressions over the event's ``fields`` map and parsed documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import CONTEXTS_URI, UNSTRUCT_URI
from clickforge.operators.envelope import INTEGER_RE
from clickforge.operators.fields import DECIMAL_RE, EVENT_KINDS, SIZE_FIELDS, SIZE_RE, UUID_RE
from clickforge.operators.registry import Registry
from clickforge.operators.rules import sql_str

INTEGER_KEYS = ("dtm", "stm", "vid", "cd")

# Human-readable messages carried in bad rows, one per error code.
ERROR_MESSAGES = {
    "body_unreadable": "message body is not valid UTF-8 JSON with a schema and an array of string-valued events",
    "event_type": "event kind 'e' is absent or not one of se, ue, pv, pp",
    "event_id": "event id 'eid' is absent, empty or not a UUID",
    "field_type": "a tracker field does not parse as its declared type",
    "struct_fields": "structured event lacks se_ca or se_ac",
    "payload_schema": "payload schema does not resolve in the registry",
    "contexts": "co is not a contexts document holding an array of self-describing JSON",
    "custom_event": "ue_pr is absent or not an unstruct_event document around one self-describing JSON",
    "schema_unknown": "a context or custom event names a schema the registry does not hold",
    "schema_invalid": "a context or custom event breaks the rules of its schema",
}


def f_raw(key: str) -> str:
    return f"try_element_at(fields, {sql_str(key)})"


def f_present(key: str) -> str:
    """SQL: the key is sent with a non-empty value."""
    return f"coalesce({f_raw(key)} <> '', false)"


def codes_sql(pairs: list[tuple[str, str]]) -> str:
    """SQL: sorted codes whose (null-safe) condition holds."""
    ordered = sorted(pairs, key=lambda p: p[0])
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN {sql_str(code)} END" for code, cond in ordered)
    return f"array_compact(array({items}))"


def typed_field_codes_sql() -> str:
    e, eid = f_raw("e"), f_raw("eid")
    bad = [f"({f_present(k)} AND NOT {f_raw(k)} RLIKE {sql_str(INTEGER_RE)})" for k in INTEGER_KEYS]
    va = f_raw("se_va")
    bad.append(f"({f_present('se_va')} AND NOT ({va} RLIKE {sql_str(DECIMAL_RE)} AND "
               f"coalesce(abs(try_cast({va} AS double)) < double('inf'), false)))")
    for key, _w, _h in SIZE_FIELDS:
        bad.append(f"({f_present(key)} AND NOT {f_raw(key)} RLIKE {sql_str(SIZE_RE)})")
    bad.append(f"({f_present('cookie')} AND {f_raw('cookie')} NOT IN ('0', '1'))")
    bad.append("exists(map_entries(fields), kv -> startswith(kv.key, 'f_') AND kv.value <> '' "
               "AND kv.value NOT IN ('0', '1'))")
    kinds = ", ".join(sql_str(k) for k in EVENT_KINDS)
    return codes_sql([
        ("event_type", f"({e} IS NULL OR {e} NOT IN ({kinds}))"),
        ("event_id", f"({eid} IS NULL OR NOT {eid} RLIKE {sql_str(UUID_RE)})"),
        ("field_type", "(" + " OR ".join(f"coalesce({b}, false)" for b in bad) + ")"),
        ("struct_fields", f"({e} = 'se' AND (NOT {f_present('se_ca')} OR NOT {f_present('se_ac')}))"),
    ])


def typed_field_codes() -> Column:
    """Codes of check_typed_fields for the event in ``fields``."""
    return F.expr(typed_field_codes_sql())


def _vstring(v: str, path: str) -> str:
    sub = f"try_variant_get({v}, {sql_str(path)})"
    return f"CASE WHEN schema_of_variant({sub}) = 'STRING' THEN try_variant_get({sub}, '$', 'string') END"


def _self_describing(v: str) -> str:
    # a string at $.schema implies v is an object, so the whole document is never typed
    return (f"(schema_of_variant(try_variant_get({v}, '$.schema')) = 'STRING' AND "
            f"try_variant_get({v}, '$.data') IS NOT NULL)")


def registry_codes_sql(registry: Registry, payload_schema: str = "payload_schema", co: str = "_co",
                       ue: str = "_ue", docs: str = "_docs") -> str:
    """SQL for the codes of validate_events given parsed wrappers and the document array."""
    ctx = f"try_variant_get({co}, '$.data', 'array<variant>')"
    contexts_ok = (f"({co} IS NOT NULL AND {_vstring(co, '$.schema')} = {sql_str(CONTEXTS_URI)} "
                   f"AND {ctx} IS NOT NULL AND forall({ctx}, c -> {_self_describing('c')}))")
    inner = f"try_variant_get({ue}, '$.data')"
    custom_ok = (f"({ue} IS NOT NULL AND {_vstring(ue, '$.schema')} = {sql_str(UNSTRUCT_URI)} "
                 f"AND {_self_describing(inner)})")
    return codes_sql([
        ("payload_schema", f"NOT {registry.known_sql(payload_schema)}"),
        ("contexts", f"({f_raw('co')} IS NOT NULL AND NOT coalesce({contexts_ok}, false))"),
        ("custom_event", f"({f_raw('e')} = 'ue' AND NOT coalesce({custom_ok}, false))"),
        ("schema_unknown", f"exists({docs}, d -> NOT {registry.known_sql('d.uri')})"),
        # each document's top-level type is computed once and shared by all its rules
        ("schema_invalid", f"exists(transform(filter({docs}, d -> {registry.known_sql('d.uri')}), "
                           f"d -> named_struct('uri', d.uri, 'data', d.data, 't', schema_of_variant(d.data))), "
                           f"d -> NOT {registry.valid_sql('d.uri', 'd.data', 'd.t')})"),
    ])


def registry_codes(registry: Registry) -> Column:
    return F.expr(registry_codes_sql(registry))


def error_structs(codes: Column) -> Column:
    """(code, message) per code, in the order of ``codes``."""
    pairs = ", ".join(f"{sql_str(k)}, {sql_str(v)}" for k, v in sorted(ERROR_MESSAGES.items()))
    return F.transform(codes, lambda c: F.struct(
        c.alias("code"),
        F.coalesce(F.try_element_at(F.expr(f"map({pairs})"), c), F.lit("validation failed")).alias("message")))
