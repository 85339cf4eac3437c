"""Compile JSON Schema documents into Spark SQL boolean expressions over VARIANT data.

A registry schema becomes one SQL expression that checks a document's data
on the executors, inside the same projection as the rest of the transform.
Expressions are produced as SQL text and parsed once, which keeps plan
construction fast even for large registries.

Supported keywords: type, enum, pattern (regex search), minLength, maxLength
(characters), minimum, maximum, minItems, maxItems, required, properties,
items, additionalProperties (boolean).  Any other validation keyword is
rejected when the registry loads, never skipped.
"""

from __future__ import annotations

import json
import re

# Keywords that describe a schema but never constrain data.
ANNOTATIONS = {"$schema", "description", "self", "title", "default", "examples", "$comment", "id", "$id"}

SUPPORTED = {
    "type", "enum", "pattern", "minLength", "maxLength", "minimum", "maximum",
    "minItems", "maxItems", "required", "properties", "items", "additionalProperties",
}


class UnsupportedRule(ValueError):
    """A schema uses a validation keyword this engine does not implement."""


def sql_str(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_path(name: str) -> str:
    """JSON path literal selecting object key ``name`` whatever characters it holds."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return sql_str(f"$['{escaped}']")


def _and(parts: list[str]) -> str:
    return "(" + " AND ".join(parts) + ")" if parts else "true"


def _or(parts: list[str]) -> str:
    return "(" + " OR ".join(parts) + ")" if parts else "false"


def vtype_sql(x: str) -> str:
    return f"schema_of_variant({x})"


def is_integer_sql(t: str) -> str:
    # parse_json stores integers up to 64 bits as BIGINT and wider ones as
    # DECIMAL(p,0) with p >= 19; a literal written with a fraction (3.0) is a
    # narrower decimal and is not an integer.
    return (f"({t} IN ('BIGINT','INT','SMALLINT','TINYINT') OR "
            f"{t} RLIKE {sql_str(r'\ADECIMAL\((19|[2-9][0-9]|1[0-9][0-9]),0\)\z')})")


def is_number_sql(t: str) -> str:
    return f"({t} IN ('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT') OR startswith({t}, 'DECIMAL('))"


def type_sql(name: str, t: str, number: str) -> str:
    """SQL: is ``t`` the type ``name``?  ``number`` is the value as a double."""
    simple = {"string": "STRING", "boolean": "BOOLEAN", "null": "VOID"}
    if name in simple:
        return f"({t} = '{simple[name]}')"
    if name == "integer":
        # only a number with an exponent (1e2) is a double
        return f"({is_integer_sql(t)} OR ({t} = 'DOUBLE' AND {number} % 1 = 0))"
    if name == "number":
        return is_number_sql(t)
    if name == "object":
        return f"startswith({t}, 'OBJECT<')"
    if name == "array":
        return f"startswith({t}, 'ARRAY<')"
    raise UnsupportedRule(f"unknown JSON type {name!r}")


def enum_sql(values: list, x: str, t: str) -> str:
    conds = []
    for v in values:
        if v is None:
            conds.append(f"({t} = 'VOID')")
        elif isinstance(v, bool):
            conds.append(f"({t} = 'BOOLEAN' AND try_variant_get({x}, '$', 'boolean') = {str(v).lower()})")
        elif isinstance(v, (int, float)):
            conds.append(f"({is_number_sql(t)} AND try_variant_get({x}, '$', 'double') = CAST({float(v)!r} AS DOUBLE))")
        elif isinstance(v, str):
            conds.append(f"({t} = 'STRING' AND try_variant_get({x}, '$', 'string') = {sql_str(v)})")
        else:
            canonical = json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
            conds.append(f"(to_json({x}) = {sql_str(canonical)})")
    return _or(conds)


def compile_sql(schema: dict, x: str, t: str | None = None) -> str:
    """SQL boolean: does variant expression ``x`` satisfy ``schema``?  Never null.

    ``t`` may name an expression already holding ``schema_of_variant(x)``, so
    a document is typed once however many rules test its type.
    """
    if not isinstance(schema, dict):
        raise UnsupportedRule("a schema must be a JSON object")
    unknown = set(schema) - SUPPORTED - ANNOTATIONS
    if unknown:
        raise UnsupportedRule(f"unsupported keywords {sorted(unknown)}")
    t = t or vtype_sql(x)
    is_str = f"({t} = 'STRING')"
    is_obj = f"startswith({t}, 'OBJECT<')"
    is_arr = f"startswith({t}, 'ARRAY<')"
    s = f"try_variant_get({x}, '$', 'string')"
    num = f"try_variant_get({x}, '$', 'double')"
    arr = f"try_variant_get({x}, '$', 'array<variant>')"
    checks: list[str] = []
    if "type" in schema:
        types = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        checks.append(_or([type_sql(n, t, num) for n in types]))
    if "enum" in schema:
        checks.append(enum_sql(list(schema["enum"]), x, t))
    if "pattern" in schema:
        checks.append(f"(NOT {is_str} OR {s} RLIKE {sql_str(schema['pattern'])})")
    if "maxLength" in schema:
        checks.append(f"(NOT {is_str} OR char_length({s}) <= {int(schema['maxLength'])})")
    if "minLength" in schema:
        checks.append(f"(NOT {is_str} OR char_length({s}) >= {int(schema['minLength'])})")
    if "minimum" in schema:
        checks.append(f"(NOT {is_number_sql(t)} OR {num} >= CAST({float(schema['minimum'])!r} AS DOUBLE))")
    if "maximum" in schema:
        checks.append(f"(NOT {is_number_sql(t)} OR {num} <= CAST({float(schema['maximum'])!r} AS DOUBLE))")
    if "minItems" in schema:
        checks.append(f"(NOT {is_arr} OR size({arr}) >= {int(schema['minItems'])})")
    if "maxItems" in schema:
        checks.append(f"(NOT {is_arr} OR size({arr}) <= {int(schema['maxItems'])})")
    if "items" in schema:
        item_schema = schema["items"]
        if not isinstance(item_schema, dict):
            raise UnsupportedRule("only a single schema is supported for items")
        # nested lambdas need names of their own
        var = f"item{1 + max((int(n) for n in re.findall(r'item([0-9]+)', x)), default=0)}"
        checks.append(f"(NOT {is_arr} OR forall({arr}, {var} -> {compile_sql(item_schema, var)}))")
    if schema.get("required"):
        present = [f"try_variant_get({x}, {sql_path(n)}) IS NOT NULL" for n in schema["required"]]
        checks.append(f"(NOT {is_obj} OR {_and(present)})")
    props = schema.get("properties") or {}
    for name, sub in props.items():
        child = f"try_variant_get({x}, {sql_path(name)})"
        checks.append(f"(NOT {is_obj} OR {child} IS NULL OR {compile_sql(sub, child)})")
    extra = schema.get("additionalProperties", True)
    if extra is False:
        keys = f"map_keys(try_variant_get({x}, '$', 'map<string,variant>'))"
        allowed = "array(" + ", ".join(sql_str(n) for n in props) + ")" if props else "CAST(array() AS array<string>)"
        checks.append(f"(NOT {is_obj} OR size(array_except({keys}, {allowed})) = 0)")
    elif extra is not True:
        raise UnsupportedRule("additionalProperties must be true or false")
    return f"coalesce({_and(checks)}, false)"


def check_schema_supported(schema_json: str) -> dict:
    """Parse a schema document and make sure every rule in it can be compiled."""
    schema = json.loads(schema_json)
    compile_sql(schema, "x")
    return schema
