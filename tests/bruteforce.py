"""Plain-Python restatement of the tracker rules, used as an independent check.

It walks every message with the standard ``json`` module and computes, per
event, the fields, error codes and derived values the Spark transform must
produce.  It is deliberately simple and slow: it only runs on small tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re

CONTEXTS_URI = "iglu:com.snowplowanalytics.snowplow/contexts/jsonschema/1-0-1"
UNSTRUCT_URI = "iglu:com.snowplowanalytics.snowplow/unstruct_event/jsonschema/1-0-0"
IGLU = re.compile(r"iglu:([^/]+)/([^/]+)/([^/]+)/(([0-9]+)-([0-9]+)-([0-9]+))")
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SIZE = re.compile(r"([0-9]+)x([0-9]+)")


class Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Dup("repeated key")
    return dict(pairs)


def loads(text):
    """JSON value or None when malformed or with repeated keys (returns a sentinel pair)."""
    try:
        return True, json.loads(text, object_pairs_hook=_no_dups)
    except (ValueError, TypeError, RecursionError):
        return False, None


def distinct_messages(rows):
    seen = {}
    for r in rows:
        k = (r["namespace"], r["hub"], r["partition"], r["sequence_number"])
        seen.setdefault(k, r)
    return seen


def parse_body(body: bytes):
    """(readable, payload_schema, events)."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return False, None, None
    ok, v = loads(text)
    if not ok or not isinstance(v, dict):
        return False, None, None
    if not isinstance(v.get("schema"), str) or not isinstance(v.get("data"), list):
        return False, None, None
    for ev in v["data"]:
        if not isinstance(ev, dict) or not all(isinstance(x, str) for x in ev.values()):
            return False, None, None
    return True, v["schema"], v["data"]


def typed_codes(f: dict) -> list[str]:
    codes = set()
    e = f.get("e")
    if e not in ("se", "ue", "pv", "pp"):
        codes.add("event_type")
    eid = f.get("eid")
    if eid is None or not UUID.fullmatch(eid):
        codes.add("event_id")
    bad = False
    for k in ("dtm", "stm", "vid", "cd"):
        if f.get(k) and not INT.fullmatch(f[k]):
            bad = True
    if f.get("se_va"):
        v = f["se_va"]
        if not DEC.fullmatch(v) or abs(float(v)) == float("inf"):
            bad = True
    for k in ("res", "vp", "ds"):
        if f.get(k) and not SIZE.fullmatch(f[k]):
            bad = True
    if f.get("cookie") and f["cookie"] not in ("0", "1"):
        bad = True
    for k, v in f.items():
        if k.startswith("f_") and v != "" and v not in ("0", "1"):
            bad = True
    if bad:
        codes.add("field_type")
    if e == "se" and (not f.get("se_ca") or not f.get("se_ac")):
        codes.add("struct_fields")
    return sorted(codes)


def documents(f: dict):
    """[(kind, position, uri, data_present, data)] as parse_schema_keys lists them."""
    out = []
    if "co" in f:
        ok, co = loads(f["co"])
        if ok and isinstance(co, dict) and isinstance(co.get("data"), list):
            for i, d in enumerate(co["data"]):
                uri = d.get("schema") if isinstance(d, dict) and isinstance(d.get("schema"), str) else None
                has = isinstance(d, dict) and "data" in d
                out.append(("context", i, uri, has, d.get("data") if has else None))
    if "ue_pr" in f:
        ok, ue = loads(f["ue_pr"])
        if ok and isinstance(ue, dict) and isinstance(ue.get("data"), dict):
            inner = ue["data"]
            uri = inner.get("schema") if isinstance(inner.get("schema"), str) else None
            has = "data" in inner
            out.append(("unstruct", 0, uri, has, inner.get("data") if has else None))
    return out


def _is_sd(d):
    return isinstance(d, dict) and isinstance(d.get("schema"), str) and "data" in d


def jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def valid(schema: dict, v) -> bool:
    t = jtype(v)
    if "type" in schema:
        types = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        ok = False
        for name in types:
            if name == "number" and t in ("integer", "float"):
                ok = True
            elif name == t:
                ok = True
        if not ok:
            return False
    if "enum" in schema:
        hit = False
        for e in schema["enum"]:
            if e is None and v is None:
                hit = True
            elif isinstance(e, bool) or isinstance(v, bool):
                hit = hit or (isinstance(e, bool) and isinstance(v, bool) and e == v)
            elif isinstance(e, (int, float)) and t in ("integer", "float"):
                hit = hit or float(e) == float(v)
            elif isinstance(e, str) and t == "string":
                hit = hit or e == v
        if not hit:
            return False
    if t == "string":
        if "pattern" in schema and not re.search(schema["pattern"], v):
            return False
        if "maxLength" in schema and len(v) > schema["maxLength"]:
            return False
        if "minLength" in schema and len(v) < schema["minLength"]:
            return False
    if t in ("integer", "float"):
        if "minimum" in schema and v < schema["minimum"]:
            return False
        if "maximum" in schema and v > schema["maximum"]:
            return False
    if t == "array":
        if "minItems" in schema and len(v) < schema["minItems"]:
            return False
        if "items" in schema and not all(valid(schema["items"], x) for x in v):
            return False
    if t == "object":
        for r in schema.get("required", []):
            if r not in v:
                return False
        props = schema.get("properties", {})
        for k, sub in props.items():
            if k in v and not valid(sub, v[k]):
                return False
        if schema.get("additionalProperties", True) is False and set(v) - set(props):
            return False
    return True


def registry_codes(f: dict, payload_schema: str, schemas: dict) -> list[str]:
    codes = set()
    if payload_schema not in schemas:
        codes.add("payload_schema")
    if "co" in f:
        ok, co = loads(f["co"])
        good = (ok and isinstance(co, dict) and co.get("schema") == CONTEXTS_URI
                and isinstance(co.get("data"), list) and all(_is_sd(d) for d in co["data"]))
        if not good:
            codes.add("contexts")
    if f.get("e") == "ue":
        good = False
        if "ue_pr" in f:
            ok, ue = loads(f["ue_pr"])
            good = ok and isinstance(ue, dict) and ue.get("schema") == UNSTRUCT_URI and _is_sd(ue.get("data"))
        if not good:
            codes.add("custom_event")
    for _kind, _pos, uri, has, data in documents(f):
        if uri not in schemas:
            codes.add("schema_unknown")
        elif not has or not valid(schemas[uri], data):
            codes.add("schema_invalid")
    return sorted(codes)


def resolve(repos: list[dict], docs: list[dict]) -> dict:
    """URI -> (repository, schema dict) chosen by prefix match, priority, name."""
    by_name = {r["name"]: r for r in repos}
    cands = {}
    for d in docs:
        if d["repository"] not in by_name:
            continue
        key = (d["vendor"], d["name"], d["format"], d["version"])
        cands.setdefault(key, {})[d["repository"]] = d["schema_json"]
    out = {}
    for key, found in cands.items():
        def rank(name):
            r = by_name[name]
            hit = any(key[0].startswith(p) for p in (r["vendor_prefixes"] or []))
            return (0 if hit else 1, r["priority"], name)
        best = sorted(found, key=rank)[0]
        out["iglu:%s/%s/%s/%s" % key] = (best, json.loads(found[best]))
    return out


def run(messages: list[dict], repos: list[dict], docs: list[dict]):
    """Per distinct message and event: dict with codes and fields; unreadable messages once."""
    schemas = {u: s for u, (_r, s) in resolve(repos, docs).items()}
    events = []
    for key, r in distinct_messages(messages).items():
        readable, ps, evs = parse_body(r["body"])
        if not readable:
            events.append({"key": key + (None,), "readable": False, "codes": ["body_unreadable"], "msg": r})
            continue
        for i, f in enumerate(evs):
            tc = typed_codes(f)
            rc = registry_codes(f, ps, schemas)
            events.append({
                "key": key + (i,), "readable": True, "payload_schema": ps, "fields": f,
                "typed": tc, "checked": rc, "codes": sorted(set(tc) | set(rc)), "msg": r,
            })
    return events


def derived(f: dict, enqueued: dt.datetime):
    """(collector, created, sent, derived) per the skew rule, as aware datetimes."""
    collector = enqueued.replace(microsecond=0)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def ms(k):
        v = f.get(k)
        return int(v) if v and INT.fullmatch(v) else None
    c, s = ms("dtm"), ms("stm")
    created = epoch + dt.timedelta(milliseconds=c) if c is not None else None
    sent = epoch + dt.timedelta(milliseconds=s) if s is not None else None
    if c is not None and s is not None and s > c:
        der = collector - dt.timedelta(milliseconds=s - c)
    else:
        der = collector
    return collector, created, sent, der


def b64(body: bytes) -> str:
    return base64.b64encode(body).decode("ascii")
