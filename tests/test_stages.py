"""Stage queries of the transform against plain-Python versions over the sample tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from clickforge.jobs import clickstream as cs

IGLU = re.compile(r"iglu:([^/]+)/([^/]+)/([^/]+)/(([0-9]+)-([0-9]+)-([0-9]+))")
URL = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/?#:@]+)(?::([0-9]{1,5}))?((?:/[^?#]*)?)(?:\?([^#]*))?(?:#(.*))?")


@pytest.fixture(scope="module")
def expected(medium):
    msgs = pq.read_table(f"{medium}/tracker_messages.parquet").to_pylist()
    repos = pq.read_table(f"{medium}/schema_repositories.parquet").to_pylist()
    docs = pq.read_table(f"{medium}/schema_documents.parquet").to_pylist()
    return msgs, bf.run(msgs, repos, docs)


def test_parse_schema_keys(spark, medium, expected):
    _msgs, events = expected
    want = set()
    for e in events:
        if not e["readable"]:
            continue
        for kind, pos, uri, _has, _data in bf.documents(e["fields"]):
            m = IGLU.fullmatch(uri) if uri else None
            parts = (m.group(1), m.group(2), m.group(3), m.group(4), int(m.group(5))) if m else (None,) * 5
            want.add(e["key"] + (kind, pos, uri) + parts)
    got = {tuple(r) for r in cs.parse_schema_keys(spark, medium).collect()}
    assert got == want


def test_classify_event(spark, medium, expected):
    _msgs, events = expected
    fixed = {"se": ("struct", "com.google.analytics", "event", "jsonschema", "1-0-0"),
             "pv": ("page_view", "com.snowplowanalytics.snowplow", "page_view", "jsonschema", "1-0-0"),
             "pp": ("page_ping", "com.snowplowanalytics.snowplow", "page_ping", "jsonschema", "1-0-0")}
    want = {}
    for e in events:
        if not e["readable"]:
            continue
        code = e["fields"].get("e")
        if code in fixed:
            want[e["key"]] = fixed[code]
        elif code == "ue":
            inner = [d for d in bf.documents(e["fields"]) if d[0] == "unstruct"]
            m = IGLU.fullmatch(inner[0][2]) if inner and inner[0][2] else None
            want[e["key"]] = ("unstruct",) + ((m.group(1), m.group(2), m.group(3), m.group(4)) if m else (None,) * 4)
        else:
            want[e["key"]] = (None,) * 5
    got = {tuple(r[:5]): tuple(r[5:]) for r in cs.classify_event(spark, medium).collect()}
    assert got == want


def split(url):
    m = URL.fullmatch(url)
    scheme = m.group(1).lower() if m else None
    if not m or re.search(r"\s", url) or scheme not in ("http", "https") or (m.group(3) and int(m.group(3)) > 65535):
        return (None,) * 6
    port = int(m.group(3)) if m.group(3) else (80 if scheme == "http" else 443)
    return (scheme, m.group(2), port, m.group(4) or "/", m.group(5), m.group(6))


def test_split_page_url(spark, medium, expected):
    _msgs, events = expected
    want = {e["key"]: (e["fields"]["url"],) + split(e["fields"]["url"]) for e in events
            if e["readable"] and e["fields"].get("e") == "pv" and e["fields"].get("url")}
    got = {tuple(r[:5]): tuple(r[5:]) for r in cs.split_page_url(spark, medium).collect()}
    assert got == want


@pytest.mark.parametrize("from_offset", [-1, 4096000])
def test_read_partition_range(spark, medium, expected, from_offset):
    msgs, _events = expected
    want = set()
    for key, r in bf.distinct_messages(msgs).items():
        if r["hub"] == "wallet-app" and r["partition"] == "0":
            off = int(r["offset"]) if re.fullmatch(r"[+-]?[0-9]+", r["offset"]) else None
            if from_offset == -1 or (off is not None and off > from_offset):
                want.add(key)
    got = {tuple(r[:4]) for r in cs.read_partition_range(spark, medium, from_offset=from_offset).collect()}
    assert got == want


def test_tracker_release_quality(spark, medium, expected):
    import collections
    from clickforge.jobs.reports import tracker_release_quality
    _msgs, events = expected
    n, bad, codes = collections.Counter(), collections.Counter(), collections.defaultdict(collections.Counter)
    for e in events:
        if not e["readable"]:
            continue
        key = (e["fields"].get("tv"), e["fields"].get("p"))
        n[key] += 1
        if e["codes"]:
            bad[key] += 1
        for c in e["codes"]:
            codes[key][c] += 1
    got = {(r["v_tracker"], r["platform"]): r for r in tracker_release_quality(spark, medium).collect()}
    assert set(got) == set(n)
    for key, r in got.items():
        assert (r["n_events"], r["n_bad"]) == (n[key], bad[key])
        top = min(codes[key].items(), key=lambda kv: (-kv[1], kv[0]))[0] if codes[key] else None
        assert r["top_code"] == top


def test_resolve_schemas(spark, medium, expected):
    msgs, events = expected
    repos = pq.read_table(f"{medium}/schema_repositories.parquet").to_pylist()
    docs = pq.read_table(f"{medium}/schema_documents.parquet").to_pylist()
    chosen = bf.resolve(repos, docs)
    listed = {r["name"] for r in repos}
    uris = set()
    for e in events:
        if e["readable"]:
            uris.add(e["payload_schema"])
            uris.update(d[2] for d in bf.documents(e["fields"]) if d[2])
    for r in msgs:
        ok, schema, evs = bf.parse_body(r["body"])
        if ok and not evs:
            uris.add(schema)
    keys = {m.groups()[:4] for m in (IGLU.fullmatch(u) for u in uris) if m}
    got = {(r["vendor"], r["name"], r["format"], r["version"]): r for r in cs.resolve_schemas(spark, medium).collect()}
    assert set(got) == keys
    for key, r in got.items():
        uri = "iglu:%s/%s/%s/%s" % key
        n = len({d["repository"] for d in docs if (d["vendor"], d["name"], d["format"], d["version"]) == key
                 and d["repository"] in listed})
        assert r["n_candidates"] == n
        assert r["repository"] == (chosen[uri][0] if uri in chosen else None)
