"""Reports over good events against plain-Python versions computed from the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest

import messages as m
from clickforge.jobs.clickstream import enriched_events, load_registry
from clickforge.operators import pipeline
from clickforge.reports import events as rep

SP = "iglu:com.snowplowanalytics.snowplow"


@pytest.fixture(scope="module")
def good(spark, medium):
    return pipeline.good_events(enriched_events(spark, medium))


@pytest.fixture(scope="module")
def rows(good):
    cols = ["namespace", "hub", "partition", "sequence_number", "event_index", "app_id", "user_id",
            "derived_tstamp", "collector_tstamp", "fields"]
    out = []
    for r in good.select(*cols).collect():
        d = r.asDict()
        co = json.loads(d["fields"]["co"]) if "co" in d["fields"] else {"data": []}
        sess = next((c["data"] for c in co["data"] if c["schema"].startswith(f"{SP}/client_session/")), None)
        ue = json.loads(d["fields"]["ue_pr"])["data"] if "ue_pr" in d["fields"] else None
        d["session"] = sess
        d["screen"] = ue["data"].get("name") if ue and ue["schema"].startswith(f"{SP}/screen_view/") else None
        out.append(d)
    return out


def hk_day(ts):
    return (ts + dt.timedelta(hours=8)).date()


def test_page_flow_matches_ordered_pairs(good, rows):
    by_session = collections.defaultdict(list)
    for r in rows:
        if r["session"] and r["session"].get("sessionId") and r["screen"] is not None:
            key = (r["derived_tstamp"], r["collector_tstamp"], r["namespace"], r["hub"], r["partition"],
                   r["sequence_number"], r["event_index"])
            by_session[r["session"]["sessionId"]].append((key, r["screen"]))
    expected = collections.Counter()
    sessions = collections.defaultdict(set)
    for sid, evs in by_session.items():
        evs.sort()
        for (_k1, a), (_k2, b) in zip(evs, evs[1:]):
            expected[(a, b)] += 1
            sessions[(a, b)].add(sid)
    for parts in (1, 3, 8):
        got = {(r["from_screen"], r["to_screen"]): (r["n_transitions"], r["n_sessions"])
               for r in rep.page_flow_report(good, partitions=parts).collect()}
        assert got == {k: (v, len(sessions[k])) for k, v in expected.items()}


def test_top_screens(good, rows):
    counts = collections.Counter((r["app_id"], hk_day(r["derived_tstamp"]), r["screen"]) for r in rows if r["screen"])
    groups = collections.defaultdict(list)
    for (app, day, screen), n in counts.items():
        groups[(app, day)].append((-n, screen))
    expected = {}
    for key, items in groups.items():
        for rank, (neg, screen) in enumerate(sorted(items)[:10], start=1):
            expected[key + (rank,)] = (screen, -neg)
    got = {(r["app_id"], r["day"], r["rank"]): (r["screen_name"], r["n_views"]) for r in rep.top_screens_daily(good).collect()}
    assert got == expected


def test_daily_counts_and_approximations(good, rows):
    users = collections.defaultdict(set)
    n = collections.Counter()
    for r in rows:
        key = (r["app_id"], hk_day(r["derived_tstamp"]))
        n[key] += 1
        if r["user_id"] is not None:
            users[key].add(r["user_id"])
    for r in rep.approx_daily_active_users(good).collect():
        key = (r["app_id"], r["day"])
        exact = len(users[key])
        assert r["n_events"] == n[key]
        assert abs(r["dau_estimate"] - exact) <= max(5 if exact < 100 else 0, 0.05 * exact)
    lags = collections.defaultdict(list)
    for r in rows:
        lags[(r["hub"], hk_day(r["collector_tstamp"]))].append(
            (r["collector_tstamp"] - r["derived_tstamp"]).total_seconds())
    for r in rep.event_latency_percentiles(good).collect():
        values = sorted(lags[(r["hub"], r["day"])])
        assert r["n_events"] == len(values)
        for q, got in ((0.5, r["p50_s"]), (0.95, r["p95_s"]), (0.99, r["p99_s"])):
            target = math.ceil(q * len(values))
            slack = max(1, math.floor(0.01 * len(values)))
            ok = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert any(abs(i - target) <= slack for i in ok)


def chain_truth(links, nodes):
    out = {}
    for n in nodes:
        seen, cur, depth = {n}, n, 0
        while cur in links:
            cur = links[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[n] = (cur, depth)
    return out


def test_session_chains_with_cycles(spark, small):
    # made-up session ids: a chain of four, a two-session cycle, a tail leading into it, a self link
    pairs = [("s1", None), ("s2", "s1"), ("s3", "s2"), ("s4", "s3"), ("c1", "c2"), ("c2", "c1"), ("t1", "c1"),
             ("x1", "x1"), ("s3", "s0"), ("p1", "zz")]
    import hashlib

    def pad(name):
        h = hashlib.md5(name.encode()).hexdigest()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"
    events = []
    for i, (sid, prev) in enumerate(pairs):
        events.append(m.se_event(eid=f"6e1c2a5e-1f4b-4c0a-9a51-{i:012d}",
                                 co=m.contexts(m.session_ctx(session_id=pad(sid), previous=pad(prev) if prev else None))))
    enriched = pipeline.enrich(m.frame(spark, [m.row(1, m.body(events))]), load_registry(spark, small))
    got = {r["session_id"]: (r["root_session_id"], r["depth"]) for r in rep.session_chains(pipeline.good_events(enriched)).collect()}
    links = {}
    for sid, prev in pairs:
        if prev and prev != sid:
            links[sid] = min(links.get(sid, prev), prev)
    truth = chain_truth({pad(k): pad(v) for k, v in links.items()}, {pad(s) for s, _ in pairs})
    assert got == truth
    assert got[pad("s4")] == (pad("s0"), 2)
    assert got[pad("c1")] == (None, None) and got[pad("t1")] == (None, None)


def test_session_summary_and_identity(good, rows):
    sessions = collections.defaultdict(list)
    for r in rows:
        if r["session"] and r["session"].get("sessionId"):
            sessions[r["session"]["sessionId"]].append(r)
    got = {r["session_id"]: r for r in rep.session_summary(good).collect()}
    assert set(got) == set(sessions)
    for sid, evs in sessions.items():
        g = got[sid]
        assert g["n_events"] == len(evs)
        assert g["n_screen_views"] == sum(1 for e in evs if e["screen"] is not None)
        assert g["app_ids"] == sorted({e["app_id"] for e in evs if e["app_id"] is not None})
        assert g["first_event"] == min(e["derived_tstamp"] for e in evs)
    ids = {r["user_id"]: r for r in rep.user_identity_map(good).collect()}
    per_user = collections.Counter(r["user_id"] for r in rows if r["user_id"] is not None)
    assert {k: v["n_events"] for k, v in ids.items()} == dict(per_user)
    session_users = collections.defaultdict(set)
    for r in rows:
        if r["user_id"] is None:
            continue
        co = json.loads(r["fields"]["co"]) if "co" in r["fields"] else {"data": []}
        for c in co["data"]:
            if c["schema"].startswith(f"{SP}/client_session/") and isinstance(c["data"].get("userId"), str):
                session_users[r["user_id"]].add(c["data"]["userId"])
    assert {k: v["n_session_users"] for k, v in ids.items()} == {k: len(session_users[k]) for k in ids}


def test_referrers_internal_search_and_unknown(spark, small):
    refs = spark.createDataFrame([
        ("search", "Seekr", "WWW.Seekr.example", ["q", "query"]), ("search", "Seekr", "www.seekr.example", ["q"]),
        ("social", "Chat", "chat.example", None)], "medium string, source string, host string, query_params array<string>")
    urls = {1: "https://www.seekr.example/s?x=1&query=%E9%8C%A2+bag", 2: "https://m.wallet-portal.example/a",
            3: "https://elsewhere.example/", 4: "not a url", 5: "https://chat.example/?q=ignored"}
    events = [m.se_event(eid=f"6e1c2a5e-1f4b-4c0a-9a51-{i:012d}", e="pv", url="https://www.wallet-portal.example/",
                         refr=u, se_ca="", se_ac="") for i, u in urls.items()]
    good = pipeline.good_events(pipeline.enrich(m.frame(spark, [m.row(1, m.body(events))]), load_registry(spark, small)))
    got = {r["event_index"]: r for r in rep.classify_referrers(good, refs, ["wallet-portal.example"]).collect()}
    assert (got[0]["refr_medium"], got[0]["refr_source"], got[0]["refr_term"]) == ("search", "Seekr", "錢 bag")
    assert (got[1]["refr_medium"], got[1]["refr_source"], got[1]["refr_term"]) == ("internal", None, None)
    assert (got[2]["refr_medium"], got[2]["refr_source"]) == ("unknown", None)
    assert (got[3]["refr_medium"], got[3]["refr_urlhost"]) == ("unknown", None)
    assert (got[4]["refr_medium"], got[4]["refr_term"]) == ("social", None)
    assert got[0]["refr_urlport"] == 443 and got[0]["refr_urlpath"] == "/s"


def test_canonical_row_order_and_types(spark, small):
    from clickforge.operators.shred import CANONICAL_COLUMNS, project_canonical
    registry = load_registry(spark, small)
    good = pipeline.good_events(enriched_events(spark, small))
    out = project_canonical(good, registry)
    names = out.columns
    assert names[5:5 + len(CANONICAL_COLUMNS)] == CANONICAL_COLUMNS and len(CANONICAL_COLUMNS) == 128
    types = dict(out.dtypes)
    assert (types["derived_tstamp"], types["dvce_screenwidth"], types["br_cookies"], types["tr_total"]) == (
        "timestamp", "int", "boolean", "decimal(18,2)")
    assert any(c.startswith("contexts_com_snowplowanalytics_snowplow_client_session_1") for c in names)
    row = out.filter("event = 'struct'").first()
    assert row["contexts_com_snowplowanalytics_snowplow_client_session_1"]
