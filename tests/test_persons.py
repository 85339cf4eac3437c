"""Persons equal a plain union of identifiers, also over long chains."""

from __future__ import annotations

from collections import Counter

from messages import body, contexts, frame, row, se_event, session_ctx

from clickforge.jobs.clickstream import load_registry
from clickforge.operators import pipeline
from clickforge.reports.persons import stitch_user_identities


def plain_persons(events: list[set]) -> list[tuple]:
    person, seen = {}, Counter(x for ids in events for x in ids)
    for ids in events:
        joined = set().union(*(person.get(x, {x}) for x in ids))
        person |= {x: joined for x in joined}
    name = lambda x: f"{x[0]}:{x[1]}".encode()
    return sorted((*x, min(map(name, own)).decode(), len(own), seen[x]) for x, own in person.items())


def test_persons_equal_a_plain_union(spark, small):
    # made-up ids: a chain of 40 devices, a user without anything else, equal values of different kinds, empty values
    wanted = [(f"u{i}", f"d{i + shift}", None) for i in range(40) for shift in (0, 1)]
    wanted += [("alone", None, None), ("same", None, None), (None, "same", "same"), ("", "", "c1"), ("é", "z", "c1"), ("é", "z", "c1")]
    rows, events = [], []
    for i, (user, device, client) in enumerate(wanted):
        fields = {"uid": user, "duid": device, "co": client and contexts(session_ctx(user=client), session_ctx(user="c0"))}
        event = se_event(f"6e1c2a5e-1f4b-4c0a-9a51-{i:012d}") | fields
        rows.append(row(i, body([{k: v for k, v in event.items() if v is not None}])))
        clients = [("client", client), ("client", "c0")] if client else []
        events.append({(k, v) for k, v in [("user", user), ("device", device), *clients] if v})
    registry = load_registry(spark, small)
    good = pipeline.good_events(pipeline.enrich(frame(spark, rows), registry))
    assert good.count() == len(rows)
    assert sorted(tuple(r) for r in stitch_user_identities(good, registry).collect()) == plain_persons(events)
