"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest
from rows import documents, frame

from clickforge.operators import components
from clickforge.operators.components import connected_components
from clickforge.llm.near_duplicates import near_duplicates


def all_pairs(rows, words, percent):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {doc_id: doc_id for doc_id in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {(doc_id, len(sets[doc_id]), root[doc_id], doc_id == root[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_all_pairs(spark, words):
    rows = documents()
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), 80, words).collect()} == all_pairs(rows, words, 80)


def test_chain_of_edits_is_one_group(spark, monkeypatch):
    monkeypatch.setattr("clickforge.llm.near_duplicates.BLOCK", 4)  # so that blocks of a cluster are compared too
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[6 * i:] + [f"n{j}" for j in range(6 * i)]), "en", "a", 0) for i in range(14)]
    got = {tuple(r) for r in near_duplicates(frame(spark, rows), 80, 4).collect()}
    assert got == all_pairs(rows, 4, 80) and {r[2] for r in got} == {0}


def test_large_cluster_of_near_copies_and_others(spark, monkeypatch):
    monkeypatch.setattr("clickforge.llm.near_duplicates.BLOCK", 5)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base + [f"n{i}"]), "en", "a", 0) for i in range(30)]
    rows += [(100 + i, " ".join(base[12:] + [f"m{j}" for j in range(12 + i % 3)]), "en", "a", 0) for i in range(12)]
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), 80, 4).collect()} == all_pairs(rows, 4, 80)


def test_one_doc_id_with_two_texts_joins_their_groups(spark):
    a, b = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(3, a, "", "", 0), (4, b, "", "", 0), (5, a + " x", "", "", 0), (5, b + " y", "", "", 0), (6, "else", "", "", 0)]
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(frame(spark, rows)).collect())
    assert got == [(3, 3), (4, 3), (5, 3), (5, 3), (6, 6)]


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a quiet river runs past the old stone mill"
    rows = [(5, text, None, None, None), (5, text, None, None, None), (None, text, None, None, None),
            (7, None, None, None, None)]
    got = sorted((tuple(r) for r in near_duplicates(frame(spark, rows)).collect()), key=str)
    assert got == sorted([(5, 5, 5, True), (5, 5, 5, True), (None, 5, 5, False), (7, 0, 7, True)], key=str)
    assert near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_links_that_are_stars_take_no_round(spark, monkeypatch):
    written, write = [], components._written
    monkeypatch.setattr(components, "_written", lambda links: written.append(links) or write(links))
    links = spark.createDataFrame([(1, 5), (6, 1), (1, 5), (2, 9), (3, 3)], "a long, b long")
    assert sorted(tuple(r) for r in connected_components(links).collect()) == [(1, 1), (2, 2), (5, 1), (6, 1), (9, 2)]
    assert len(written) == 1
