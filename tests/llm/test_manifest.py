"""Manifest digests, proofs and folded roots against plain hashing of whole trees."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickforge.llm.manifest import build_manifest, check_documents, row_digest

SCHEMA = "doc_id long, source string, digest string, found string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        out.append(nodes)
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for own in by_source.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3]))
    trees = {s: levels([r[2] for r in by_source[s]]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    out = []
    for k, source in enumerate(order):
        for i, (doc_id, _, digest, found) in enumerate(by_source[source]):
            beside, new = [], found
            for tree, at in ((trees[source], i), (top, k)):
                for level in tree[:-1]:
                    run = level[at // 16 * 16:at // 16 * 16 + 16]
                    left, right = run[:at % 16], run[at % 16 + 1:]
                    beside += left + right
                    new, at = sha(*left, new, *right), at // 16
            out.append((doc_id, digest, trees[source][-1][0], top[-1][0], sha(*beside), new))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 17, "é": 16, "z": 300}, {str(i): 1 + i % 3 for i in range(40)}])
def test_tree_equals_plain_hashing(spark, scratch, sizes):
    rng = random.Random(1)
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            digest = sha(str(source), str(i // 2))  # with repeated rows
            rows.append((None if i == 3 else i // 2, source, digest, digest if rng.random() < 0.7 else sha("changed", str(i))))
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = [tuple(r) for r in check_documents(spark, build_manifest(table, f"{scratch}/manifest")).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_empty_table(spark, scratch):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA), f"{scratch}/manifest")
    assert manifest.root is None and check_documents(spark, manifest).count() == 0


def test_row_digest_parts_values_and_marks_nulls(spark):
    table = spark.createDataFrame([(7, "é", None), (None, "", "a")], "a long, b string, c string")
    got = [r[0] for r in table.select(row_digest(table.a, table.b, table.c)).collect()]
    assert got == [sha("1:72:é-"), sha("-0:1:a")]
