"""The mix meets its targets, spreads the sources evenly and is the same on every run."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import documents, frame

from clickforge.llm.mixing import mix_sources, mixed_documents, source_targets


def test_targets_reshare_what_small_sources_cannot_give():
    assert source_targets({"b": 100, "a": 10, None: 100}, (5, 2, 1), 1.5, 2.0) == pytest.approx(
        {"a": 20, "b": 2 / 3 * 295, None: 295 / 3})
    assert source_targets({}, (1,), 1.5, 2.0) == {}
    assert source_targets({"a": 0}, (1,), 1.5, 2.0) == {"a": 0}


def test_mix_takes_each_sources_target(spark):
    rows = documents()
    docs = frame(spark, rows)
    plan = mix_sources(docs, block_words=64).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    taken, by_source, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        taken[r["doc_id"]] += r["n_words"]
        by_source[r["source"]] += r["n_words"]
        target[r["source"]] = r["target"]
        assert r["size"] == size[r["doc_id"]] and (r["n_words"] > 0) == (r["slot"] is not None)
    assert set(taken) == set(size) and all(taken[i] <= 2 * size[i] for i in size)
    assert by_source == {name: round(words) for name, words in target.items()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, plan)) == sorted(map(str, mix_sources(docs.repartition(3), block_words=64).collect()))


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    rows = [(i, "w " * 500, None, "ab"[i % 2], 0) for i in range(200)]
    slots = (mix_sources(frame(spark, rows), (3, 1), 0.8, 2.0, 100).where("slot >= 0").groupBy("slot")
             .agg(F.first("source").alias("source")).orderBy("slot").collect())
    for start in range(0, len(slots) - 40, 40):
        assert abs(sum(r["source"] == "a" for r in slots[start:start + 40]) - 30) <= 2


def test_whole_documents_keep_their_columns(spark):
    docs = frame(spark).withColumns({"id": F.lit(1), "slot": F.lit(2), "size": F.lit(3)})
    mixed = mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixed.exceptAll(docs.union(docs)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_planning_a_mix_starts_no_python_workers(spark, monkeypatch):
    docs = frame(spark).cache()
    expected = mix_sources(docs, block_words=64).count()
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert mix_sources(docs, block_words=64).count() == expected
