"""The stages of the corpus pipeline on rows whose doc_ids repeat or are null; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from rows import frame

from corpus_pipeline import ROW, drop_near_duplicates, drop_toxic, mix

RIVER = "a quiet river runs past the old stone mill"
LAMP = "seven copper lamps hang over the long garden table"


def test_first_stage_gives_each_row_a_key(spark, tmp_path):
    rows = [(i // 2 if i % 5 else None, f"{RIVER} {i}", "en", "a", 0) for i in range(40)]
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    keys = [r[ROW] for r in drop_toxic(spark, frame(spark, rows), str(tmp_path)).collect()]
    assert len(set(keys)) == len(keys) == 40


def test_near_duplicates_are_dropped_by_row(spark):
    rows = [(5, RIVER), (3, RIVER), (3, RIVER), (5, LAMP), (None, RIVER), (None, LAMP), (None, "w x y z"), (None, "w x y z"), (None, None)]
    docs = frame(spark, [(i, text, "en", "a", key) for key, (i, text) in enumerate(rows)]).withColumn(ROW, F.col("n_chars"))
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(
        [(3, RIVER), (5, LAMP), (None, "w x y z"), (None, None)])


def test_mix_takes_rows_not_doc_ids(spark):
    rows = [(None if i % 2 else 7, f"{RIVER} {i}", "en", "ab"[i % 3 == 0], i) for i in range(40)]
    mixed = mix(spark, frame(spark, rows).withColumn(ROW, F.col("n_chars")), "").collect()
    assert mixed and max(Counter(r[ROW] for r in mixed).values()) <= 2


def test_documents_predicted_toxic_are_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("corpus_pipeline.fit_toxicity", lambda docs, labels: None)
    monkeypatch.setattr("corpus_pipeline.score_toxicity", lambda docs, index: docs.withColumn("toxicity", F.col("n_chars") / 100))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    docs = frame(spark, [(score, RIVER, "en", "a", score) for score in (0, 29, 30, 40, 60)])
    assert {r["doc_id"] for r in drop_toxic(spark, docs, str(tmp_path)).collect()} == {0, 29}
