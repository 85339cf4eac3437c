"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[pa.Table, np.ndarray]:
    """Whole texts of at most ``per_label`` documents of each label, and how many rows each label has in all.

    ``labels`` has doc_id and label (0 or 1); other labels are ignored.  The
    sample is the same on every run: rows are taken in the order of a hash of
    doc_id.  Returns a table (doc_id, text, label) and the counts of labels 0 and 1.
    """
    rows = labels.where("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "label")
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = None
    for label in (0, 1):
        part = rows.where(F.col("label") == label).orderBy(order, "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", F.col("label").cast("long").alias("label")).toArrow().sort_by("doc_id"))
    return found, np.array([counts.get(0, 0), counts.get(1, 0)], float)
