"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
what a stage returns as Parquet in the cluster's shared folder, and the next one
reads it from there, so a lost executor repeats one stage's tasks at most.

The first stage gives each row a key of its own, ``ROW``.  Later stages tell rows
apart by it, since doc_ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.jobs import LEAST_SCORE, model_file
from clickforge.llm.line_dedup import drop_shared_lines
from clickforge.llm.mixing import mixed_documents
from clickforge.llm.near_duplicates import near_duplicates
from clickforge.llm.pieces import encode_documents
from clickforge.llm.toxicity import fit_toxicity, score_toxicity
from clickforge.session import scratch_path
from clickforge.sources.tables import read_table

ROW = "corpus_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted toxic, each with its key."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    clean = score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("toxicity") < LEAST_SCORE)
    return clean.select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; n_chars follows the text."""
    left = drop_shared_lines(docs, min_documents=10)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest doc_id in each group of near duplicates (sets of five-word shingles alike by 0.8)."""
    groups = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"), percent=80, words=5)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")
    kept = members.groupBy("component_id").agg(first).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of all sources to target weights takes them."""
    return mixed_documents(docs, key=ROW)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document of the mix, with the text they decode to."""
    return encode_documents(docs.select("doc_id", "source", "text"), model_file("piece_bpe_32k.model").read_bytes()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{place}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
