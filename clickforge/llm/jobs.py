"""The operators of this package, applied to the tables of a folder.

``$TOKENIZER_DIR`` names the folder of tokenizer and SentencePiece models.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import byte_pairs
from clickforge.llm.licenses import scan_licenses
from clickforge.llm.line_dedup import drop_shared_lines
from clickforge.llm.line_quality import clean_lines
from clickforge.llm.mixing import mix_sources
from clickforge.llm.near_duplicates import near_duplicates
from clickforge.llm.pieces import encode_documents
from clickforge.llm.quality_cnn import fit_quality, score_quality
from clickforge.llm.spot_signatures import compare_with_next, fingerprint, likeness
from clickforge.llm.token_shards import shard_checksums, write_token_shards
from clickforge.llm.toxicity import fit_toxicity, score_toxicity
from clickforge.session import scratch_path
from clickforge.sources.tables import read_table

LEAST_SCORE = 0.3  # from which a label is predicted


def model_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int):
    """Which of ``parts`` folds a document is in, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_file("piece_bpe_32k.model").read_bytes())
    return encoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids", "decoded")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= LEAST_SCORE).cast("int").alias("predicted"), "toxic_evidence")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the line rules for every document."""
    cleaned = clean_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "n_removed_lines", "n_removed_words")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in ten or more documents, dropped from all; a digest of the text that stays."""
    left = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are or name."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike by 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=80, words=4)


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited form and to the next document."""
    compared = compare_with_next(read_table(spark, folder, "documents"))
    own = F.col("signatures")
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(own).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_signatures")).alias("near_edited"),
        likeness(own, F.col("next_signatures")).alias("near_next"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= LEAST_SCORE).cast("int").alias("predicted"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as compressed shards and read back."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), path, model_file("word_bpe_49k.json").read_text())
    return shard_checksums(spark, path)


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests of the ids and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_documents(docs, model_file("byte_bpe_multi_50k.tiktoken").read_bytes())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
