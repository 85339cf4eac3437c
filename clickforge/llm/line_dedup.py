"""Lines that many documents share, removed from every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """Hash of a line without outer white space and ASCII case; null for a blank line, which is never shared."""
    stripped = F.btrim(line, F.lit(BLANKS))
    return F.when(stripped != "", F.xxhash64(F.translate(stripped, UPPER, LOWER)))


def shared_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """(doc_id, line) for each key found in at least ``min_documents`` distinct documents.

    A document contributes each key once, and counts are combined before the
    shuffle, so a line found everywhere costs no more than a rare one.
    """
    lines = F.transform(F.split("text", "\n"), line_key)
    found = docs.select("doc_id", F.explode(F.array_compact(F.array_distinct(lines))).alias("line"))
    common = (found.groupBy("line").agg(F.count("*").alias("n_documents"))
              .where(F.col("n_documents") >= min_documents).select("line"))
    return found.join(common, "line")


def drop_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove from every text the lines found in at least ``min_documents`` documents.

    Lines are compared by a 64-bit hash of their normalised form; the others
    stay as they are, in their order.  Returns ``docs`` with the new text and the
    long columns n_lines and n_dropped (columns of those names are replaced).  A
    null or empty text is one empty line and becomes an empty text.  Rows that
    repeat a doc_id, or have none, count as one document each time.
    """
    shared = (shared_lines(docs, min_documents).groupBy(F.col("doc_id").alias("id"))
              .agg(F.collect_set("line").alias("shared")))
    texts = packed(docs, doc_id=F.col("doc_id"), lines=F.split(F.coalesce("text", F.lit("")), "\n"))
    kept = F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.coalesce(F.array_contains("shared", line_key(line)), F.lit(False))))
    left = texts.join(shared, F.col("doc_id").eqNullSafe(F.col("id")), "left").withColumn("kept", kept)
    return unpacked(left, docs.columns, text=F.array_join("kept", "\n"), n_lines=F.size("lines").cast("long"),
                    n_dropped=(F.size("lines") - F.size("kept")).cast("long"))
