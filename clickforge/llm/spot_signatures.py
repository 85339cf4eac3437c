"""Document fingerprints after SpotSigs: chains of content words that follow common words.

Wherever a common word stands, the next ``CHAIN`` content words form a spot
signature.  Running text has many of them, while menus, tables and other page
furniture have few.  The set of a document's signatures is its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickforge.session import checkpoint_root

CHAIN = 2
# The most common function words of English, German, French and Spanish
ANCHORS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was were with",
    "de": "auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "fr": "au avec ce dans des du elle en est et il la le les on ou par pas pour que qui sur un une",
    "es": "al como con de del el es las lo los más no para por se su una y",
}
SPACE = r"\x20\x09-\x0D"


def spot_signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the spot signatures of a text (array<int>).

    A text without any, such as an empty or very short one, has the hash of the
    whole text as its only signature, so that equal texts have equal fingerprints.
    """
    anchors = "|".join(sorted({word for words in ANCHORS.values() for word in words.split()}))
    text = F.coalesce(text, F.lit(""))
    # common words become a mark; chains then run over marks, which are taken out before hashing
    marked = F.regexp_replace(F.lower(text), rf"(?<![^{SPACE}])(?:{anchors})(?![^{SPACE}])", "\x01")
    word, gap = rf"[^\x01{SPACE}]+", rf"[\x01{SPACE}]+"
    chains = F.regexp_extract_all(marked, F.lit(rf"\x01(?={gap}({word}(?:{gap}{word}){{{CHAIN - 1}}}))"), F.lit(1))
    hashes = F.transform(chains, lambda chain: F.hash(F.translate(chain, "\x01 \t\n\x0b\x0c\r", "")))
    return F.when(F.size(chains) > 0, F.array_sort(F.array_distinct(hashes))).otherwise(F.array(F.hash(text)))


def fingerprint(signatures: Column) -> Column:
    """A fingerprint's text form: its signatures as numbers, separated by commas."""
    return F.array_join(signatures.cast("array<string>"), ",")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 where their lengths alone keep it below ``at_least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(shorter >= at_least * longer, common / (F.size(a) + F.size(b) - common)).otherwise(F.lit(0.0))


def similar_fingerprints(signed: DataFrame, at_least: float = 0.8) -> DataFrame:
    """(a, b, likeness): pairs of different fingerprints whose similarity reaches ``at_least``.

    ``signed`` has doc_id and signatures.  Equal fingerprints count once, under
    their smallest doc_id.  Sets are partitioned by length so that similar ones
    lie in the same or the next partition.  Two sets that similar share one of
    the first signatures of each, with the rarest first, so only those are joined.
    """
    sets = signed.groupBy("signatures").agg(F.min("doc_id").alias("id"))
    found = sets.select("id", "signatures", F.explode("signatures").alias("signature"))
    rarity = found.groupBy("signature").agg(F.count("*").alias("n"))
    ranked = (found.select("id", "signature").join(rarity, "signature").groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("ranked")))
    first = F.size("ranked") - F.ceil(F.size("ranked") * at_least - 1e-9) + 1
    length = F.floor(F.log(F.size("ranked").cast("double")) / -F.log(F.lit(at_least)))
    probes = ranked.select("id", F.size("ranked").alias("size"), length.alias("length"),
                           F.explode(F.slice("ranked", F.lit(1), first.cast("int"))).alias("probe"))
    near = probes.withColumn("length", F.explode(F.array("length", F.col("length") + 1)))
    pairs = (near.alias("x").join(probes.alias("y"), ["length", "probe"])
             .where("x.id != y.id and least(x.size, y.size) >= %r * greatest(x.size, y.size)" % at_least)
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    left, right = (sets.select(F.col("id").alias(k), F.col("signatures").alias(f"set_{k}")) for k in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", likeness(F.col("set_a"), F.col("set_b"), at_least).alias("likeness"))
            .where(F.col("likeness") >= at_least))


def next_documents(ids: DataFrame) -> DataFrame:
    """Add next_id: the next smaller doc_id, and for the smallest the largest; ``ids`` has distinct doc_id.

    Ids are range partitioned, so that each task orders its own range, and only
    the ends of the ranges are put in order together.
    """
    checkpoint_root(ids.sparkSession)
    ranges = ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()).checkpoint()
    ends = ranges.groupBy("range").agg(F.max("doc_id").alias("largest"))
    below = ends.select("range", F.coalesce(F.lag("largest").over(W.orderBy("range")),
                                            F.max("largest").over(W.partitionBy())).alias("below"))
    inside = F.lead("doc_id").over(W.partitionBy("range").orderBy(F.desc("doc_id")))
    return (ranges.withColumn("inside", inside).join(below, "range")
            .withColumn("next_id", F.coalesce("inside", "below")).drop("inside", "below", "range"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and its neighbour.

    In the edited text the last third (rounded down) gives way to as much from
    the start of the next document by descending doc_id; the last one takes from
    the first.  Returns doc_id, n_chars, edited (text), signatures,
    edited_signatures and next_signatures.  A null text is empty.  Where a doc_id
    repeats, each row takes from one of the next id's rows, the smallest text.
    """
    signed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    order = next_documents(signed.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n_chars")))
    signed = signed.withColumn("signatures", spot_signatures(F.col("text")))
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"),
                          F.floor(F.col("n_chars") / 3).cast("int").alias("n_taken"))
    given = (signed.join(wanted, "doc_id")
             .select(F.col("for_id").alias("doc_id"), F.struct(F.expr("substring(text, 1, n_taken)").alias("start"),
                                                               "signatures").alias("next"))
             .groupBy("doc_id").agg(F.min("next").alias("next")))
    n_chars = F.char_length("text")
    kept = n_chars - F.floor(n_chars / 3)
    edited = F.concat(F.substring("text", F.lit(1), kept.cast("int")),
                      F.substring("next.start", F.lit(1), F.floor(n_chars / 3).cast("int")))
    return (signed.join(given, "doc_id")
            .select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "signatures",
                    F.col("next.signatures").alias("next_signatures"))
            .withColumn("edited_signatures", spot_signatures(F.col("edited"))))
