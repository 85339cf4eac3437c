"""Mix sources to target weights with a golden-ratio schedule of equal-token blocks.

The mix is a line of slots.  Slot n has the point frac(n * golden ratio), and
the source whose interval of cumulative weights holds that point fills it, so
every stretch of the mix has the sources in their target shares.  The documents
of a source stand in a fixed shuffled order; its k-th slot takes the k-th block
of its words, and starts over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked
from clickforge.session import checkpoint_root

GOLDEN = 0.6180339887498949
WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
SOURCES = pa.schema([("place", pa.int32()), ("source", pa.string()), ("source_size", pa.int64()),
                     ("target", pa.float64()), ("words", pa.int64()), ("turns", pa.int64())])
GROUP = 20_000  # documents, or slots, whose running count is formed in one task


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words each source gives to a mix of ``share`` times all words.

    Sources in code-point order, None last, take ``weights`` in turn.  None
    gives more than ``most`` times its size; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[name] for name in open_)
        over = {name for name in open_ if level * weight[name] > most * sizes[name]}
        for name in over or open_:
            targets[name] = most * sizes[name] if over else level * weight[name]
            left -= targets[name]
        open_ -= over or open_
    return targets


def schedule(spark, targets: Sequence[int], block_words: int) -> DataFrame:
    """(slot, place, turn): the source that fills each slot, and how many slots it filled before.

    Every source also has one opening slot, so that the smallest still takes part.
    """
    total = max(1, sum(targets))
    bounds = F.array(*(F.lit(upto / total) for upto in accumulate(targets[:-1])), F.lit(2.0))
    slots = (spark.range(sum(targets) // block_words)
             .select("id", (F.size(F.filter(bounds, lambda b: b <= F.col("id") * GOLDEN % 1))).alias("place"))
             .union(spark.range(len(targets)).select(F.col("id") - len(targets), F.col("id").cast("int")))
             .withColumn("part", F.floor(F.col("id") / GROUP)))
    before = (slots.groupBy("place", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(W.partitionBy("place").orderBy("part")) - F.col("n")))
    turn = F.col("before") + F.row_number().over(W.partitionBy("place", "part").orderBy("id")) - 1
    return slots.join(before, ["place", "part"]).select(F.col("id").alias("slot"), "place", turn.alias("turn"))


def word_positions(sized: DataFrame, ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``start``: the words before each document in its source's shuffled order.

    Each source is dealt into groups by a hash of the first of ``ids`` that is not
    null; running sums over the groups and inside each group replace one long
    running sum over the source.
    """
    order = F.xxhash64(F.coalesce(*ids), F.lit("mix"))
    counts = sized.groupBy("place").agg(F.ceil(F.count("*") / GROUP).alias("n_parts"))
    dealt = (sized.join(counts, "place").withColumn("order", order)
             .withColumn("part", F.pmod(F.col("order"), F.col("n_parts"))))
    before = (dealt.groupBy("place", "part").agg(F.sum("size").alias("n"))
              .withColumn("before", F.sum("n").over(W.partitionBy("place").orderBy("part")) - F.col("n")))
    running = F.sum("size").over(W.partitionBy("place", "part").orderBy("order", *ids, "size")
                                 .rowsBetween(W.unboundedPreceding, 0))
    return (dealt.join(before.drop("n"), ["place", "part"])
            .withColumn("start", F.col("before") + running - F.col("size")).drop("order", "part", "n_parts", "before"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, key: str = "doc_id") -> DataFrame:
    """Plan a mix: one row per document and slot that takes words of it.

    Returns doc_id, source, size, source_size, target (words its source gives),
    slot, copy (0 for the first use of the document), first_word and n_words.  A
    document that no slot takes has one row with a null slot and 0 words; so has
    a null or blank text.  Blocks of one source are equally long, close to
    ``block_words``, and add up to its target, rounded.  Documents without a
    source form a source of their own.  The plan depends on nothing but the rows.
    Where doc_ids repeat or are null, ``key`` can name a column that tells the rows
    apart; the plan then has it too.
    The sources' totals, one row each, pass through the driver.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ids = list(dict.fromkeys(["doc_id", key]))
    sized = docs.select(*ids, "source", n_words(F.col("text")).alias("size")).checkpoint()
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, share, most)
    names = list(targets)
    rounded = [round(targets[name]) for name in names]
    slots = schedule(spark, rounded, block_words).checkpoint()
    turns = {r["place"]: r["n"] for r in slots.groupBy("place").agg(F.count("*").alias("n")).collect()}
    # an Arrow table, since Spark would send a list of rows through Python workers, which then keep their memory
    sources = spark.createDataFrame(pa.table(
        [range(len(names)), names, [totals[name] for name in names], [targets[name] for name in names], rounded,
         [turns[i] for i in range(len(names))]], schema=SOURCES))
    placed = sized.alias("d").join(F.broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    placed = word_positions(placed.select(*ids, "d.source", "size", "place", "source_size", "target", "words", "turns"), ids)
    # word x of a source's line is in its block k = ((x + 1) * turns - 1) div words, which begins at k * words div turns
    copies = placed.withColumn("copy", F.explode_outer(F.expr(
        "if(size > 0 and start < words, sequence(0L, (words - start - 1) div source_size), null)")))
    blocks = (copies.withColumn("a", F.expr("start + copy * source_size"))
              .withColumn("b", F.expr("least(a + size, words)"))
              .withColumn("turn", F.explode_outer(F.expr(
                  "sequence((cast(a + 1 as decimal(20)) * turns - 1) div words, (cast(b as decimal(20)) * turns - 1) div words)")))
              .withColumn("first", F.expr("greatest(a, (cast(turn as decimal(20)) * words) div turns)"))
              .withColumn("last", F.expr("least(b, (cast(turn + 1 as decimal(20)) * words) div turns)")))
    return (blocks.join(slots, ["place", "turn"], "left")
            .select(*ids, "source", "size", "source_size", "target", "slot", "copy",
                    F.expr("first - a").alias("first_word"), F.expr("coalesce(last - first, 0L)").alias("n_words")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents of a mix, whole: each as often as the mix takes its first word, with the columns of ``docs``.

    ``key`` names a column whose values are all different.
    """
    plan = mix_sources(docs, key=key, **options).where("first_word = 0").select(F.col(key).alias("id"))
    return unpacked(packed(docs, key=F.col(key)).join(plan, F.col("key").eqNullSafe(F.col("id"))), docs.columns)
