"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Every round points each node and its neighbours at the smallest of them,
    first over larger and then over smaller neighbours, so the number of
    rounds grows with the logarithm of the longest chain.  A hub with very many
    neighbours is only ever aggregated with a map-side minimum and joined.
    Each round is written to the shared folder, which cuts the lineage and tells
    the next round's joins the true sizes.  The rounds end as soon as every
    component is a star, so links that are stars already need none.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = _written(edges)
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        edges = _written(small)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour and no larger one, or only larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("smaller").alias("n"), F.max("larger").alias("hub")).where("n + hub > 1").isEmpty()


def _written(links: DataFrame) -> DataFrame:
    path = scratch_path(links.sparkSession, "components")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)
