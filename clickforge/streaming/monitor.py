"""Live traffic monitor: good events, bad rows and users per app and minute of collection.

The stream runs the shared transform in ``foreachBatch`` and writes, per
micro-batch, compact partial results: counts per (app, minute) and the
distinct (app, minute, user) triples.  Partials are keyed by batch and
overwritten on retry, so restarts never double count, and no event is
dropped for lateness (there is no watermark).  The monitor view sums the
partials and counts distinct users exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickforge.operators import pipeline
from clickforge.operators.envelope import MESSAGE_KEY
from clickforge.operators.registry import Registry
from clickforge.sinks.writers import write_partitioned
from clickforge.sources.envelope import read_event_stream
from clickforge.streaming.ingest import query_id

WINDOW = "1 minute"


def minute(col: str) -> F.Column:
    return F.window(F.col(col), WINDOW)["start"]


def rated_rows(enriched: DataFrame) -> DataFrame:
    """App, minute and user of each good event and bad row: all that the figures are made of."""
    rows = enriched.select(
        F.try_element_at("fields", F.lit("aid")).alias("_aid"), "is_good", "user_id", "app_id",
        minute("collector_tstamp").alias("window_start"))
    app = F.when(F.col("is_good"), F.col("app_id")).otherwise(F.nullif(F.col("_aid"), F.lit("")))
    return rows.select(app.alias("app_id"), "window_start", "is_good", "user_id")


def partials(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts per app and minute, distinct users per app and minute) of one batch's ``rated_rows``."""
    counts = rows.groupBy("app_id", "window_start").agg(
        F.sum(F.when(F.col("is_good"), 1).otherwise(0)).cast("bigint").alias("n_events"),
        F.sum(F.when(~F.col("is_good"), 1).otherwise(0)).cast("bigint").alias("n_bad_rows"))
    users = rows.filter(F.col("is_good") & F.col("user_id").isNotNull()).select(
        "app_id", "window_start", "user_id").distinct()
    return counts, users


def live_event_rate_stream(spark: SparkSession, source: str, registry: Registry, out_root: str,
                           checkpoint: str, as_of=None, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    root = out_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}"
        rows = rated_rows(pipeline.enrich(batch, registry, as_of=as_of, distinct=True)).persist()
        try:
            counts, users = partials(rows)
            write_partitioned(counts.withColumn("load_id", F.lit(load_id)), f"{root}/counts", ["load_id"])
            write_partitioned(users.withColumn("load_id", F.lit(load_id)), f"{root}/users", ["load_id"])
        finally:
            rows.unpersist()

    stream = read_event_stream(spark, source, max_files_per_trigger=max_files_per_trigger).dropDuplicates(MESSAGE_KEY)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_event_rate_view(spark: SparkSession, out_root: str) -> DataFrame:
    """Current figures: one row per (app_id, window_start)."""
    root = out_root.rstrip("/")
    counts = spark.read.schema(
        "app_id string, window_start timestamp, n_events bigint, n_bad_rows bigint, load_id string"
    ).parquet(f"{root}/counts")
    users = spark.read.schema("app_id string, window_start timestamp, user_id string, load_id string").parquet(
        f"{root}/users")
    totals = counts.groupBy("app_id", "window_start").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_bad_rows").alias("n_bad_rows"))
    distinct_users = users.groupBy("app_id", "window_start").agg(F.countDistinct("user_id").alias("n_users"))
    joined = totals.alias("t").join(
        distinct_users.alias("u"),
        F.col("t.app_id").eqNullSafe(F.col("u.app_id")) & (F.col("t.window_start") == F.col("u.window_start")),
        "left")
    return joined.select(F.col("t.app_id").alias("app_id"), F.col("t.window_start").alias("window_start"),
                         "n_events", "n_bad_rows", F.coalesce(F.col("n_users"), F.lit(0)).alias("n_users"))
