"""Close the gaps of a stream's outputs from the capture archive.

A stream that stood still for longer than its hub keeps messages never reads
them.  The archive still has them: a message that left neither a good event nor a
bad row is loaded now, into the same outputs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators import pipeline
from clickforge.operators.envelope import MESSAGE_KEY
from clickforge.operators.registry import Registry
from clickforge.session import scratch_path
from clickforge.sinks.writers import append_bad_rows, append_events, publish_loads, read_bad_rows
from clickforge.streaming.ingest import bad_rows_path, events_path

KEY_SCHEMA = "namespace string, hub string, partition string, sequence_number bigint, load_id string"


def _finished_loads(spark: SparkSession, path: str) -> int:
    """How many gap loads have written both outputs."""
    try:
        return spark.read.schema("load_id string").parquet(path).count()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def missing_messages(spark: SparkSession, archived: DataFrame, out_root: str, unfinished: str) -> DataFrame:
    """Keys of archived messages without any row in the outputs; rows of load ``unfinished`` don't count."""
    path = scratch_path(spark, "archived-keys")
    archived.select(*MESSAGE_KEY).distinct().write.parquet(path)
    keys = spark.read.parquet(path)
    # one row for each hub; its range of sequence numbers spares reading most of the outputs
    ranges = keys.groupBy("namespace", "hub").agg(F.min("sequence_number").alias("lo"), F.max("sequence_number").alias("hi"))
    covered = reduce(or_, [(F.col("namespace") == r["namespace"]) & (F.col("hub") == r["hub"])
                           & F.col("sequence_number").between(r["lo"], r["hi"]) for r in ranges.collect()], F.lit(False))
    events = spark.read.schema(KEY_SCHEMA).parquet(events_path(out_root))
    known = events.unionByName(read_bad_rows(spark, bad_rows_path(out_root)).select(*events.columns))
    known = known.filter(covered & (F.col("load_id") != unfinished)).select(*MESSAGE_KEY)
    return keys.join(known, MESSAGE_KEY, "left_anti")


def fill_stream_gaps(spark: SparkSession, archived: DataFrame, registry: Registry, out_root: str, as_of=None,
                     v_etl: str = pipeline.DEFAULT_ETL_VERSION, target_table: str | None = None) -> DataFrame:
    """Load the archived messages (tracker envelope) that never reached the stream's outputs under ``out_root``.

    Returns the good events added.  A run that broke off is done again under
    the same load id and replaces what it had written; a further run adds nothing.
    Don't run it while the stream is still catching up with the same messages.
    """
    finished = f"{out_root.rstrip('/')}/_gap_loads"
    load_id = f"gap-{_finished_loads(spark, finished)}"
    found = scratch_path(spark, "missing-keys")
    missing_messages(spark, archived, out_root, load_id).write.parquet(found)
    lost = archived.join(spark.read.parquet(found), MESSAGE_KEY, "left_semi")
    enriched = pipeline.for_outputs(pipeline.enrich(lost, registry, as_of=as_of, v_etl=v_etl)).persist()
    try:
        good = pipeline.flatten_tracker_events(enriched).withColumn("load_id", F.lit(load_id))
        append_events(good, events_path(out_root))
        append_bad_rows(pipeline.format_bad_rows(enriched, as_of=as_of).withColumn("load_id", F.lit(load_id)),
                        bad_rows_path(out_root))
        if not enriched.isEmpty():
            spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(finished)
    finally:
        enriched.unpersist()
    if target_table:
        publish_loads(spark, target_table, good.schema, events_path(out_root), [load_id],
                      database_root=f"{out_root.rstrip('/')}/catalog")
    added = spark.read.schema(good.schema).parquet(events_path(out_root)).filter(F.col("load_id") == load_id)
    return added.select(*pipeline.FLAT_COLUMNS)
