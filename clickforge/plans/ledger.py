"""The run ledger: an append-only history of load runs and its latest-state view.

A run is (config_id, environment_name, run_id).  Every status change appends
a new version instead of updating in place, so the ledger works on plain
Parquet and keeps full history.  The latest state of a run is its row with
the highest version, then latest update and create time, then status
ascending.  It is computed with a partial aggregation (``min_by``), so even
a run with very many versions never needs a sort of its whole group.

``run_id = max + 1`` is safe only with one planner per config at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

RUN_KEY = ["config_id", "environment_name", "run_id"]

LEDGER_SCHEMA = StructType([
    StructField("run_id", IntegerType()),
    StructField("config_id", LongType()),
    StructField("environment_name", StringType()),
    StructField("start_run_timestamp", TimestampType()),
    StructField("end_run_timestamp", TimestampType()),
    StructField("target_table_name", StringType()),
    StructField("last_known_status", StringType()),
    StructField("first_processed_record_timestamp", TimestampType()),
    StructField("last_processed_record_timestamp", TimestampType()),
    StructField("final_records_processed", LongType()),
    StructField("create_timestamp", TimestampType()),
    StructField("update_timestamp", TimestampType()),
    StructField("version", IntegerType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

STATUSES = ("running", "success", "failed", "stopped")


def conform(df: DataFrame) -> DataFrame:
    """Ledger columns in order with the ledger's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def latest_state(ledger: DataFrame) -> DataFrame:
    """One row per run: its current state."""
    rows = conform(ledger)
    order = F.struct(
        (-F.col("version")).alias("v"),
        (-F.unix_micros("update_timestamp")).alias("u"),
        (-F.unix_micros("create_timestamp")).alias("c"),
        F.col("last_known_status").alias("s"),
    )
    picked = rows.groupBy(*RUN_KEY).agg(F.min_by(F.struct(*LEDGER_COLUMNS), order).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS])


class RunLedger:
    """A ledger made of a base table (possibly read-only) plus runs appended to ``path``."""

    def __init__(self, spark: SparkSession, base: DataFrame, path: str):
        self.spark = spark
        self.base = conform(base)
        self.path = path

    def appended(self) -> DataFrame:
        """Rows appended so far (every batch folder under ``path``)."""
        try:
            return conform(self.spark.read.schema(LEDGER_SCHEMA)
                           .option("recursiveFileLookup", "true").parquet(self.path))
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def frame(self) -> DataFrame:
        """All ledger rows: base and appended."""
        return self.base.unionByName(self.appended())

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as one new batch of versions and return that batch as written.

        The batch is materialised before it is returned, so rows computed from
        the ledger itself (such as ``max(run_id) + 1``) are not recomputed
        against the grown ledger.  It is one file, so readers see all of it or nothing.
        """
        batch = f"{self.path.rstrip('/')}/batch-{uuid.uuid4().hex}"
        conform(rows).coalesce(1).write.mode("errorifexists").parquet(batch)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(batch)

    def latest(self) -> DataFrame:
        return latest_state(self.frame())
