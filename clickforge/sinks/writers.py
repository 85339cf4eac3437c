"""Replay-safe sinks for events and bad rows, and table registration.

Every write carries a ``load_id`` (a run or a stream batch) and uses dynamic
partition overwrite, so retrying a load or a micro-batch replaces exactly
its own output and never appends it twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

BAD_ROW_SCHEMA = StructType([
    StructField("namespace", StringType()),
    StructField("hub", StringType()),
    StructField("partition", StringType()),
    StructField("sequence_number", LongType()),
    StructField("event_index", IntegerType()),
    StructField("offset", LongType()),
    StructField("line", StringType()),
    StructField("error_codes", ArrayType(StringType())),
    StructField("errors", ArrayType(StructType([
        StructField("code", StringType()), StructField("message", StringType())]))),
    StructField("failure_tstamp", TimestampType()),
    StructField("collector_tstamp", TimestampType()),
])


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def append_events(events: DataFrame, path: str, load_col: str = "load_id", fmt: str = "parquet") -> None:
    """Write flattened events under ``path``, one partition per load (replacing a retried load)."""
    write_partitioned(events, path, [load_col], fmt)


def append_bad_rows(bad_rows: DataFrame, path: str, load_col: str = "load_id") -> None:
    """Write one compact JSON line per bad row under ``path``, one partition per load."""
    payload = [c for c in bad_rows.columns if c != load_col]
    lines = bad_rows.select(F.to_json(F.struct(*payload)).alias("value"), F.col(load_col))
    write_partitioned(lines, path, [load_col], "text")


def read_bad_rows(spark: SparkSession, path: str, partitions: str = "load_id string") -> DataFrame:
    """Bad rows written under ``path``, typed again, with their partition columns."""
    lines = spark.read.schema(f"value string, {partitions}").text(path)
    return lines.select(F.from_json("value", BAD_ROW_SCHEMA).alias("r"), *lines.columns[1:]).select("r.*", *lines.columns[1:])


# a table's name in the catalog, with or without a database
TABLE_NAME_RE = r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$"


def is_table_name(name: str | None) -> bool:
    return name is not None and re.fullmatch(TABLE_NAME_RE, name) is not None


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _folder(value: str) -> str:
    """A partition value as Spark spells it in a folder name."""
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{}\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def publish_loads(spark: SparkSession, name: str, schema: StructType, path: str, load_ids: list[str],
                  database_root: str | None = None, load_col: str = "load_id") -> None:
    """Show complete loads under ``path`` to the readers of table ``name``, which is created if needed.

    The table has exactly the partitions added here: what a load is still
    writing, or left behind when it broke off, stays unseen.  Publishing a load
    again changes nothing.
    """
    if not is_table_name(name):
        raise ValueError(f"not a table name: {name!r}")
    if "." in name:
        db = name.split(".")[0]
        place = f" LOCATION '{database_root.rstrip('/')}/{db}.db'" if database_root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{place}")
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != load_col)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} ({columns}, `{load_col}` string) USING parquet "
              f"PARTITIONED BY (`{load_col}`) LOCATION '{path}'")
    for start in range(0, len(load_ids), 500):
        parts = [f"PARTITION (`{load_col}`={_literal(load)}) LOCATION {_literal(f'{path}/{load_col}={_folder(load)}')}"
                 for load in load_ids[start:start + 500]]
        spark.sql(f"ALTER TABLE {quoted} ADD IF NOT EXISTS " + " ".join(parts))
    spark.catalog.refreshTable(name)
