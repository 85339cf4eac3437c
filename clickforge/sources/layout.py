"""Reading flattened event JSON against a stored output layout.

A layout is Spark DDL (``name TYPE, ...``) kept as data in ``load_config``;
it is parsed by Spark's DDL parser and never run as code.  Reading JSON with
it keeps exactly the layout's columns: unknown fields are dropped and absent
ones become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def parse_layout(layout: str) -> StructType:
    parsed = DataType.fromDDL(layout)
    if not isinstance(parsed, StructType) or not parsed.fields:
        raise ValueError("a layout must be a non-empty column list")
    return parsed


def read_json_with_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """JSON lines at ``path`` typed by ``layout``."""
    return spark.read.schema(parse_layout(layout)).json(path)


def apply_layout(lines: DataFrame, layout: str, column: str = "value") -> DataFrame:
    """JSON text in ``column`` typed by ``layout`` (other columns are kept)."""
    schema = parse_layout(layout)
    keep = [c for c in lines.columns if c != column]
    return lines.select(*keep, F.from_json(F.col(column), schema).alias("_r")).select(*keep, "_r.*")
