"""Run parameters shared by jobs.

Jobs are deterministic: the clock is a parameter.  A job uses, in order, the
value passed to it, the session setting ``clickforge.as_of``, or
``DEFAULT_AS_OF`` (the close of the bundled sample period), so that a rerun of
the same job over the same tables returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickforge.functions.timefns import BUSINESS_TZ, parse_instant

DEFAULT_AS_OF = "2025-06-29T01:00:00Z"
DEFAULT_ETL_VERSION = "spark-etl-1.0.0"
DEFAULT_INTERNAL_DOMAINS = ("wallet-portal.example",)
STUCK_RUN_HOURS = 6.0


def run_clock(spark: SparkSession, as_of=None):
    """The job's clock as an aware UTC datetime."""
    if as_of is None:
        as_of = spark.conf.get("clickforge.as_of", None) or DEFAULT_AS_OF
    return parse_instant(as_of)


def business_tz(spark: SparkSession) -> str:
    return spark.conf.get("clickforge.business_tz", None) or BUSINESS_TZ
