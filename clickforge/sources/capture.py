"""The capture archive: hub messages archived as Avro files by partition and time.

Layout: ``<namespace>/<hub>/<partition>/<yyyy>/<MM>/<dd>/<HH>/<mm>/<ss>.avro`` (UTC).
The path is not ``key=value``, so partition pruning is done by building globs
from the requested namespace, hub and days before reading; namespace, hub,
partition and the file's window start are then taken from each file's path.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Avro ships inside Spark's SQL module; naming the file format class works
# even where the short name "avro" is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

ARCHIVED = ("namespace string, hub string, partition string, sequence_number bigint, offset bigint, "
            "enqueued_time timestamp, body binary, window_start timestamp")

CAPTURE_PATH_RE = (r"/([^/]+)/([^/]+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"
                   r"([0-9]{2})\.avro$")


def day_glob(root: str, namespace: str = "*", hub: str = "*", start: dt.datetime | None = None,
             end: dt.datetime | None = None) -> str:
    """A glob selecting the day folders of a namespace, hub and time range (by whole UTC days).

    Days are alternatives of one glob, so days without files are no error.  The
    day before the range is read as well: a file is filed under the start of its
    window, which may lie before midnight.  Rows are filtered exactly on enqueue time afterwards.
    """
    days = "*/*/*"
    if start is not None and end is not None:
        first = (start.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()
        n = (end.astimezone(dt.timezone.utc).date() - first).days + 1
        days = "{" + ",".join(f"{first + dt.timedelta(days=i):%Y/%m/%d}" for i in range(max(1, n))) + "}"
    return f"{root.rstrip('/')}/{namespace}/{hub}/*/{days}"


def capture_glob(root: str, namespace: str = "*", hub: str = "*", start: dt.datetime | None = None,
                 end: dt.datetime | None = None) -> str:
    """A glob selecting the capture files in the folders of ``day_glob``."""
    return f"{day_glob(root, namespace, hub, start, end)}/*/*/*.avro"


def read_capture_archive(spark: SparkSession, root: str, namespace: str = "*", hub: str = "*",
                         start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Archived messages with namespace, hub, partition and window start taken from the path.

    Without any matching file there are no rows.  Tasks list the files below each
    day's folder, since an archive has a folder for every minute with a file.
    """
    files = {"ignoreMissingFiles": "true", "recursiveFileLookup": "true", "pathGlobFilter": "*.avro"}
    try:
        raw = spark.read.format(AVRO).options(**files).load(day_glob(root, namespace, hub, start, end))
    except (AnalysisException, Py4JJavaError) as err:
        no_folder = isinstance(err, AnalysisException) and err.getCondition() == "PATH_NOT_FOUND"
        if not no_folder and "No Avro files found" not in str(err):  # the second: folders without files
            raise
        return spark.createDataFrame([], ARCHIVED)
    path = F.col("_metadata.file_path")
    raw = raw.filter(path.rlike(CAPTURE_PATH_RE))
    part = lambda i: F.regexp_extract(path, CAPTURE_PATH_RE, i)
    # the path names a UTC wall time; building it in UTC keeps it independent of the session zone
    num = lambda i: part(i).cast("int")
    window_start = F.try_make_timestamp(num(4), num(5), num(6), num(7), num(8), num(9), F.lit("UTC"))
    out = raw.select(
        part(1).alias("namespace"), part(2).alias("hub"), part(3).alias("partition"),
        F.col("sequence_number").cast("bigint").alias("sequence_number"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("enqueued_time").cast("timestamp").alias("enqueued_time"),
        F.col("body").cast("binary").alias("body"),
        window_start.alias("window_start"))
    if start is not None:
        out = out.filter(F.col("enqueued_time") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("enqueued_time") < F.lit(end))
    return out


def as_tracker_messages(archived: DataFrame) -> DataFrame:
    """Archived rows in the tracker envelope, ready for the shared transform."""
    return archived.select(
        "namespace", "hub", "partition", F.col("offset").cast("string").alias("offset"),
        "sequence_number", "enqueued_time", F.lit(None).cast("string").alias("partition_key"), "body")
