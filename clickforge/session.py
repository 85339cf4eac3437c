"""Session and path helpers shared by jobs, tests and benchmarks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every clickforge session wants: UTC rendering, adaptive execution
# (partition coalescing and skew-join splitting at run time) and Arrow for the
# few places where data crosses into Python.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # stream state (the message keys already seen) kept in RocksDB on local disk, not executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "clickforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with clickforge's defaults."""
    _expose_package_to_workers()
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _expose_package_to_workers() -> None:
    """Let local Python workers import this package (they inherit the driver's environment).

    On a cluster the package is shipped with ``--py-files`` or installed on
    the executors instead.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Uses ``spark.checkpoint.dir`` from the session's configuration (or a
    checkpoint directory already set on the context).  Only when neither is
    set (as on a laptop or in tests) is ``fallback`` used, and it is then
    registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if fallback is None and sc.master.startswith("local"):
        # A local session has no cluster: its own scratch folder is the shared folder.
        import tempfile
        fallback = tempfile.mkdtemp(prefix="clickforge-")
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark, fallback)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df, max_rows: int = 1_000_000):
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is taken on the (small, derived) side only; beyond the bound the
    join falls back to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    from pyspark.sql import functions as F
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
