"""Load-audit jobs over a folder of control tables: each takes ``(spark, folder)``.

Jobs that open or close runs append to a run ledger.  The folder's
``run_ledger`` table is treated as read-only history; new versions go to a
ledger folder (``ledger_path``) and reads see both.  Read-only reports over
the ledger read the table itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.timefns import parse_instant, today_midnight
from clickforge.plans import audit
from clickforge.plans.ledger import RunLedger, latest_state
from clickforge.session import checkpoint_root
from clickforge.settings import STUCK_RUN_HOURS, business_tz, run_clock
from clickforge.sources.tables import Tables

# An ad-hoc request that names no configured hub, kept to show the '-98' answer.
UNKNOWN_HUB_REQUEST = ("prod", "ns-mobile-hk-1", "no-such-hub")

# Default ad-hoc window and target: reprocess 10 and 11 June (local days) into the backfill table.
ADHOC_START = "2025-06-10T00:00:00+08:00"
ADHOC_END = "2025-06-12T00:00:00+08:00"
ADHOC_TARGET = "lake_events.backfill_test"


def open_ledger(spark: SparkSession, folder: str, ledger_path: str | None = None,
                job: str = "runs") -> RunLedger:
    """The folder's ledger: its ``run_ledger`` table plus the versions a job has appended.

    Production jobs pass the shared ``ledger_path``.  Without one, appended
    versions live under the checkpoint root in a folder kept for this Spark
    application, job and source folder: repeated calls of a job in one
    application build on each other (a second planning call sees the first's
    run), while a new application starts again from the table.
    """
    import hashlib
    if ledger_path is None:
        digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
        app = spark.sparkContext.applicationId
        ledger_path = os.path.join(checkpoint_root(spark), "run-ledgers", app, f"{job}-{digest}")
    return RunLedger(spark, Tables(spark, folder).run_ledger, ledger_path)


def count_group_configs(spark: SparkSession, folder: str, group_id: int | None = None,
                        env: str | None = None) -> DataFrame:
    """Configs per group and environment; naming a pair without configs raises ParameterError."""
    return audit.count_group_configs(Tables(spark, folder).load_config, group_id, env)


def pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Active batch configs not yet done for today."""
    t = Tables(spark, folder)
    midnight = today_midnight(run_clock(spark), business_tz(spark))
    return audit.pending_loads(t.load_config, t.run_ledger, midnight)


def next_load(spark: SparkSession, folder: str, config_id: int | None = None) -> DataFrame:
    """Next config per group and environment, or '-99'."""
    t = Tables(spark, folder)
    midnight = today_midnight(run_clock(spark), business_tz(spark))
    return audit.next_load(t.load_config, t.run_ledger, midnight, config_id)


def adhoc_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every (env, namespace, hub) a connection serves, plus one request no config serves."""
    conn = Tables(spark, folder).conn_config
    known = conn.select("env", F.col("event_namespace").alias("namespace"), F.col("event_hub").alias("hub")).distinct()
    unknown = spark.createDataFrame([UNKNOWN_HUB_REQUEST], "env string, namespace string, hub string")
    return known.unionByName(unknown).distinct()


def find_adhoc_config(spark: SparkSession, folder: str) -> DataFrame:
    """Config serving each ad-hoc (env, namespace, hub) request."""
    t = Tables(spark, folder)
    return audit.find_adhoc_config(t.load_config, t.conn_config, adhoc_requests(spark, folder))


def run_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successful end and highest run id per config and environment."""
    return audit.run_high_water_marks(Tables(spark, folder).run_ledger)


def plan_runs(spark: SparkSession, folder: str, start=None, end=None, target: str | None = None) -> DataFrame:
    """The next run of every config, with optional window and target overrides."""
    t = Tables(spark, folder)
    return audit.plan_runs(t.load_config, t.run_ledger, run_clock(spark), parse_instant(start),
                           parse_instant(end), target, business_tz(spark))


def resolve_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Stream, archive and secret references of every config."""
    t = Tables(spark, folder)
    return audit.resolve_connections(t.load_config, t.conn_config)


def ledger_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per run."""
    return latest_state(Tables(spark, folder).run_ledger)


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs left 'running' for more than six hours."""
    return audit.stuck_runs(Tables(spark, folder).run_ledger, run_clock(spark), STUCK_RUN_HOURS)


def load_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Local days no successful run of a daily config loaded."""
    t = Tables(spark, folder)
    return audit.load_window_coverage(t.load_config, t.run_ledger, run_clock(spark), business_tz(spark))


def layout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Does each config's output layout parse, and its columns."""
    return audit.layout_validation(spark, Tables(spark, folder).load_config)


def config_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Configs with missing or repeated connections, odd spellings, missing targets or layouts."""
    t = Tables(spark, folder)
    return audit.config_integrity_report(spark, t.load_config, t.conn_config)


def start_run(spark: SparkSession, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Open the next run of each group by appending it to the ledger as 'running'."""
    t = Tables(spark, folder)
    ledger = open_ledger(spark, folder, ledger_path, "start_run")
    as_of = run_clock(spark)
    history = ledger.frame()
    chosen = audit.next_load(t.load_config, history, today_midnight(as_of, business_tz(spark))).filter(
        F.col("code") == "0").select("config_id", "environment_name")
    planned = audit.plan_runs(t.load_config, history, as_of, tz=business_tz(spark)).join(
        chosen, ["config_id", "environment_name"], "left_semi")
    return ledger.append(planned)


def finish_run(spark: SparkSession, folder: str, ledger_path: str | None = None, status: str = "failed",
               records: int = 0) -> DataFrame:
    """Close every run whose latest state is 'running' with ``status`` and ``records``."""
    ledger = open_ledger(spark, folder, ledger_path, "finish_run")
    open_runs = ledger.latest().filter(F.col("last_known_status") == "running")
    return ledger.append(audit.close_runs(open_runs, status, run_clock(spark), records))


def _with_connection(planned: DataFrame, conns: DataFrame) -> DataFrame:
    return planned.join(conns, ["config_id", "environment_name"], "inner")


def plan_scheduled_load(spark: SparkSession, folder: str, ledger_path: str | None = None,
                        group_id: int | None = None, env: str | None = None) -> DataFrame:
    """Scheduler answer for every (group, environment), or for one: code, next run and its connection.

    The planned runs are appended to the ledger as 'running'.  A pair whose
    chosen config has no connection gives no row; asked for alone, it raises
    UnknownConfig.  Naming a group and environment without configs raises ParameterError.
    """
    t = Tables(spark, folder)
    if group_id is not None or env is not None:
        audit.count_group_configs(t.load_config, group_id, env)
    ledger = open_ledger(spark, folder, ledger_path, "plan_scheduled_load")
    as_of, tz = run_clock(spark), business_tz(spark)
    history = ledger.frame()
    choice = audit.next_load(t.load_config, history, today_midnight(as_of, tz))
    if group_id is not None:
        choice = choice.filter((F.col("group_id") == group_id) & (F.col("environment_name") == env))
    conns = audit.single_connection(t.load_config, t.conn_config).drop("n_connections", "kv_scope", "secret_url")
    planned = audit.plan_runs(t.load_config, history, as_of, tz=tz)
    chosen = choice.filter(F.col("code") == "0").select("config_id", "environment_name")
    to_open = _with_connection(planned.join(chosen, ["config_id", "environment_name"], "left_semi"), conns)
    if group_id is not None and env is not None and not chosen.isEmpty() and to_open.isEmpty():
        raise audit.UnknownConfig(f"no connection for the next load of group {group_id} in environment {env!r}")
    opened = ledger.append(to_open.select(*planned.columns))
    answer = choice.join(opened, ["config_id", "environment_name"], "left").join(
        conns, ["config_id", "environment_name"], "left")
    ok = F.col("code") == "0"
    answer = answer.filter(~ok | F.col("run_id").isNotNull())
    keep = lambda c: F.when(ok, F.col(c))
    return answer.select(
        "group_id", "environment_name", "code", "message",
        keep("run_id").alias("run_id"), keep("config_id").alias("config_id"),
        keep("event_namespace").alias("event_namespace"), keep("event_hub").alias("event_hub"),
        keep("event_struct_layout").alias("event_struct_layout"),
        keep("event_storage_account").alias("event_storage_account"),
        keep("event_container_name").alias("event_container_name"),
        keep("event_folder_location").alias("event_folder_location"),
        keep("event_consumer_group").alias("event_consumer_group"),
        keep("start_run_timestamp").alias("start_run_timestamp"),
        keep("end_run_timestamp").alias("end_run_timestamp"),
        keep("target_table_name").alias("target_table_name"))


def plan_adhoc_load(spark: SparkSession, folder: str, start=ADHOC_START, end=ADHOC_END,
                    target: str = ADHOC_TARGET, ledger_path: str | None = None) -> DataFrame:
    """Ad-hoc answer for every request: code, and a planned run over the requested window and target."""
    t = Tables(spark, folder)
    ledger = open_ledger(spark, folder, ledger_path, "plan_adhoc_load")
    as_of, tz = run_clock(spark), business_tz(spark)
    history = ledger.frame()
    found = audit.find_adhoc_config(t.load_config, t.conn_config, adhoc_requests(spark, folder))
    planned = audit.plan_runs(t.load_config, history, as_of, parse_instant(start), parse_instant(end), target, tz)
    served = found.filter(F.col("code") == "0").select("config_id", F.col("env").alias("environment_name")).distinct()
    opened = ledger.append(planned.join(served, ["config_id", "environment_name"], "left_semi"))
    conns = audit.single_connection(t.load_config, t.conn_config).drop("n_connections", "kv_scope", "secret_url")
    groups = t.load_config.select(F.col("config_id").cast("bigint"), "group_id")
    answer = (found.join(opened.withColumnRenamed("environment_name", "env"), ["config_id", "env"], "left")
              .join(conns.withColumnRenamed("environment_name", "env"), ["config_id", "env"], "left")
              .join(groups, "config_id", "left"))
    ok = F.col("code") == "0"
    keep = lambda c: F.when(ok, F.col(c))
    return answer.select(
        "env", "namespace", "hub", keep("group_id").alias("group_id"), "code", "message",
        keep("run_id").alias("run_id"), keep("config_id").alias("config_id"),
        keep("event_namespace").alias("event_namespace"), keep("event_hub").alias("event_hub"),
        keep("event_struct_layout").alias("event_struct_layout"),
        keep("event_storage_account").alias("event_storage_account"),
        keep("event_container_name").alias("event_container_name"),
        keep("event_folder_location").alias("event_folder_location"),
        keep("event_consumer_group").alias("event_consumer_group"),
        keep("start_run_timestamp").alias("start_run_timestamp"),
        keep("end_run_timestamp").alias("end_run_timestamp"),
        keep("target_table_name").alias("target_table_name"))
