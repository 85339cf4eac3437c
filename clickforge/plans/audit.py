"""Load planning and auditing over the control tables.

``load_config`` holds one row per load, ``conn_config`` the stream and
archive references per (environment, connection name), and the run ledger
the history of runs.  Every planner works on all configs at once; asking
for one config or group is a filter on the result.  Codes follow the
scheduler protocol: '0' success, '-99' nothing left, '-98' unknown
combination.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.timefns import BUSINESS_TZ, local_date, local_midnight, today_midnight
from clickforge.plans.ledger import LEDGER_COLUMNS, conform, latest_state

DONE_STATUSES = ("success", "failed")
ACTIVE_FLAG = "y"
DAILY = "daily"


class ParameterError(ValueError):
    """A scheduler call names a group and environment with no configs."""


class UnknownConfig(KeyError):
    """An explicit config id or run key is not in the control tables."""


def ts(value: dt.datetime | None):
    """Timestamp literal for an aware datetime (or a typed null)."""
    return F.lit(value).cast("timestamp") if value is not None else F.lit(None).cast("timestamp")


# -- counting and choosing configs -------------------------------------------------

def count_group_configs(load_config: DataFrame, group_id: int | None = None, env: str | None = None) -> DataFrame:
    """Configs per (group, environment), any flag or mode; an empty requested pair raises."""
    counts = load_config.groupBy("group_id", "environment_name").agg(F.count(F.lit(1)).alias("n_configs"))
    if group_id is None and env is None:
        return counts
    picked = counts.filter((F.col("group_id") == F.lit(group_id)) & (F.col("environment_name") == F.lit(env)))
    if picked.limit(1).count() == 0:
        raise ParameterError(f"no load configs for group {group_id} in environment {env!r}")
    return picked


def pending_loads(load_config: DataFrame, run_ledger: DataFrame, midnight: dt.datetime) -> DataFrame:
    """Active batch configs with no success or failed run ending at today's midnight (any environment)."""
    done = run_ledger.filter(
        (F.col("end_run_timestamp") == ts(midnight)) & F.col("last_known_status").isin(*DONE_STATUSES)
    ).select("config_id").distinct()
    active = load_config.filter((F.col("active_flag") == ACTIVE_FLAG) & (F.col("run_mode") == "batch"))
    return active.join(done, "config_id", "left_anti").select(
        F.col("config_id").cast("bigint"), "group_id", "environment_name")


def next_load(load_config: DataFrame, run_ledger: DataFrame, midnight: dt.datetime,
              config_id: int | None = None) -> DataFrame:
    """Per (group, environment): the lowest pending config, or code '-99'."""
    pairs = load_config.select("group_id", "environment_name").distinct()
    if config_id is not None:
        if load_config.filter(F.col("config_id") == F.lit(config_id)).limit(1).count() == 0:
            raise UnknownConfig(f"config {config_id} does not exist")
        return pairs.select("group_id", "environment_name", F.lit(config_id).cast("bigint").alias("config_id"),
                            F.lit("0").alias("code"), F.lit("success").alias("message"))
    lowest = pending_loads(load_config, run_ledger, midnight).groupBy("group_id", "environment_name").agg(
        F.min("config_id").alias("config_id"))
    out = pairs.join(lowest, ["group_id", "environment_name"], "left")
    found = F.col("config_id").isNotNull()
    return out.select(
        "group_id", "environment_name", F.col("config_id").cast("bigint"),
        F.when(found, F.lit("0")).otherwise(F.lit("-99")).alias("code"),
        F.when(found, F.lit("success")).otherwise(F.lit("Nothing more to process")).alias("message"))


def resolve_connections(load_config: DataFrame, conn_config: DataFrame) -> DataFrame:
    """Config x connection on env = environment_name and db_name = conn_name (exact)."""
    cfg = load_config.select("config_id", "environment_name", "conn_name", "event_struct_layout")
    conn = conn_config.select(
        F.col("env").alias("environment_name"), F.col("db_name").alias("conn_name"),
        "event_namespace", "event_hub", "event_consumer_group", "event_storage_account",
        "event_container_name", "event_folder_location", "kv_scope", "secret_url")
    out = cfg.join(conn, ["environment_name", "conn_name"], "inner")
    return out.select(
        F.col("config_id").cast("bigint"), "environment_name", "event_struct_layout", "event_namespace",
        "event_hub", "event_consumer_group", "event_storage_account", "event_container_name",
        "event_folder_location", "kv_scope", "secret_url")


def single_connection(load_config: DataFrame, conn_config: DataFrame) -> DataFrame:
    """Per config: the connection with the lowest consumer group, plus how many matched."""
    conns = resolve_connections(load_config, conn_config)
    cols = [c for c in conns.columns if c not in ("config_id", "environment_name")]
    return conns.groupBy("config_id", "environment_name").agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.min_by(F.struct(*cols), F.struct("event_consumer_group", *[c for c in cols if c != "event_consumer_group"])).alias("c"),
    ).select("config_id", "environment_name", "n_connections", *[F.col(f"c.{c}").alias(c) for c in cols])


def find_adhoc_config(load_config: DataFrame, conn_config: DataFrame, requests: DataFrame) -> DataFrame:
    """For each (env, namespace, hub) request: the lowest batch config serving it, or '-98'."""
    batch = load_config.filter(F.col("run_mode") == "batch")
    conns = resolve_connections(batch, conn_config).select(
        F.col("environment_name").alias("env"), F.col("event_namespace").alias("namespace"),
        F.col("event_hub").alias("hub"), "config_id")
    best = conns.groupBy("env", "namespace", "hub").agg(F.min("config_id").alias("config_id"))
    out = requests.select("env", "namespace", "hub").join(best, ["env", "namespace", "hub"], "left")
    found = F.col("config_id").isNotNull()
    return out.select(
        "env", "namespace", "hub", F.col("config_id").cast("bigint"),
        F.when(found, F.lit("0")).otherwise(F.lit("-98")).alias("code"),
        F.when(found, F.lit("success")).otherwise(F.lit("Incorrect input combination")).alias("message"))


# -- the ledger ------------------------------------------------------------------

def run_high_water_marks(run_ledger: DataFrame) -> DataFrame:
    """Per (config, environment): latest successful window end, highest run id, distinct runs."""
    return run_ledger.groupBy(F.col("config_id").cast("bigint").alias("config_id"), "environment_name").agg(
        F.max(F.when(F.col("last_known_status") == "success", F.col("end_run_timestamp"))).alias("last_success_end"),
        F.max("run_id").cast("int").alias("max_run_id"),
        F.countDistinct("run_id").alias("n_runs"))


def plan_runs(load_config: DataFrame, run_ledger: DataFrame, as_of: dt.datetime,
              start: dt.datetime | None = None, end: dt.datetime | None = None, target: str | None = None,
              tz: str = BUSINESS_TZ) -> DataFrame:
    """The next run of every config in its own environment: id, window and target."""
    midnight = today_midnight(as_of, tz)
    yesterday = midnight - dt.timedelta(days=1)
    hwm = run_high_water_marks(run_ledger)
    cfg = load_config.select(F.col("config_id").cast("bigint").alias("config_id"), "environment_name",
                             "run_frequency", "target_table_name")
    joined = cfg.join(hwm, ["config_id", "environment_name"], "left")
    daily = F.col("run_frequency") == DAILY
    start_col = ts(start) if start is not None else F.when(
        daily, F.coalesce(F.col("last_success_end"), ts(yesterday)))
    end_col = ts(end) if end is not None else F.when(daily, ts(midnight))
    target_col = F.lit(target) if target is not None else F.col("target_table_name")
    return conform(joined.select(
        (F.coalesce(F.col("max_run_id"), F.lit(0)) + 1).alias("run_id"),
        "config_id", "environment_name",
        start_col.alias("start_run_timestamp"),
        end_col.alias("end_run_timestamp"),
        target_col.alias("target_table_name"),
        F.lit("running").alias("last_known_status"),
        ts(None).alias("first_processed_record_timestamp"),
        ts(None).alias("last_processed_record_timestamp"),
        F.lit(None).cast("bigint").alias("final_records_processed"),
        ts(as_of).alias("create_timestamp"),
        ts(as_of).alias("update_timestamp"),
        F.lit(1).alias("version"),
    ))


def close_runs(latest: DataFrame, status: str, as_of: dt.datetime, records=None,
               first_record: dt.datetime | None = None, last_record: dt.datetime | None = None) -> DataFrame:
    """New versions closing the given runs' latest states with a final status."""
    rec = F.lit(records).cast("bigint") if not hasattr(records, "alias") else records.cast("bigint")
    return conform(latest.select(
        *[c for c in LEDGER_COLUMNS if c not in (
            "last_known_status", "final_records_processed", "first_processed_record_timestamp",
            "last_processed_record_timestamp", "update_timestamp", "version")],
        F.lit(status).alias("last_known_status"),
        rec.alias("final_records_processed"),
        ts(first_record).alias("first_processed_record_timestamp"),
        ts(last_record).alias("last_processed_record_timestamp"),
        ts(as_of).alias("update_timestamp"),
        (F.col("version") + 1).alias("version"),
    ))


def finish_run(run_ledger: DataFrame, config_id: int, environment_name: str, run_id: int, status: str,
               records, first_record, last_record, as_of: dt.datetime) -> DataFrame:
    """The closing version of one run; an unknown run raises."""
    latest = latest_state(run_ledger.filter(
        (F.col("config_id") == F.lit(config_id)) & (F.col("environment_name") == F.lit(environment_name))
        & (F.col("run_id") == F.lit(run_id))))
    if latest.limit(1).count() == 0:
        raise UnknownConfig(f"run {run_id} of config {config_id} in {environment_name!r} does not exist")
    return close_runs(latest, status, as_of, records, first_record, last_record)


def stuck_runs(run_ledger: DataFrame, as_of: dt.datetime, hours: float = 6.0) -> DataFrame:
    """Runs whose latest state is 'running' and that were created more than ``hours`` before as_of."""
    latest = latest_state(run_ledger)
    open_h = (F.unix_micros(ts(as_of)) - F.unix_micros("create_timestamp")) / F.lit(3_600_000_000.0)
    return latest.filter((F.col("last_known_status") == "running") & (open_h > F.lit(hours))).select(
        "config_id", "environment_name", "run_id", "create_timestamp", open_h.alias("hours_open"))


def covered_days(runs: DataFrame, tz: str) -> DataFrame:
    """(config, environment, day, status) for every local day a run's window fully covers."""
    start, end = F.col("start_run_timestamp"), F.col("end_run_timestamp")
    sday = local_date(start, tz)
    first = F.when(local_midnight(sday, tz) == start, sday).otherwise(F.date_add(sday, 1))
    last = F.date_sub(local_date(end, tz), 1)
    ok = start.isNotNull() & end.isNotNull() & (first <= last)
    return runs.filter(ok).select(
        "config_id", "environment_name", "last_known_status",
        F.explode(F.sequence(first, last)).alias("day"))


def load_window_coverage(load_config: DataFrame, run_ledger: DataFrame, as_of: dt.datetime,
                         tz: str = BUSINESS_TZ) -> DataFrame:
    """Local days of daily configs that no successful run covered, with failed runs over each day."""
    daily = load_config.filter(F.col("run_frequency") == DAILY).select(
        F.col("config_id").cast("bigint").alias("config_id"), "environment_name")
    latest = latest_state(run_ledger).join(daily, ["config_id", "environment_name"], "left_semi")
    first = latest.filter(F.col("start_run_timestamp").isNotNull()).groupBy("config_id", "environment_name").agg(
        F.min(local_date(F.col("start_run_timestamp"), tz)).alias("first_day"))
    as_of_day = local_date(ts(as_of), tz)
    calendar = first.filter(F.col("first_day") < as_of_day).select("config_id", "environment_name",
                            F.explode(F.sequence(F.col("first_day"), F.date_sub(as_of_day, 1))).alias("day"))
    days = covered_days(latest, tz)
    success = days.filter(F.col("last_known_status") == "success").select(
        "config_id", "environment_name", "day").distinct()
    failed = days.filter(F.col("last_known_status") == "failed").groupBy(
        "config_id", "environment_name", "day").agg(F.count(F.lit(1)).alias("n_failed_runs"))
    gaps = calendar.join(success, ["config_id", "environment_name", "day"], "left_anti")
    out = gaps.join(failed, ["config_id", "environment_name", "day"], "left")
    return out.select("config_id", "environment_name", "day",
                      F.coalesce(F.col("n_failed_runs"), F.lit(0)).cast("bigint").alias("n_failed_runs"))


# -- integrity of the control tables ---------------------------------------------------

def layout_columns(layout: str | None) -> list[str] | None:
    """Top-level column names of a Spark DDL column list, or None when it does not parse."""
    from pyspark.sql.types import StructType
    if layout is None or not layout.strip():
        return None
    try:
        # behind another column only a column list parses, not a type such as struct<...>
        parsed = StructType.fromDDL(f"first_column int, {layout}")
    except Exception:
        return None
    return [f.name for f in parsed.fields[1:]]


def layout_validation(spark: SparkSession, load_config: DataFrame, max_configs: int = 100_000) -> DataFrame:
    """Per config with a layout: does it parse as DDL, and its top-level columns.

    ``load_config`` is a control table (one row per load), so its layouts are
    parsed on the driver with Spark's own DDL parser; the text is never run.
    """
    rows = (load_config.filter(F.col("event_struct_layout").isNotNull())
            .select(F.col("config_id").cast("bigint"), "event_struct_layout").limit(max_configs + 1).collect())
    if len(rows) > max_configs:
        raise ValueError(f"more than {max_configs} load configs")
    out = []
    for r in rows:
        cols = layout_columns(r["event_struct_layout"])
        out.append((r["config_id"], cols is not None, len(cols) if cols is not None else None, cols))
    return spark.createDataFrame(out, "config_id bigint, parses boolean, n_columns int, column_names array<string>")


def config_integrity_report(spark: SparkSession, load_config: DataFrame, conn_config: DataFrame) -> DataFrame:
    """Configs the planner would treat surprisingly, with sorted problem codes."""
    n_conn = resolve_connections(load_config, conn_config).groupBy("config_id").agg(F.count(F.lit(1)).alias("_n"))
    layouts = layout_validation(spark, load_config).select("config_id", "parses")
    cfg = (load_config.withColumn("config_id", F.col("config_id").cast("bigint"))
           .join(n_conn, "config_id", "left").join(layouts, "config_id", "left"))
    flag = F.col("active_flag")
    norm_flag = F.lower(F.trim(flag))
    freq = F.col("run_frequency")
    env = F.col("environment_name")
    n = F.coalesce(F.col("_n"), F.lit(0))
    checks = [
        ("no_connection", n == 0),
        ("many_connections", n > 1),
        ("flag_null", flag.isNull()),
        ("flag_spelling", flag.isNotNull() & ~flag.isin("y", "n") & norm_flag.isin("y", "n")),
        ("flag_unknown", flag.isNotNull() & ~flag.isin("y", "n") & ~norm_flag.isin("y", "n")),
        ("frequency_spelling", freq.isNotNull() & (freq != DAILY) & (F.lower(F.trim(freq)) == DAILY)),
        ("env_spelling", env.isNotNull() & (env != F.lower(F.trim(env)))),
        ("no_target", F.col("target_table_name").isNull() | (F.col("target_table_name") == "")),
        ("no_layout", F.col("event_struct_layout").isNull()),
        ("bad_layout", F.col("event_struct_layout").isNotNull() & ~F.coalesce(F.col("parses"), F.lit(False))),
    ]
    checks.sort(key=lambda c: c[0])
    problems = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for code, c in checks]))
    out = cfg.select("config_id", problems.alias("problems"))
    return out.filter(F.size("problems") > 0)
