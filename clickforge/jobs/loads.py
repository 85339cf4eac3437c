"""Audited batch loads: the daily load of every pending config, backfills, and reconciliation.

A call plans all its runs at once (the run plan is the only thing collected
to the driver), appends them to the ledger as 'running', pushes the union of
their hubs and time windows down to the message scan, runs the shared
transform once, and attributes each event to its runs with a join against
the small run plan.

Outputs are written per run (``load_id``).  Readers see a run's rows only once
the ledger has it as 'success', which is one write after both outputs are
complete: its partitions are then added to the target table, and
``published_events`` and ``published_bad_rows`` return its rows.  What a run that
broke off left behind is never shown; the next call loads its window again
under a new run.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickforge.functions.timefns import parse_instant, today_midnight
from clickforge.jobs.audit import open_ledger
from clickforge.jobs.clickstream import enriched_events, load_registry
from clickforge.operators import pipeline
from clickforge.operators.envelope import EVENT_KEY
from clickforge.plans import audit
from clickforge.plans.ledger import LEDGER_COLUMNS, RunLedger, conform, latest_state
from clickforge.session import broadcast_if_small, scratch_path
from clickforge.settings import DEFAULT_ETL_VERSION, business_tz, run_clock
from clickforge.sinks.writers import TABLE_NAME_RE, is_table_name, publish_loads, read_bad_rows
from clickforge.sources.capture import as_tracker_messages, read_capture_archive
from clickforge.sources.tables import Tables

MAX_RUNS_PER_CALL = 100_000

# The default backfill: two local days of the wallet hub into the backfill table.
BACKFILL_REQUEST = dict(env="prod", namespace="ns-mobile-hk-1", hub="wallet-app",
                        start="2025-06-10T00:00:00+08:00", end="2025-06-12T00:00:00+08:00",
                        target="lake_events.backfill_test")

RUN_COLS = ["config_id", "environment_name", "run_id"]


def load_id_col() -> Column:
    return F.concat_ws("-", F.col("config_id").cast("string"), F.col("environment_name"),
                       F.col("run_id").cast("string"))


def _scan_predicate(plan_rows: list) -> Column | None:
    """A predicate covering every run's hub and window, pushed down to the message files."""
    if not plan_rows:
        return None
    hubs = sorted({r["event_hub"] for r in plan_rows})
    lo = min(r["start_run_timestamp"] for r in plan_rows)
    hi = max(r["end_run_timestamp"] for r in plan_rows)
    return F.col("hub").isin(*hubs) & (F.col("enqueued_time") >= F.lit(lo)) & (F.col("enqueued_time") < F.lit(hi))


def load_events(spark: SparkSession, folder: str, runs: DataFrame, as_of, v_etl: str = DEFAULT_ETL_VERSION,
                messages: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good events, bad rows, the persisted tagged frame) of every run's hub and [start, end) window.

    Messages come from ``messages``, or else from the folder's tracker table.
    The caller unpersists the third once both outputs are written.
    """
    t = Tables(spark, folder)
    plan = runs.select(*RUN_COLS, "event_namespace", "event_hub", "start_run_timestamp",
                       "end_run_timestamp", "target_table_name")
    plan_rows = plan.limit(MAX_RUNS_PER_CALL + 1).collect()
    if len(plan_rows) > MAX_RUNS_PER_CALL:
        raise ValueError(f"more than {MAX_RUNS_PER_CALL} runs in one call")
    messages = t.tracker_messages if messages is None else messages
    pushed = _scan_predicate(plan_rows)
    if pushed is not None:
        messages = messages.filter(pushed)
    in_window = ((F.col("m.namespace") == F.col("r.event_namespace")) & (F.col("m.hub") == F.col("r.event_hub"))
                 & (F.col("m.enqueued_time") >= F.col("r.start_run_timestamp"))
                 & (F.col("m.enqueued_time") < F.col("r.end_run_timestamp")))
    small = F.broadcast(plan)  # bounded by MAX_RUNS_PER_CALL, checked above
    selected = messages.alias("m").join(small.alias("r"), in_window, "left_semi")
    enriched = pipeline.enrich(selected, load_registry(spark, folder), as_of=as_of, v_etl=v_etl)
    tagged = enriched.alias("m").join(small.alias("r"), in_window, "inner").select(
        "m.*", *[F.col(f"r.{c}") for c in RUN_COLS], F.col("r.target_table_name"))
    # both outputs come from one pass over the messages: keep it for the two writes
    tagged = pipeline.for_outputs(tagged.withColumn("load_id", load_id_col()), (*RUN_COLS, "target_table_name", "load_id"))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    good = tagged.filter(F.col("is_good")).select(*pipeline.FLAT_COLUMNS, *RUN_COLS, "target_table_name", "load_id")
    bad = pipeline.format_bad_rows(tagged, as_of=as_of, extra=("config_id", "load_id"))
    return good, bad, tagged


def events_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/tables"


def bad_rows_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/bad_rows"


def write_outputs(spark: SparkSession, good: DataFrame, bad: DataFrame, out_root: str) -> None:
    """Write good events per target table and bad rows per config, unseen by readers until ``publish``."""
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("target_table_name", "load_id").parquet(events_root(out_root)))
    (bad.select(F.to_json(F.struct(*[c for c in bad.columns if c not in ("config_id", "load_id")])).alias("value"),
                "config_id", "load_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("config_id", "load_id").text(bad_rows_root(out_root)))


def written_counts(spark: SparkSession, schema: StructType, out_root: str, runs: DataFrame) -> DataFrame:
    """Events that stand written for each of ``runs``, with the range of their collector times."""
    loads = [r["load_id"] for r in runs.select(load_id_col().alias("load_id")).collect()]  # bounded by load_events
    written = spark.read.schema(schema).parquet(events_root(out_root)).filter(F.col("load_id").isin(loads))
    return written.groupBy(*RUN_COLS).agg(
        F.count(F.lit(1)).alias("n_written"),
        F.min("collector_tstamp").alias("first_record"),
        F.max("collector_tstamp").alias("last_record"))


def complete_loads(ledger: RunLedger) -> DataFrame:
    """(load_id, target_table_name, final_records_processed) of the runs that ended well."""
    done = latest_state(ledger.appended()).filter(F.col("last_known_status") == "success")
    return done.select(load_id_col().alias("load_id"), "target_table_name", "final_records_processed")


def publish(spark: SparkSession, schema: StructType, out_root: str, ledger: RunLedger) -> None:
    """Add the partitions of all complete runs to their target tables.

    Called again after a stop between the ledger's closing row and this step, it adds what is missing.
    """
    by_table: dict[str, list[str]] = {}
    for r in complete_loads(ledger).filter(F.col("final_records_processed") > 0).collect():  # one row for each run
        if is_table_name(r["target_table_name"]):
            by_table.setdefault(r["target_table_name"], []).append(r["load_id"])
    columns = StructType([f for f in schema.fields if f.name != "target_table_name"])
    for name, loads in sorted(by_table.items()):
        publish_loads(spark, name, columns, f"{events_root(out_root)}/target_table_name={name}", loads,
                      database_root=f"{out_root.rstrip('/')}/catalog")


def published_events(spark: SparkSession, schema: StructType, out_root: str, ledger: RunLedger) -> DataFrame:
    """The good events of all complete runs, over all target tables."""
    written = spark.read.schema(schema).parquet(events_root(out_root))
    return written.join(complete_loads(ledger).select("load_id"), "load_id", "left_semi").select(schema.names)


def published_bad_rows(spark: SparkSession, out_root: str, ledger: RunLedger) -> DataFrame:
    """The bad rows of all complete runs, typed, with config_id and load_id."""
    written = read_bad_rows(spark, bad_rows_root(out_root), "config_id string, load_id string")
    return written.join(complete_loads(ledger).select("load_id"), "load_id", "left_semi")


def run_loads(spark: SparkSession, folder: str, ledger: RunLedger, opened: DataFrame, loadable: DataFrame, out_root: str,
              as_of, messages: DataFrame | None = None) -> tuple[DataFrame, StructType]:
    """Load, close and publish the opened runs; returns their closing versions and the schema of the written events."""
    good, bad, kept = load_events(spark, folder, loadable, as_of, messages=messages)
    try:
        write_outputs(spark, good, bad, out_root)
    finally:
        kept.unpersist()
    counts = written_counts(spark, good.schema, out_root, loadable)
    closed = ledger.append(close_with_counts(opened, counts, loadable, as_of))
    publish(spark, good.schema, out_root, ledger)
    return closed, good.schema


def close_with_counts(opened: DataFrame, counts: DataFrame, loadable: DataFrame, as_of) -> DataFrame:
    """Closing versions: 'success' with the real count for loaded runs, 'failed' for refused ones."""
    rows = opened.join(counts, RUN_COLS, "left").join(
        loadable.select(*RUN_COLS, F.lit(True).alias("_ok")), RUN_COLS, "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    return conform(rows.select(
        *[c for c in LEDGER_COLUMNS if c not in (
            "last_known_status", "final_records_processed", "first_processed_record_timestamp",
            "last_processed_record_timestamp", "update_timestamp", "version")],
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("last_known_status"),
        F.when(ok, F.coalesce(F.col("n_written"), F.lit(0))).alias("final_records_processed"),
        F.when(ok, F.col("first_record")).alias("first_processed_record_timestamp"),
        F.when(ok, F.col("last_record")).alias("last_processed_record_timestamp"),
        F.lit(as_of).cast("timestamp").alias("update_timestamp"),
        (F.col("version") + 1).alias("version"),
    ))


def daily_batch_load(spark: SparkSession, folder: str, out_root: str | None = None,
                     ledger_path: str | None = None, group_id: int | None = None,
                     env: str | None = None) -> DataFrame:
    """Run the audited daily loads of every pending config (or of one group, one environment, or both).

    Each pending config is tried once: its run is opened, its window of
    messages loaded and written, and the run closed.  A config without a
    window, without exactly one connection, or whose target cannot name a table
    is refused and closed 'failed'.  Returns the latest ledger state of every closed run.
    """
    t = Tables(spark, folder)
    as_of, tz = run_clock(spark), business_tz(spark)
    out_root = out_root or scratch_path(spark, "daily-load")
    ledger = open_ledger(spark, folder, ledger_path, "daily_batch_load")
    if group_id is not None and env is not None:
        audit.count_group_configs(t.load_config, group_id, env)
    history = ledger.frame()
    pending = audit.pending_loads(t.load_config, history, today_midnight(as_of, tz))
    if group_id is not None:
        pending = pending.filter(F.col("group_id") == group_id)
    if env is not None:
        pending = pending.filter(F.col("environment_name") == env)
    planned = audit.plan_runs(t.load_config, history, as_of, tz=tz).join(
        pending.select("config_id", "environment_name"), ["config_id", "environment_name"], "left_semi")
    opened = ledger.append(planned)
    conns = audit.single_connection(t.load_config, t.conn_config)
    runs = opened.join(conns, ["config_id", "environment_name"], "left")
    names_table = F.coalesce(F.col("target_table_name").rlike(TABLE_NAME_RE), F.lit(True))
    loadable = runs.filter(F.col("start_run_timestamp").isNotNull() & F.col("end_run_timestamp").isNotNull()
                           & (F.col("n_connections") == 1) & names_table)
    closed, _ = run_loads(spark, folder, ledger, opened, loadable, out_root, as_of)
    return latest_state(closed)


def resume_broken_loads(spark: SparkSession, folder: str, out_root: str, ledger_path: str | None = None,
                        env: str | None = "prod") -> DataFrame:
    """Run the pending daily loads of ``env`` over outputs in which earlier runs may have broken off.

    Returns what readers of the target tables see afterwards: config_id and
    run_id of the run that loaded it, and key and event_id of each good event.
    """
    daily_batch_load(spark, folder, out_root, ledger_path, env=env)
    ledger = open_ledger(spark, folder, ledger_path, "daily_batch_load")
    schema = load_schema(spark, folder)
    return published_events(spark, schema, out_root, ledger).select("config_id", "run_id", *EVENT_KEY, "event_id")


def load_schema(spark: SparkSession, folder: str) -> StructType:
    """Columns of the events that loads write."""
    flat = pipeline.flatten_tracker_events(enriched_events(spark, folder)).schema
    more = {"config_id": "long", "environment_name": "string", "run_id": "integer", "target_table_name": "string",
            "load_id": "string"}
    for name, kind in more.items():
        flat = flat.add(name, kind)
    return flat


def _backfill(spark: SparkSession, folder: str, env: str, namespace: str, hub: str, start, end, target: str,
              out_root: str, ledger_path: str | None, job: str, messages: DataFrame | None = None) -> DataFrame:
    """Load one hub's messages over [start, end) into ``target`` under an audited ad-hoc run; returns its good rows."""
    t = Tables(spark, folder)
    as_of, tz = run_clock(spark), business_tz(spark)
    if not is_table_name(target):
        raise ValueError(f"not a table name: {target!r}")
    request = spark.createDataFrame([(env, namespace, hub)], "env string, namespace string, hub string")
    found = audit.find_adhoc_config(t.load_config, t.conn_config, request).collect()[0]
    if found["code"] != "0":
        raise audit.UnknownConfig(f"{found['message']}: {env}/{namespace}/{hub}")
    ledger = open_ledger(spark, folder, ledger_path, job)
    planned = audit.plan_runs(t.load_config, ledger.frame(), as_of, parse_instant(start), parse_instant(end), target,
                              tz).filter((F.col("config_id") == found["config_id"]) & (F.col("environment_name") == env))
    opened = ledger.append(planned)
    runs = opened.select("*", F.lit(namespace).alias("event_namespace"), F.lit(hub).alias("event_hub"))
    _, schema = run_loads(spark, folder, ledger, opened, runs, out_root, as_of, messages)
    mine = published_events(spark, schema, out_root, ledger).join(opened.select(*RUN_COLS), RUN_COLS, "left_semi")
    return mine.select(*pipeline.FLAT_COLUMNS)


def backfill_hub_range(spark: SparkSession, folder: str, env: str = BACKFILL_REQUEST["env"],
                       namespace: str = BACKFILL_REQUEST["namespace"], hub: str = BACKFILL_REQUEST["hub"],
                       start=BACKFILL_REQUEST["start"], end=BACKFILL_REQUEST["end"],
                       target: str = BACKFILL_REQUEST["target"], out_root: str | None = None,
                       ledger_path: str | None = None) -> DataFrame:
    """Reprocess one hub's messages over [start, end) into ``target`` under an audited ad-hoc run.

    Returns the good rows written.  Consecutive backfills give the union of
    one backfill over their joint range, since runs are keyed by window.
    """
    out_root = out_root or scratch_path(spark, "backfill")
    return _backfill(spark, folder, env, namespace, hub, start, end, target, out_root, ledger_path, "backfill_hub_range")


def backfill_from_archive(spark: SparkSession, folder: str, archive: str, start_day: dt.date, end_day: dt.date,
                          env: str = BACKFILL_REQUEST["env"], namespace: str = BACKFILL_REQUEST["namespace"],
                          hub: str = BACKFILL_REQUEST["hub"], target: str = "lake_events.archive_backfill",
                          out_root: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """Reprocess business days that the hub no longer keeps, from the capture files under ``archive``.

    ``start_day`` is included, ``end_day`` is not.  Only the folders of these
    days are read; days, hours and partitions without files add nothing.
    Config, run, outputs and returned rows are those of ``backfill_hub_range``.
    """
    zone = ZoneInfo(business_tz(spark))
    start, end = (dt.datetime.combine(day, dt.time(), zone) for day in (start_day, end_day))
    messages = as_tracker_messages(read_capture_archive(spark, archive, namespace, hub, start, end))
    out_root = out_root or scratch_path(spark, "archive-backfill")
    return _backfill(spark, folder, env, namespace, hub, start, end, target, out_root, ledger_path,
                     "backfill_from_archive", messages)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported versus actual good events for every successful run with a window and one connection.

    Runs are exploded into the UTC days their window touches, and events are
    joined on (namespace, hub, day), so each event meets only the few runs
    around its own day instead of every run of its hub.
    """
    t = Tables(spark, folder)
    runs = latest_state(t.run_ledger).filter(
        (F.col("last_known_status") == "success") & F.col("start_run_timestamp").isNotNull()
        & F.col("end_run_timestamp").isNotNull())
    conns = audit.single_connection(t.load_config, t.conn_config).filter(F.col("n_connections") == 1)
    # the connection is the config's own (through its environment), whatever environment the run was under
    runs = runs.join(conns.select("config_id", "event_namespace", "event_hub"), "config_id", "inner")
    day = lambda c: F.to_date(F.to_utc_timestamp(F.col(c), F.current_timezone()))
    run_days = runs.select(*RUN_COLS, "event_namespace", "event_hub", "start_run_timestamp", "end_run_timestamp",
                           F.explode(F.sequence(day("start_run_timestamp"), day("end_run_timestamp"))).alias("day"))
    good = pipeline.good_events(enriched_events(spark, folder)).select(
        "namespace", "hub", "enqueued_time",
        F.to_date(F.to_utc_timestamp(F.col("enqueued_time"), F.current_timezone())).alias("day"))
    per_ts = good.groupBy("namespace", "hub", "day", "enqueued_time").agg(F.count(F.lit(1)).alias("n"))
    hit = per_ts.alias("e").join(
        broadcast_if_small(run_days).alias("r"),
        (F.col("e.namespace") == F.col("r.event_namespace")) & (F.col("e.hub") == F.col("r.event_hub"))
        & (F.col("e.day") == F.col("r.day")) & (F.col("e.enqueued_time") >= F.col("r.start_run_timestamp"))
        & (F.col("e.enqueued_time") < F.col("r.end_run_timestamp")), "inner")
    expected = hit.groupBy(*[F.col(f"r.{c}") for c in RUN_COLS]).agg(F.sum("e.n").alias("expected"))
    out = runs.join(expected, RUN_COLS, "left")
    reported = F.col("final_records_processed")
    exp = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    return out.select("config_id", "environment_name", "run_id", "start_run_timestamp", "end_run_timestamp",
                      exp.alias("expected"), reported.alias("reported"), (reported - exp).alias("difference"))
