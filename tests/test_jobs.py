"""Audited loads, backfills, layouts and the capture archive, end to end on the small tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickforge.jobs import loads
from clickforge.jobs.clickstream import enriched_events
from clickforge.operators import pipeline
from clickforge.operators.envelope import distinct_messages
from clickforge.plans.ledger import LEDGER_SCHEMA, latest_state
from clickforge.sources.capture import AVRO, read_capture_archive
from clickforge.sources.layout import apply_layout, read_json_with_layout
from clickforge.sources.tables import Tables

UTC = dt.timezone.utc


def keyed(df):
    return sorted(tuple(r) for r in df.select(*pipeline.FLAT_COLUMNS).collect())


def test_consecutive_backfills_equal_one(spark, small, scratch):
    a = loads.backfill_hub_range(spark, small, start="2025-06-10T00:00:00+08:00", end="2025-06-11T00:00:00+08:00",
                                 out_root=f"{scratch}/a", ledger_path=f"{scratch}/ledger")
    b = loads.backfill_hub_range(spark, small, start="2025-06-11T00:00:00+08:00", end="2025-06-12T00:00:00+08:00",
                                 out_root=f"{scratch}/b", ledger_path=f"{scratch}/ledger")
    both = loads.backfill_hub_range(spark, small, out_root=f"{scratch}/c", ledger_path=f"{scratch}/ledger2")
    assert keyed(a) + keyed(b) and sorted(keyed(a) + keyed(b)) == keyed(both)
    flat = pipeline.flatten_tracker_events(enriched_events(spark, small)).filter(
        (F.col("hub") == "wallet-app") & (F.col("namespace") == "ns-mobile-hk-1"))
    msgs = Tables(spark, small).tracker_messages.filter(
        (F.col("enqueued_time") >= F.lit(dt.datetime(2025, 6, 9, 16, tzinfo=UTC)))
        & (F.col("enqueued_time") < F.lit(dt.datetime(2025, 6, 11, 16, tzinfo=UTC))))
    in_range = flat.join(msgs.select("namespace", "hub", "partition", "sequence_number").distinct(),
                         ["namespace", "hub", "partition", "sequence_number"], "left_semi")
    assert keyed(both) == keyed(in_range)
    appended = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/ledger")
    runs = latest_state(appended).collect()
    assert sorted(r["last_known_status"] for r in runs) == ["success", "success"]
    assert sum(r["final_records_processed"] for r in runs) == len(keyed(both))


def test_daily_load_counts_what_it_wrote(spark, small, scratch):
    closed = loads.daily_batch_load(spark, small, out_root=f"{scratch}/out", ledger_path=f"{scratch}/ledger").collect()
    assert closed and all(r["last_known_status"] in ("success", "failed") for r in closed)
    written = spark.read.parquet(f"{scratch}/out/tables")
    per_run = {(r["config_id"], r["run_id"]): r["count"] for r in written.groupBy("config_id", "run_id").count().collect()}
    for r in closed:
        if r["last_known_status"] == "success":
            assert r["final_records_processed"] == per_run.get((r["config_id"], r["run_id"]), 0)
        else:
            assert r["final_records_processed"] is None
    # loaded days are done; runs refused for lack of a window never count as done and are tried again
    again = loads.daily_batch_load(spark, small, out_root=f"{scratch}/out", ledger_path=f"{scratch}/ledger").collect()
    assert again and all(r["end_run_timestamp"] is None and r["last_known_status"] == "failed" for r in again)


def test_layout_keeps_only_its_columns(spark, scratch):
    path = f"{scratch}/json"
    os.makedirs(path)
    with open(f"{path}/a.json", "w") as f:
        f.write('{"app_id": "A", "extra": 1, "se_value": 2.5}\n{"app_id": "B"}\n')
    rows = read_json_with_layout(spark, path, "app_id STRING, se_value DOUBLE, missing INT").orderBy("app_id").collect()
    assert [tuple(r) for r in rows] == [("A", 2.5, None), ("B", None, None)]
    lines = spark.createDataFrame([(1, '{"a": "x", "b": 2}')], "k int, value string")
    assert [tuple(r) for r in apply_layout(lines, "a STRING").collect()] == [(1, "x")]


def test_capture_archive_round_trip(spark, small, scratch):
    msgs = distinct_messages(Tables(spark, small).tracker_messages).filter(F.col("hub") == "merchant-app")
    root = f"{scratch}/capture"
    rows = msgs.collect()
    for r in rows[:5]:
        t = r["enqueued_time"]
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        leaf = f"{root}/{r['namespace']}/{r['hub']}/{r['partition']}/{start:%Y/%m/%d/%H/%M}"
        one = spark.createDataFrame([(int(r["offset"]), r["sequence_number"], t, bytes(r["body"]))],
                                    "offset bigint, sequence_number bigint, enqueued_time timestamp, body binary")
        one.coalesce(1).write.format(AVRO).save(f"{scratch}/tmp-{r['sequence_number']}-{r['partition']}")
        tmp = f"{scratch}/tmp-{r['sequence_number']}-{r['partition']}"
        part = [n for n in os.listdir(tmp) if n.endswith(".avro")][0]
        os.makedirs(leaf, exist_ok=True)
        os.rename(f"{tmp}/{part}", f"{leaf}/{start:%S}.avro")
    got = read_capture_archive(spark, root, hub="merchant-app").collect()
    assert len(got) == 5
    for g in got:
        assert g["window_start"] <= g["enqueued_time"] < g["window_start"] + dt.timedelta(minutes=5)


def test_capture_files_are_listed_by_day(spark, scratch):
    one = spark.createDataFrame([(1, 1, dt.datetime(2025, 6, 1), b"x")],
                                "offset bigint, sequence_number bigint, enqueued_time timestamp, body binary")
    one.coalesce(1).write.format(AVRO).save(f"{scratch}/one")
    file = next(n for n in os.listdir(f"{scratch}/one") if n.endswith(".avro"))
    for n in range(120):  # 40 partitions with three files each
        folder = f"{scratch}/archive/ns/hub/{n // 3}/2025/06/01/00/{n % 3:02}"
        os.makedirs(folder)
        os.link(f"{scratch}/one/{file}", f"{folder}/00.avro")
    os.makedirs(f"{scratch}/no-files/ns/hub/0/2025/06/01/00/00")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list capture files")
    archived = read_capture_archive(spark, f"{scratch}/archive")
    sc.setJobGroup("reading", "read capture files")
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    assert sum(sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds) < 50
    assert archived.select("partition", "window_start").distinct().count() == archived.count() == 120
    assert read_capture_archive(spark, f"{scratch}/no-files").count() == 0
