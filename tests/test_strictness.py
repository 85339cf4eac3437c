"""Input that looks almost right is rejected, and no rows are lost between batches or calls."""

from __future__ import annotations

import messages as m
import pytest
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import strict_json
from clickforge.functions.urlfns import split_url
from clickforge.jobs import clickstream
from clickforge.plans.audit import layout_columns


def test_json_must_be_the_whole_text(spark):
    # texts made up for the test
    texts = {'{"a":1}': True, ' {"a": [1, 2]} ': True, '"x"': True, "3": True, '{"a":1} junk': False, '{"a":1}}': False,
             "1,2": False, '{"a":1}],[0': False, "": False, '{"a":1,"a":2}': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ok"] for r in rows.select("t", strict_json(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == texts


def test_url_authority(spark):
    want = {
        "https://user:pw@host.example/a": ("https", "host.example", 443, "/a", None, None),
        "http://[2001:db8::1]:8080/x?y#z": ("http", "[2001:db8::1]", 8080, "/x", "y", "z"),
        "http://host.example:123456/x": (None,) * 6,
        "http://host.example:abc/x": (None,) * 6,
        "http://Host.example?q=1": ("http", "Host.example", 80, "/", "q=1", None),
    }
    rows = spark.createDataFrame([(u,) for u in want], "u string")
    assert {r[0]: tuple(r)[1:] for r in rows.select("u", *split_url(F.col("u"), "")).collect()} == want


def test_new_files_show_in_the_next_call(spark, small, scratch):
    for name in ("schema_repositories", "schema_documents"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"file://{scratch}/{name}.parquet")
    counts = []
    for seq in (1, 2):
        m.frame(spark, [m.row(seq, m.body([m.se_event()]))]).write.mode("append").parquet(
            f"file://{scratch}/tracker_messages.parquet")
        counts.append(clickstream.split_good_bad(spark, f"file://{scratch}").count())
    assert counts == [1, 2]


@pytest.mark.parametrize("size", ["3", "10000"])
def test_page_flows_do_not_depend_on_batches(spark, size):
    from clickforge.reports.events import _pairs_in_partition
    views = spark.range(40).select(F.lit("s").alias("session_id"), F.concat(F.lit("p"), F.col("id")).alias("screen"),
                                   F.lit(0).alias("_part")).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        kinds = [r["kind"] for r in views.mapInPandas(
            _pairs_in_partition, "kind string, part int, session_id string, from_screen string, to_screen string").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(kinds) == ["first", "last"] + ["pair"] * 39


def test_a_layout_is_a_list_of_columns(spark):
    assert layout_columns("a int, b string") == ["a", "b"]
    assert layout_columns("struct<a:int>") is None and layout_columns("a STRING,") is None
