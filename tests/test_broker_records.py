"""Broker records become the common envelope, and a stopped stream goes on where it was."""

from __future__ import annotations

from messages import body, frame, row, se_event

from clickforge.sources.envelope import ENVELOPE_SCHEMA, from_event_hub_records, from_kafka_records, land_messages

KAFKA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, headers string"


def test_both_forms_give_the_messages_back(spark):
    messages = frame(spark, [row(1, body([se_event()])), row(2, b"\xff not text"), row(2, b"\xff not text")])
    hub = messages.selectExpr("body", "partition", "offset", "sequence_number as sequenceNumber", "enqueued_time as enqueuedTime",
                              "'k' as partitionKey", "1 as extra")
    columns = ENVELOPE_SCHEMA.names
    expected = messages.selectExpr(*[c if c != "partition_key" else "'k' as partition_key" for c in columns])
    assert sorted(from_event_hub_records(hub, "ns-test", "wallet-app").select(columns).collect()) == sorted(expected.collect())
    kafka = messages.selectExpr("cast('k' as binary) as key", "body as value", "hub as topic", "int(partition) as partition",
                                "sequence_number as offset", "enqueued_time as timestamp")
    got = from_kafka_records(kafka, "ns-test").select(columns)
    assert [f.dataType for f in got.schema] == [f.dataType for f in ENVELOPE_SCHEMA]
    no_offset = expected.selectExpr(*[c if c != "offset" else "string(null) as offset" for c in columns])
    assert got.exceptAll(no_offset).isEmpty() and no_offset.exceptAll(got).isEmpty()


def test_landing_goes_on_after_a_stop(spark, scratch):
    when = row(0, b"")[5]
    for n in range(2):
        rows = [(None, b"body", "wallet-app", 0, 10 * n + i, when, None) for i in range(3)]
        spark.createDataFrame(rows, KAFKA).write.mode("append").parquet(f"{scratch}/records")
        records = spark.readStream.schema(KAFKA).parquet(f"{scratch}/records")
        land_messages(from_kafka_records(records, "ns"), f"{scratch}/landed", f"{scratch}/checkpoint").awaitTermination()
        landed = sorted(r["sequence_number"] for r in spark.read.parquet(f"{scratch}/landed").collect())
        assert landed == [0, 1, 2, 10, 11, 12][:3 * (n + 1)]
