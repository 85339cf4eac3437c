"""Builders for small tracker messages used by the edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

SP = "iglu:com.snowplowanalytics.snowplow"
PAYLOAD = f"{SP}/payload_data/jsonschema/1-0-4"
CONTEXTS = f"{SP}/contexts/jsonschema/1-0-1"
UNSTRUCT = f"{SP}/unstruct_event/jsonschema/1-0-0"

SCHEMA = ("namespace string, hub string, partition string, offset string, sequence_number bigint, "
          "enqueued_time timestamp, partition_key string, body binary")


def session_ctx(session_id="0f0e0d0c-0b0a-4909-8807-060504030201", previous=None, index=7, user="u-1"):
    return {"schema": f"{SP}/client_session/jsonschema/1-0-1",
            "data": {"userId": user, "sessionId": session_id, "sessionIndex": index,
                     "previousSessionId": previous, "storageMechanism": "SQLITE"}}


def mobile_ctx(os_type="ios"):
    return {"schema": f"{SP}/mobile_context/jsonschema/1-0-1",
            "data": {"osType": os_type, "osVersion": "12.1", "deviceManufacturer": "Apple Inc.",
                     "deviceModel": "iPhone", "networkType": "wifi"}}


def contexts(*docs):
    return json.dumps({"schema": CONTEXTS, "data": list(docs)})


def screen_view(name="home"):
    return json.dumps({"schema": UNSTRUCT, "data": {"schema": f"{SP}/screen_view/jsonschema/1-0-0",
                                                     "data": {"id": name, "name": name}}})


def se_event(eid="6e1c2a5e-1f4b-4c0a-9a51-000000000001", **extra):
    ev = {"e": "se", "eid": eid, "aid": "APP", "p": "mob", "tv": "ios-1.0", "tna": "T", "uid": "user-1",
          "dtm": "1545190900547", "stm": "1545190901404", "se_ca": "cat", "se_ac": "act",
          "co": contexts(session_ctx(), mobile_ctx())}
    ev.update(extra)
    return ev


def body(events, schema=PAYLOAD) -> bytes:
    return json.dumps({"schema": schema, "data": events}).encode()


def row(seq, payload: bytes, when=dt.datetime(2019, 1, 12, 5, 54, 49, 579000, tzinfo=dt.timezone.utc),
        hub="wallet-app", partition="0", offset=None):
    return ("ns-test", hub, partition, str(offset if offset is not None else seq * 100), seq, when, None, payload)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
