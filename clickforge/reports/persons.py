"""Persons behind the identifiers that events carry: user ids, devices and app installs seen together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.operators.components import connected_components
from clickforge.operators.registry import Registry
from clickforge.operators.shred import shred_contexts
from clickforge.session import scratch_path

CLIENT_SESSIONS = "contexts_com_snowplowanalytics_snowplow_client_session_1"


def event_identifiers() -> Column:
    """The distinct identifiers of an event as (kind, value), without null and empty values."""
    pair = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    clients = F.transform(F.coalesce(CLIENT_SESSIONS, F.array()), lambda session: pair("client", session["userId"]))
    every = F.concat(F.array(pair("user", F.col("user_id")), pair("device", F.col("domain_userid"))), clients)
    return F.array_distinct(F.filter(every, lambda x: x["value"] != ""))


def stitch_user_identities(good: DataFrame, registry: Registry) -> DataFrame:
    """One row per identifier of good events, with the person it belongs to.

    Identifiers of one event belong to one person, as do those linked through any
    chain of events.  ``person_id`` is the least ``kind:value`` of the person.  An
    account that many share joins all their devices into one person.
    """
    spark = good.sparkSession
    # sets of identifiers repeat from event to event, so each is handled once
    sets = (shred_contexts(good, registry).select(event_identifiers().alias("ids")).where(F.size("ids") > 0)
            .groupBy(F.array_sort("ids").alias("ids")).agg(F.count("*").alias("n")))
    path = scratch_path(spark, "identifier-sets")
    sets.write.parquet(path)
    sets = spark.read.parquet(path)
    name = lambda x: F.concat(x["kind"], F.lit(":"), x["value"])
    seen = sets.select(F.explode("ids").alias("x"), "n").groupBy("x").agg(F.sum("n").alias("n_events"))
    links = sets.select(name(F.col("ids")[0]).alias("a"), F.explode(F.slice("ids", 2, F.size("ids"))).alias("x"))
    groups = connected_components(links.select("a", name(F.col("x")).alias("b")))
    placed = seen.withColumn("id", name(F.col("x"))).join(groups, "id", "left").select(
        "x.kind", "x.value", F.coalesce("component", "id").alias("person_id"), "n_events")
    sizes = placed.groupBy("person_id").agg(F.count("*").alias("n_identifiers"))
    return placed.join(sizes, "person_id").select("kind", "value", "person_id", "n_identifiers", "n_events")
