"""Report jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickforge.jobs.clickstream import enriched_events, load_registry
from clickforge.operators import pipeline
from clickforge.operators.payload import explode_events, parse_payload
from clickforge.operators.shred import project_canonical as canonical
from clickforge.reports import events as rep
from clickforge.reports import persons
from clickforge.settings import DEFAULT_INTERNAL_DOMAINS, business_tz
from clickforge.sources.tables import Tables


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.good_events(enriched_events(spark, folder))


def daily_app_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Good events, distinct users and devices per app, business day and event name."""
    return rep.daily_app_event_counts(_good(spark, folder), business_tz(spark))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per app and business day (HyperLogLog++, 1% std. error)."""
    return rep.approx_daily_active_users(_good(spark, folder), business_tz(spark))


def event_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 arrival lag per hub and day."""
    return rep.event_latency_percentiles(_good(spark, folder), business_tz(spark))


def bad_row_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad rows per hub, arrival day and error code."""
    return rep.bad_row_error_summary(enriched_events(spark, folder), business_tz(spark))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client session of good events."""
    return rep.session_summary(_good(spark, folder))


def session_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth of each session's previousSessionId chain."""
    return rep.session_chains(_good(spark, folder))


def page_flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of transitions between consecutive screens within sessions."""
    return rep.page_flow_report(_good(spark, folder))


def top_screens_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten screens per app and business day."""
    return rep.top_screens_daily(_good(spark, folder), business_tz(spark))


def context_schema_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Schemas each hub sends in contexts and custom events, with the registry's choice."""
    t = Tables(spark, folder)
    return rep.context_schema_usage(enriched_events(spark, folder), t.schema_repositories, t.schema_documents)


def device_os_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Good events and users per app and device OS from the mobile context."""
    return rep.device_os_mix(_good(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late and previous-day events per hub and arrival day."""
    return rep.late_arrival_report(_good(spark, folder), business_tz(spark))


def user_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Devices, session identities and apps per tracked user id."""
    return rep.user_identity_map(_good(spark, folder))


def custom_event_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page-context custom events per app, day, tag and page category."""
    return rep.custom_event_tag_counts(_good(spark, folder), business_tz(spark))


def payload_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and good/bad events per hub and payload schema version."""
    return rep.payload_version_mix(enriched_events(spark, folder, keep_empty=True))


def tracker_release_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failing events per tracker release and platform."""
    return rep.tracker_release_quality(enriched_events(spark, folder))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids sent at more than one place."""
    return rep.duplicate_event_ids(explode_events(parse_payload(Tables(spark, folder).tracker_messages)))


def replayed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys delivered more than once."""
    return rep.replayed_envelopes(Tables(spark, folder).tracker_messages)


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hub partition: messages, rows, last offset and sequence, arrival range."""
    return rep.partition_summary(Tables(spark, folder).tracker_messages)


def hot_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Partition and producer-key concentration per hub."""
    return rep.hot_partition_report(Tables(spark, folder).tracker_messages)


def classify_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer parts, medium, source and search term of page views."""
    internal = spark.conf.get("clickforge.internal_domains", None)
    domains = internal.split(",") if internal else list(DEFAULT_INTERNAL_DOMAINS)
    return rep.classify_referrers(_good(spark, folder), Tables(spark, folder).referrer_hosts, domains)


def referrer_medium_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and visitors per day by referrer medium and source."""
    internal = spark.conf.get("clickforge.internal_domains", None)
    domains = internal.split(",") if internal else list(DEFAULT_INTERNAL_DOMAINS)
    return rep.referrer_medium_summary(_good(spark, folder), Tables(spark, folder).referrer_hosts, domains,
                                       business_tz(spark))


def project_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """The full canonical event row: 128 scalar columns plus shredded documents."""
    registry = load_registry(spark, folder)
    good = pipeline.good_events(enriched_events(spark, folder, registry=registry))
    return canonical(good, registry)


def stitch_user_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id, device and app install with the person it belongs to."""
    registry = load_registry(spark, folder)
    good = pipeline.good_events(enriched_events(spark, folder, registry=registry))
    return persons.stitch_user_identities(good, registry)
