"""Reports over validated events, bad rows and the raw envelope.

All reports aggregate with map-side partial aggregation, so a hot app, hub,
user or session is pre-combined on every executor before the shuffle.  Where
an order inside a group is needed (page flows), rows are range-partitioned on
the full sort key so that even one huge session spreads over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import iglu_parts, vstring
from clickforge.functions.timefns import BUSINESS_TZ, local_date
from clickforge.functions.urlfns import split_url
from clickforge.operators.documents import custom_event_of, first_context
from clickforge.operators.envelope import EVENT_KEY, MESSAGE_KEY, distinct_messages, integer_text
from clickforge.operators.pipeline import message_counts
from clickforge.operators.registry import SCHEMA_KEY, resolved_registry
from clickforge.session import checkpoint_root

SP = "com.snowplowanalytics.snowplow"


def _lag_seconds() -> Column:
    return (F.unix_micros("collector_tstamp") - F.unix_micros("derived_tstamp")) / F.lit(1_000_000.0)


def session_doc() -> Column:
    return first_context(F.col("_docs"), SP, "client_session")


def mobile_doc() -> Column:
    return first_context(F.col("_docs"), SP, "mobile_context")


def screen_view_doc() -> Column:
    return custom_event_of(F.col("_docs"), SP, "screen_view", 1)


def page_context_event() -> Column:
    return custom_event_of(F.col("_docs"), "com.example", "page_context", 1)


def integer_at(doc: Column, path: str) -> Column:
    sub = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(sub) == "BIGINT", F.try_variant_get(sub, "$", "bigint"))


def daily_app_event_counts(good: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    rows = good.select("app_id", local_date(F.col("derived_tstamp"), tz).alias("day"), "event_name",
                       "user_id", "domain_userid")
    return rows.groupBy("app_id", "day", "event_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("domain_userid").alias("n_devices"),
    )


def approx_daily_active_users(good: DataFrame, tz: str = BUSINESS_TZ, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per app and day (relative std. error ``rsd``)."""
    rows = good.select("app_id", local_date(F.col("derived_tstamp"), tz).alias("day"), "user_id")
    return rows.groupBy("app_id", "day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"),
        F.count(F.lit(1)).alias("n_events"),
    )


def event_latency_percentiles(good: DataFrame, tz: str = BUSINESS_TZ, accuracy: int = 10000) -> DataFrame:
    """Approximate lag quantiles; rank error at most n / ``accuracy``."""
    rows = good.select("hub", local_date(F.col("collector_tstamp"), tz).alias("day"), _lag_seconds().alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("hub", "day").agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
    return out.select("hub", "day", "n_events",
                      F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))


def bad_row_error_summary(enriched: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    bad = enriched.filter(~F.col("is_good")).select(
        *MESSAGE_KEY, "event_index", local_date(F.col("enqueued_time"), tz).alias("day"),
        F.explode("error_codes").alias("code"))
    return bad.groupBy("hub", "day", "code").agg(
        F.count(F.lit(1)).alias("n_bad_rows"),
        F.countDistinct(*MESSAGE_KEY).alias("n_messages"),
        F.sum(F.when(F.col("event_index").isNull(), 1).otherwise(0)).cast("bigint").alias("n_whole_messages"),
    )


def with_session(good: DataFrame) -> DataFrame:
    s = session_doc()
    return good.select(
        "*",
        vstring(s, "$.sessionId").alias("session_id"),
        vstring(s, "$.userId").alias("session_user"),
        integer_at(s, "$.sessionIndex").alias("session_index"),
    )


def session_summary(good: DataFrame) -> DataFrame:
    rows = with_session(good).filter(F.col("session_id").isNotNull()).select(
        "session_id", "session_user", "session_index", "derived_tstamp", "app_id",
        F.when(screen_view_doc().isNotNull(), 1).otherwise(0).alias("_sv"))
    return rows.groupBy("session_id").agg(
        F.min("session_user").alias("session_user_id"),
        F.max("session_index").alias("max_session_index"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("_sv").cast("bigint").alias("n_screen_views"),
        F.min("derived_tstamp").alias("first_event"),
        F.max("derived_tstamp").alias("last_event"),
        F.array_sort(F.collect_set("app_id")).alias("app_ids"),
    )


def session_links(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, kept links child -> parent) from every client_session context of good events."""
    ctx = good.select(F.explode(F.filter(
        F.col("_docs"),
        lambda d: (d["kind"] == "context") & d["uri"].startswith(f"iglu:{SP}/client_session/"))).alias("d"))
    pairs = ctx.select(vstring(F.col("d.data"), "$.sessionId").alias("child"),
                       vstring(F.col("d.data"), "$.previousSessionId").alias("parent")).distinct()
    # nodes and links both come from the pairs: materialise them once rather than rerun the transform
    checkpoint_root(good.sparkSession)
    pairs = pairs.checkpoint()
    nodes = pairs.select(F.col("child").alias("session_id")).filter(F.col("session_id").isNotNull()).distinct()
    links = (pairs.filter(F.col("child").isNotNull() & F.col("parent").isNotNull() & (F.col("child") != F.col("parent")))
             .groupBy("child").agg(F.min("parent").alias("parent")))
    return nodes, links


def session_chains(good: DataFrame, scratch: str | None = None) -> DataFrame:
    """Chain root and depth per session by pointer doubling over predecessor links.

    Each round joins the frontier with itself, doubling the distance covered,
    so a chain of length L needs about log2(L) rounds.  Lineage is cut after
    every round with ``checkpoint()`` in the cluster's checkpoint folder.  A
    walk that cannot end (a cycle) yields null root and depth.
    """
    spark = good.sparkSession
    checkpoint_root(spark, scratch)
    nodes, links = session_links(good)
    links = links.checkpoint()
    n_links = links.count()
    # state: node -> current ancestor, links followed so far, whether the ancestor has a link
    state = links.select(F.col("child").alias("node"), F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("depth"))
    has_link = links.select(F.col("child").alias("anc"), F.lit(True).alias("open"))
    state = state.join(has_link, "anc", "left").select("node", "anc", "depth", F.coalesce("open", F.lit(False)).alias("open"))
    state = state.checkpoint()
    rounds = 0
    max_rounds = max(1, n_links).bit_length() + 1
    while rounds < max_rounds and state.filter("open").limit(1).count() > 0:
        nxt = state.alias("s").join(
            state.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"),
                         F.col("depth").alias("depth2"), F.col("open").alias("open2")).alias("t"),
            "anc", "left")
        state = nxt.select(
            "node",
            F.when(F.col("open"), F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(F.col("open"), F.col("depth") + F.col("depth2")).otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("open"), F.col("open2")).otherwise(F.lit(False)).alias("open"),
        ).checkpoint()
        rounds += 1
    walked = state.select(
        F.col("node").alias("session_id"),
        F.when(~F.col("open"), F.col("anc")).alias("_root"),
        F.when(~F.col("open"), F.col("depth")).alias("_depth"),
        F.lit(True).alias("_linked"))
    out = nodes.join(walked, "session_id", "left")
    unlinked = F.col("_linked").isNull()
    return out.select(
        "session_id",
        F.when(unlinked, F.col("session_id")).otherwise(F.col("_root")).alias("root_session_id"),
        F.when(unlinked, F.lit(0)).otherwise(F.col("_depth")).cast("int").alias("depth"),
    )


FLOW_ORDER = ["session_id", "derived_tstamp", "collector_tstamp", *EVENT_KEY]


def _pairs_in_partition(batches):
    """Consecutive screen pairs inside one sorted partition, plus its first and last rows."""
    last = None
    for pdf in batches:
        if pdf.empty:
            continue
        part = int(pdf["_part"].iloc[0])
        rows = pdf[["session_id", "screen"]]
        if last is None:
            yield _edge("first", part, rows.iloc[0])
        else:
            rows = pd.concat([last, rows], ignore_index=True)
        last = rows.iloc[-1:]
        sess, scr = rows["session_id"].to_numpy(), rows["screen"].to_numpy()
        same = sess[1:] == sess[:-1]
        yield pd.DataFrame({"kind": "pair", "part": part, "session_id": sess[1:][same],
                            "from_screen": scr[:-1][same], "to_screen": scr[1:][same]})
    if last is not None:
        yield _edge("last", part, last.iloc[0])


def _edge(kind: str, part: int, row) -> pd.DataFrame:
    return pd.DataFrame({"kind": [kind], "part": [part], "session_id": [row["session_id"]],
                         "from_screen": [row["screen"]], "to_screen": [row["screen"]]})


def page_flow_report(good: DataFrame, partitions: int | None = None) -> DataFrame:
    """Transitions between consecutive screen views within sessions.

    Screen views are range-partitioned and sorted on the full order key, so
    a single session larger than a task is split across tasks; pairs that
    straddle two partitions are stitched from each partition's first and last
    row (two rows per partition).  The screen-view projection is checkpointed
    first, so sampling for the range bounds does not rerun the transform.
    """
    sv = with_session(good).select(
        *FLOW_ORDER, vstring(screen_view_doc(), "$.name").alias("screen"))
    sv = sv.filter(F.col("session_id").isNotNull() & F.col("screen").isNotNull())
    # Range partitioning samples its input before shuffling it; materialising the
    # small screen-view projection once keeps the transform from running twice.
    checkpoint_root(good.sparkSession)
    sv = sv.checkpoint()
    n = partitions or int(good.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = sv.repartitionByRange(n, *FLOW_ORDER).sortWithinPartitions(*FLOW_ORDER)
    tagged = ordered.select("session_id", "screen", F.spark_partition_id().alias("_part"))
    schema = "kind string, part int, session_id string, from_screen string, to_screen string"
    pieces = tagged.mapInPandas(_pairs_in_partition, schema)
    inner = pieces.filter(F.col("kind") == "pair").select("session_id", "from_screen", "to_screen")
    edges = pieces.filter(F.col("kind") != "pair")
    # Stitch: the last row of a non-empty partition meets the first row of the next non-empty one.
    w = Window.orderBy("part", F.when(F.col("kind") == "first", 0).otherwise(1))
    stitched = edges.select(
        "kind", "session_id", "from_screen",
        F.lag("kind").over(w).alias("prev_kind"), F.lag("session_id").over(w).alias("prev_session"),
        F.lag("from_screen").over(w).alias("prev_screen"))
    cross = stitched.filter((F.col("kind") == "first") & (F.col("prev_kind") == "last")
                            & (F.col("prev_session") == F.col("session_id"))).select(
        "session_id", F.col("prev_screen").alias("from_screen"), F.col("from_screen").alias("to_screen"))
    transitions = inner.unionByName(cross)
    return transitions.groupBy("from_screen", "to_screen").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.countDistinct("session_id").alias("n_sessions"),
    )


def top_screens_daily(good: DataFrame, tz: str = BUSINESS_TZ, top: int = 10) -> DataFrame:
    sv = good.select("app_id", local_date(F.col("derived_tstamp"), tz).alias("day"),
                     vstring(screen_view_doc(), "$.name").alias("screen_name")).filter(F.col("screen_name").isNotNull())
    counts = sv.groupBy("app_id", "day", "screen_name").agg(F.count(F.lit(1)).alias("n_views"))
    w = Window.partitionBy("app_id", "day").orderBy(F.col("n_views").desc(), F.col("screen_name").asc())
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= top).select(
        "app_id", "day", F.col("rank").cast("int").alias("rank"), "screen_name", "n_views")


def context_schema_usage(enriched: DataFrame, repositories: DataFrame, documents: DataFrame) -> DataFrame:
    docs = enriched.filter(F.col("readable")).select(*EVENT_KEY, F.explode("_docs").alias("d"))
    parts = iglu_parts(F.col("d.uri"))
    rows = docs.select(*EVENT_KEY, F.col("d.kind").alias("kind"), F.col("d.uri").alias("uri"),
                       parts["vendor"].alias("vendor"), parts["name"].alias("name"),
                       parts["format"].alias("format"), parts["version"].alias("version"))
    usage = rows.groupBy("hub", "kind", "uri").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.countDistinct(*EVENT_KEY).alias("n_events"),
        F.first("vendor").alias("vendor"), F.first("name").alias("name"),
        F.first("format").alias("format"), F.first("version").alias("version"),
    )
    chosen = resolved_registry(repositories, documents).select(*SCHEMA_KEY, "repository")
    out = usage.join(chosen, SCHEMA_KEY, "left")
    return out.select("hub", "kind", "uri", "vendor", "name", "version", "n_documents", "n_events", "repository")


def device_os_mix(good: DataFrame) -> DataFrame:
    m = mobile_doc()
    rows = good.select("app_id", "user_id", m.alias("_m")).filter(F.col("_m").isNotNull()).select(
        "app_id", "user_id",
        vstring(F.col("_m"), "$.osType").alias("os_type"),
        vstring(F.col("_m"), "$.osVersion").alias("os_version"),
        vstring(F.col("_m"), "$.deviceManufacturer").alias("device_manufacturer"))
    return rows.groupBy("app_id", "os_type", "os_version", "device_manufacturer").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users"))


def late_arrival_report(good: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    rows = good.select(
        "hub", local_date(F.col("collector_tstamp"), tz).alias("arrival_date"),
        local_date(F.col("derived_tstamp"), tz).alias("_dday"), _lag_seconds().alias("_lag"))
    return rows.groupBy("hub", "arrival_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("_lag") > 3600, 1).otherwise(0)).cast("bigint").alias("n_late_1h"),
        F.sum(F.when(F.col("_dday") < F.col("arrival_date"), 1).otherwise(0)).cast("bigint").alias("n_prev_day"),
        F.greatest(F.max(F.col("_lag") / 3600.0), F.lit(0.0)).alias("max_lag_hours"),
    )


def user_identity_map(good: DataFrame) -> DataFrame:
    """Per tracked user id: events, devices, session identities (of every client_session context), apps.

    One pass: each event is repeated once per client_session userId it
    carries; only its first copy counts as an event, and distinct counts and
    extremes are unchanged by the copies.
    """
    rows = with_session(good).filter(F.col("user_id").isNotNull())
    sessions = F.filter(F.col("_docs"), lambda d: (d["kind"] == "context")
                        & d["uri"].startswith(f"iglu:{SP}/client_session/"))
    ids = F.transform(sessions, lambda d: vstring(d["data"], "$.userId"))
    wide = rows.select("user_id", "domain_userid", "session_id", "derived_tstamp", "app_id",
                       F.posexplode_outer(ids).alias("_pos", "_session_user"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return wide.groupBy("user_id").agg(
        F.sum(F.when(first, 1).otherwise(0)).cast("bigint").alias("n_events"),
        F.countDistinct("domain_userid").alias("n_devices"),
        F.countDistinct("_session_user").alias("n_session_users"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.min("derived_tstamp").alias("first_seen"),
        F.max("derived_tstamp").alias("last_seen"),
        F.countDistinct("app_id").alias("n_apps"),
    )


def custom_event_tag_counts(good: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    pc = page_context_event()
    rows = good.select("app_id", "user_id", local_date(F.col("derived_tstamp"), tz).alias("day"), pc.alias("_pc"))
    rows = rows.filter(F.col("_pc").isNotNull() & F.schema_of_variant("_pc").startswith("OBJECT<")).select(
        "app_id", "user_id", "day",
        vstring(F.col("_pc"), "$.tag").alias("tag"),
        vstring(F.col("_pc"), "$.values.page_category").alias("page_category"))
    return rows.groupBy("app_id", "day", "tag", "page_category").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users"))


def payload_version_mix(enriched: DataFrame) -> DataFrame:
    rows = enriched.select(*MESSAGE_KEY, "payload_schema", *message_counts())
    return rows.groupBy("hub", "payload_schema").agg(
        F.countDistinct(*MESSAGE_KEY).alias("n_messages"),
        F.sum("_ev").cast("bigint").alias("n_events"),
        F.sum("_good").cast("bigint").alias("n_good"),
        F.sum("_bad").cast("bigint").alias("n_bad"),
    )


def tracker_release_quality(enriched: DataFrame) -> DataFrame:
    """Share of failing events per tracker release and platform, and the most common code.

    One pass over the events: each event becomes one row per code (one row
    with a null code if it has none); the first row of an event counts it.
    """
    ev = enriched.filter(F.col("readable")).select(
        F.try_element_at("fields", F.lit("tv")).alias("v_tracker"),
        F.try_element_at("fields", F.lit("p")).alias("platform"),
        F.posexplode_outer("error_codes").alias("_pos", "code"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    per_code = ev.groupBy("v_tracker", "platform", "code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(first, 1).otherwise(0)).alias("_events"))
    out = per_code.groupBy("v_tracker", "platform").agg(
        F.sum("_events").cast("bigint").alias("n_events"),
        F.sum(F.when(F.col("code").isNotNull(), F.col("_events")).otherwise(0)).cast("bigint").alias("n_bad"),
        F.min_by(F.col("code"), F.when(F.col("code").isNotNull(),
                                       F.struct((-F.col("_n")).alias("n"), F.col("code").alias("c")))).alias("top_code"))
    return out.select("v_tracker", "platform", "n_events", "n_bad",
                      (F.col("n_bad") / F.col("n_events")).alias("bad_share"), "top_code")


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("readable")).select(
        *MESSAGE_KEY, "event_index", "enqueued_time",
        F.try_element_at("fields", F.lit("eid")).alias("event_id")).filter(
        F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    out = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.countDistinct(*MESSAGE_KEY).alias("n_messages"),
        F.min("enqueued_time").alias("first_enqueued"),
        F.max("enqueued_time").alias("last_enqueued"))
    return out.filter(F.col("n_occurrences") > 1)


def replayed_envelopes(raw: DataFrame) -> DataFrame:
    everything = F.struct(*[F.col(c) for c in raw.columns])
    out = raw.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(everything).alias("_variants"))
    return out.filter(F.col("n_rows") > 1).select(
        *MESSAGE_KEY, "n_rows", (F.col("_variants") == 1).alias("same_content"))


def partition_summary(raw: DataFrame) -> DataFrame:
    rows = raw.select("namespace", "hub", "partition", "sequence_number", "enqueued_time",
                      integer_text(F.col("offset")).alias("_offset"))
    return rows.groupBy("namespace", "hub", "partition").agg(
        F.countDistinct("sequence_number").alias("n_messages"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("_offset").alias("last_offset"),
        F.max("sequence_number").alias("last_sequence_number"),
        F.min("enqueued_time").alias("first_enqueued"),
        F.max("enqueued_time").alias("last_enqueued"),
    )


def hot_partition_report(raw: DataFrame) -> DataFrame:
    """Partition and producer-key concentration per hub over distinct messages.

    Messages are counted once per (hub, partition, key) and that aggregate is
    checkpointed; every figure is then derived from it, so the messages are
    scanned and shuffled once.
    """
    hub = ["namespace", "hub"]
    counts = distinct_messages(raw).groupBy(*hub, "partition", "partition_key").agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_root(raw.sparkSession)
    counts = counts.checkpoint()
    by_partition = counts.groupBy(*hub, "partition").agg(F.sum("_n").alias("_n"))
    by_key = counts.filter(F.col("partition_key").isNotNull()).groupBy(*hub, "partition_key").agg(F.sum("_n").alias("_n"))
    totals = counts.groupBy(*hub).agg(
        F.sum("_n").alias("n_messages"),
        F.countDistinct("partition").alias("n_partitions"),
        F.sum(F.when(F.col("partition_key").isNull(), F.col("_n")).otherwise(0)).alias("_null_keys"))
    top = lambda df, col, out: df.groupBy(*hub).agg(
        F.min_by(col, F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias(out),
        F.max("_n").alias(f"{out}_n"))
    out = totals.join(top(by_partition, "partition", "top_partition"), hub, "left").join(
        top(by_key, "partition_key", "top_key"), hub, "left")
    n = F.col("n_messages")
    return out.select(
        *hub, F.col("n_messages").cast("bigint").alias("n_messages"), "n_partitions", "top_partition",
        (F.col("top_partition_n") / n).alias("top_partition_share"),
        "top_key", (F.col("top_key_n") / n).alias("top_key_share"),
        (F.col("_null_keys") / n).alias("null_key_share"))


def with_referrer_class(pv: DataFrame, referrer_hosts: DataFrame,
                        internal_domains: list[str] | tuple[str, ...]) -> DataFrame:
    """``pv`` plus referrer URL parts, medium, source and search term (for rows with a referrer)."""
    parts = pv.select("*", *split_url(F.col("page_referrer"), "refr_url"))
    host = F.lower(F.col("refr_urlhost"))
    internal = F.lit(False)
    for dom in internal_domains:
        d = dom.lower()
        internal = internal | (host == F.lit(d)) | host.endswith("." + d)
    parts = parts.select("*", F.coalesce(internal, F.lit(False)).alias("_internal"), host.alias("_host"))
    hosts = (referrer_hosts.select(F.lower("host").alias("_host"), "medium", "source", "query_params")
             .dropDuplicates(["_host", "medium", "source"])
             .groupBy("_host").agg(F.min_by(F.struct("medium", "source", "query_params"),
                                            F.struct("medium", "source")).alias("_ref")))
    joined = parts.join(hosts, "_host", "left")
    query = F.col("refr_urlquery")
    term = F.expr(
        "try_url_decode(get(filter(transform(coalesce(_ref.query_params, CAST(array() AS array<string>)), "
        "p -> CASE WHEN refr_urlquery RLIKE concat('(?:^|&)\\\\Q', p, '\\\\E=') "
        "THEN regexp_extract(refr_urlquery, concat('(?:^|&)\\\\Q', p, '\\\\E=([^&]*)'), 1) END), "
        "v -> v IS NOT NULL), 0))")
    matched = F.col("_ref").isNotNull()
    return joined.select(
        *[c for c in parts.columns if c not in ("_internal", "_host")],
        F.when(F.col("_internal"), F.lit("internal")).when(matched, F.col("_ref.medium"))
         .otherwise(F.lit("unknown")).alias("refr_medium"),
        F.when(~F.col("_internal") & matched, F.col("_ref.source")).alias("refr_source"),
        F.when(~F.col("_internal") & matched & query.isNotNull(), term).alias("refr_term"),
    )


def classify_referrers(good: DataFrame, referrer_hosts: DataFrame,
                       internal_domains: list[str] | tuple[str, ...]) -> DataFrame:
    """Referrer URL parts, medium, source and search term of page views with a referrer."""
    pv = good.filter((F.col("event") == "page_view") & F.col("page_referrer").isNotNull()).select(
        *EVENT_KEY, "page_referrer")
    return with_referrer_class(pv, referrer_hosts, internal_domains).select(
        *EVENT_KEY, "page_referrer", "refr_urlscheme", "refr_urlhost", "refr_urlport", "refr_urlpath",
        "refr_urlquery", "refr_urlfragment", "refr_medium", "refr_source", "refr_term")


def referrer_medium_summary(good: DataFrame, referrer_hosts: DataFrame, internal_domains,
                            tz: str = BUSINESS_TZ) -> DataFrame:
    """Page views and visitors per business day by referrer medium and source ('direct' without a referrer)."""
    pv = good.filter(F.col("event") == "page_view").select(
        "domain_userid", "page_referrer", local_date(F.col("derived_tstamp"), tz).alias("day"))
    rows = with_referrer_class(pv, referrer_hosts, internal_domains).select(
        "day", "domain_userid",
        F.when(F.col("page_referrer").isNull(), F.lit("direct")).otherwise(F.col("refr_medium")).alias("refr_medium"),
        F.when(F.col("page_referrer").isNull(), F.lit(None).cast("string")).otherwise(F.col("refr_source")).alias("refr_source"))
    return rows.groupBy("day", "refr_medium", "refr_source").agg(
        F.count(F.lit(1)).alias("n_page_views"), F.countDistinct("domain_userid").alias("n_visitors"))
