"""Self-describing documents inside an event: contexts (``co``) and the custom event (``ue_pr``).

Both are JSON *strings* holding more self-describing JSON.  They are parsed
once per event into VARIANT and turned into an array of documents with
higher-order functions, so there is no explode and regroup (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.jsonfns import iglu_parts, is_object, strict_json, vget, vstring
from clickforge.operators.envelope import EVENT_KEY
from clickforge.operators.fields import raw

DOC_TYPE = "struct<kind:string,position:int,uri:string,data:variant>"


def parsed_wrappers() -> list[Column]:
    """``_co`` and ``_ue``: the two wrapper documents as VARIANT (null when absent or not JSON)."""
    return [
        strict_json(raw("co")).alias("_co"),
        strict_json(raw("ue_pr")).alias("_ue"),
    ]


def documents(co: Column, ue: Column) -> Column:
    """Array of (kind, position, uri, data) for every context and the custom event."""
    contexts = vget(co, "$.data", "array<variant>")
    ctx_docs = F.transform(
        contexts,
        lambda d, i: F.struct(
            F.lit("context").alias("kind"),
            i.cast("int").alias("position"),
            vstring(d, "$.schema").alias("uri"),
            vget(d, "$.data").alias("data"),
        ),
    )
    inner = vget(ue, "$.data")
    ue_doc = F.struct(
        F.lit("unstruct").alias("kind"),
        F.lit(0).alias("position"),
        vstring(inner, "$.schema").alias("uri"),
        vget(inner, "$.data").alias("data"),
    )
    empty = F.array().cast(f"array<{DOC_TYPE}>")
    return F.concat(
        F.coalesce(ctx_docs, empty),
        F.when(is_object(inner), F.array(ue_doc)).otherwise(empty),
    )


def parse_schema_keys(events: DataFrame) -> DataFrame:
    """One row per self-describing document of every readable event, URI split into parts."""
    readable = events.filter(F.col("readable"))
    staged = readable.select(*EVENT_KEY, *parsed_wrappers())
    docs = staged.select(*EVENT_KEY, F.explode(documents(F.col("_co"), F.col("_ue"))).alias("d"))
    parts = iglu_parts(F.col("d.uri"))
    return docs.select(
        *EVENT_KEY,
        F.col("d.kind").alias("kind"),
        F.col("d.position").alias("position"),
        F.col("d.uri").alias("uri"),
        parts["vendor"].alias("vendor"),
        parts["name"].alias("name"),
        parts["format"].alias("format"),
        parts["version"].alias("version"),
        parts["model"].alias("model"),
    )


def first_context(docs: Column, vendor: str, name: str) -> Column:
    """Data of the first context whose URI has this vendor and name (any version)."""
    prefix = f"iglu:{vendor}/{name}/"
    matches = F.filter(docs, lambda d: (d["kind"] == "context") & d["uri"].startswith(prefix))
    return F.get(matches, 0)["data"]


def custom_event_of(docs: Column, vendor: str, name: str, model: int) -> Column:
    prefix = f"iglu:{vendor}/{name}/jsonschema/{model}-"
    matches = F.filter(docs, lambda d: (d["kind"] == "unstruct") & d["uri"].startswith(prefix))
    return F.get(matches, 0)["data"]


def shred_column_name(kind: str, vendor: str, name: str, model: int) -> str:
    """``contexts_<vendor>_<name>_<model>`` / ``unstruct_event_...`` with dots and dashes as underscores."""
    stem = "contexts" if kind == "context" else "unstruct_event"
    clean = lambda s: s.replace(".", "_").replace("-", "_").lower()
    return f"{stem}_{clean(vendor)}_{clean(name)}_{model}"


def previous_session_id(docs: Column) -> Column:
    """previousSessionId of the first client_session context; JSON null gives null."""
    session = first_context(docs, "com.snowplowanalytics.snowplow", "client_session")
    return vstring(session, "$.previousSessionId")


def normalize_nulls(events: DataFrame) -> DataFrame:
    """Empty or absent user fields become null; real text (even 'null', tabs, U+0001) is kept."""
    from clickforge.operators.fields import text
    readable = events.filter(F.col("readable"))
    staged = readable.select(
        *EVENT_KEY, "fields", documents(strict_json(raw("co")), F.lit(None).cast("variant")).alias("_docs"))
    return staged.select(
        *EVENT_KEY,
        text("uid").alias("user_id"),
        text("duid").alias("domain_userid"),
        text("se_la").alias("se_label"),
        text("se_ca").alias("se_category"),
        F.nullif(previous_session_id(F.col("_docs")), F.lit("")).alias("previous_session_id"),
    )
