"""URL splitting with JVM-side regular expressions.

An absolute http or https URL without white space splits into scheme, host,
port, path, query and fragment.  Anything else yields null parts, never an
error, so dirty tracker input cannot fail a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme :// [user info @] host or [IPv6 address] [: port] path ? query # fragment
URL_RE = (r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@\[\]]+)(?::([0-9]*))?(?=[/?#]|\z)"
          r"([^?#]*)(?:\?([^#]*))?(?:#(.*))?\z")


def split_url(url: Column, prefix: str) -> list[Column]:
    """Six columns ``<prefix>scheme, host, port, path, query, fragment``."""
    scheme = F.lower(F.regexp_extract(url, URL_RE, 1))
    ok = url.rlike(URL_RE) & ~url.rlike(r"\s") & scheme.isin("http", "https")
    host = F.regexp_extract(url, URL_RE, 2)
    port_text = F.regexp_extract(url, URL_RE, 3)
    explicit = F.nullif(port_text, F.lit("")).try_cast("int")
    default = F.when(scheme == "http", F.lit(80)).when(scheme == "https", F.lit(443))
    path = F.regexp_extract(url, URL_RE, 4)
    has_query = url.rlike(r"^[^#]*\?")
    has_fragment = url.contains("#")
    query = F.regexp_extract(url, URL_RE, 5)
    fragment = F.regexp_extract(url, URL_RE, 6)
    valid_port = (port_text == "") | F.coalesce(explicit.between(0, 65535), F.lit(False))
    ok = ok & valid_port & (host != "")
    return [
        F.when(ok, scheme).alias(f"{prefix}scheme"),
        F.when(ok, host).alias(f"{prefix}host"),
        F.when(ok, F.coalesce(explicit, default)).alias(f"{prefix}port"),
        F.when(ok, F.when(path == "", F.lit("/")).otherwise(path)).alias(f"{prefix}path"),
        F.when(ok & has_query, query).alias(f"{prefix}query"),
        F.when(ok & has_fragment, fragment).alias(f"{prefix}fragment"),
    ]
