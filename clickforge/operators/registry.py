"""Schema registry: pick the repository that supplies each schema and compile its rules.

Candidates for a key (vendor, name, format, version) are repositories listed
in ``schema_repositories`` holding a document with exactly that key.  Order:
a repository with a vendor prefix matching the vendor first, then lower
priority, then repository name.  The registry is configuration, bounded by
the number of schemas a company publishes (not by event volume), so the
winning documents are collected once per query and compiled into Catalyst
expressions that every executor evaluates locally.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.operators.rules import check_schema_supported, compile_sql, sql_str

SCHEMA_KEY = ["vendor", "name", "format", "version"]

# Refuse to inline a registry larger than this into one query plan.
MAX_REGISTRY_SCHEMAS = 5000


def ranked_candidates(repositories: DataFrame, documents: DataFrame) -> DataFrame:
    """Every (key, candidate repository) with its rank (1 = chosen)."""
    repos = repositories.select(
        F.col("name").alias("repository"), "priority", "vendor_prefixes")
    docs = documents.select(*SCHEMA_KEY, "repository", "schema_json").dropDuplicates(SCHEMA_KEY + ["repository"])
    cand = docs.join(repos, "repository", "inner")
    prefix_hit = F.coalesce(
        F.exists(F.col("vendor_prefixes"), lambda p: F.col("vendor").startswith(p)), F.lit(False))
    w = Window.partitionBy(*SCHEMA_KEY).orderBy(
        F.when(prefix_hit, 0).otherwise(1), F.col("priority").asc(), F.col("repository").asc())
    return cand.select(
        *SCHEMA_KEY, "repository", "priority", "schema_json",
        F.row_number().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*SCHEMA_KEY)).alias("n_candidates"),
    )


def resolved_registry(repositories: DataFrame, documents: DataFrame) -> DataFrame:
    """The chosen document per key known to the registry."""
    return (ranked_candidates(repositories, documents)
            .filter(F.col("rank") == 1)
            .select(*SCHEMA_KEY, "repository", "priority", "schema_json",
                    F.col("n_candidates").cast("int").alias("n_candidates")))


def uri_of(vendor: str, name: str, format_: str, version: str) -> str:
    return f"iglu:{vendor}/{name}/{format_}/{version}"


@dataclass
class Registry:
    """Resolved schemas by Iglu URI, ready to compile into validation expressions."""

    schemas: dict[str, dict] = field(default_factory=dict)
    repositories: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, repositories: DataFrame, documents: DataFrame) -> "Registry":
        rows = resolved_registry(repositories, documents).limit(MAX_REGISTRY_SCHEMAS + 1).collect()
        if len(rows) > MAX_REGISTRY_SCHEMAS:
            raise ValueError(f"registry holds more than {MAX_REGISTRY_SCHEMAS} schemas")
        reg = cls()
        for r in rows:
            uri = uri_of(r["vendor"], r["name"], r["format"], r["version"])
            reg.schemas[uri] = check_schema_supported(r["schema_json"])
            reg.repositories[uri] = r["repository"]
        return reg

    def with_documents(self, extra: dict[str, dict]) -> "Registry":
        merged = Registry(dict(self.schemas), dict(self.repositories))
        merged.schemas.update(extra)
        return merged

    def known_sql(self, uri: str) -> str:
        """SQL: does the URI expression ``uri`` resolve to a registry schema?"""
        if not self.schemas:
            return "false"
        return f"coalesce({uri} IN (" + ", ".join(sql_str(u) for u in sorted(self.schemas)) + "), false)"

    def valid_sql(self, uri: str, data: str, data_type: str | None = None) -> str:
        """SQL: does ``data`` satisfy the schema ``uri`` resolves to (false when unknown)?

        ``data_type`` may name an already computed ``schema_of_variant(data)``.
        """
        if not self.schemas:
            return "false"
        branches = " ".join(
            f"WHEN {sql_str(u)} THEN {compile_sql(self.schemas[u], data, data_type)}" for u in sorted(self.schemas))
        return f"coalesce(CASE {uri} {branches} ELSE false END, false)"

    def known(self, uri: Column) -> Column:
        """True when the URI column resolves to a registry schema."""
        return F.coalesce(uri.isin(*sorted(self.schemas)), F.lit(False)) if self.schemas else F.lit(False)


def resolve_schemas(keys_in_use: DataFrame, repositories: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per key in use with its chosen repository and document, nulls when unknown."""
    keys = keys_in_use.select(*SCHEMA_KEY).dropna().distinct()
    chosen = resolved_registry(repositories, documents)
    out = keys.join(chosen, SCHEMA_KEY, "left")
    return out.select(
        *SCHEMA_KEY, "repository", "priority", "schema_json",
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("int").alias("n_candidates"))


def registry_rule_report(spark, repositories: DataFrame, documents: DataFrame,
                         max_documents: int = MAX_REGISTRY_SCHEMAS) -> DataFrame:
    """Every registry document: whether it is chosen for its key, and whether its rules compile.

    A document whose rules use an unsupported keyword would stop a stream at
    start; this lists them beforehand.  The registry is configuration, so its
    documents are checked on the driver with the same compiler the stream uses.
    """
    from clickforge.operators.rules import UnsupportedRule
    ranked = ranked_candidates(repositories, documents)
    docs = documents.select("repository", *SCHEMA_KEY, "schema_json").dropDuplicates(SCHEMA_KEY + ["repository"])
    rows = docs.limit(max_documents + 1).collect()
    if len(rows) > max_documents:
        raise ValueError(f"registry holds more than {max_documents} documents")
    checked = []
    for r in rows:
        try:
            check_schema_supported(r["schema_json"])
            problem = None
        except (UnsupportedRule, ValueError) as err:
            problem = str(err)
        checked.append((r["repository"], r["vendor"], r["name"], r["format"], r["version"], problem is None, problem))
    report = spark.createDataFrame(checked, "repository string, vendor string, name string, format string, "
                                            "version string, compiles boolean, problem string")
    chosen = ranked.select("repository", *SCHEMA_KEY, (F.col("rank") == 1).alias("chosen"))
    out = report.join(chosen, ["repository", *SCHEMA_KEY], "left")
    return out.select("repository", *SCHEMA_KEY, F.coalesce("chosen", F.lit(False)).alias("chosen"),
                      F.col("chosen").isNotNull().alias("repository_listed"), "compiles", "problem")
