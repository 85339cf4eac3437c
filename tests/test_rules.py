"""The JSON Schema compiler against the plain-Python validator on generated documents."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from clickforge.operators.rules import UnsupportedRule, check_schema_supported, compile_sql

SCHEMAS = [
    {"type": "object", "properties": {"a": {"type": "string", "maxLength": 3}, "n": {"type": "integer", "minimum": 0,
     "maximum": 10}}, "required": ["a"], "additionalProperties": False},
    {"type": "object", "properties": {"e": {"enum": ["x", "y", None]}, "p": {"type": "string", "pattern": "^[0-9a-f]{2}"},
     "v": {"type": "object", "properties": {"k": {"type": ["string", "null"]}}, "additionalProperties": True}}},
    {"type": "object", "properties": {"xs": {"type": "array", "minItems": 1, "items": {"type": "number"}},
     "b": {"type": "boolean"}}, "required": ["xs"]},
]

leaf = st.one_of(st.none(), st.booleans(), st.integers(-20, 20), st.floats(-5, 5, allow_nan=False),
                 st.sampled_from(["", "x", "y", "ab", "abcd", "0f", "zz", "éé", "3"]))
values = st.recursive(leaf, lambda kids: st.one_of(st.lists(kids, max_size=3),
                                                   st.dictionaries(st.sampled_from(["a", "n", "k", "z"]), kids, max_size=3)),
                      max_leaves=6)
documents = st.dictionaries(st.sampled_from(["a", "n", "e", "p", "v", "xs", "b", "q"]), values, max_size=5)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(documents, min_size=30, max_size=30))
def test_compiled_rules_agree_with_python(spark, docs):
    texts = [json.dumps(d) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "j string").select(F.parse_json("j").alias("x"), "j")
    checks = [F.expr(compile_sql(s, "x")).alias(f"s{i}") for i, s in enumerate(SCHEMAS)]
    rows = df.select("j", *checks).collect()
    for r in rows:
        doc = json.loads(r["j"])
        for i, s in enumerate(SCHEMAS):
            assert r[f"s{i}"] == bf.valid(s, doc), (s, doc)


def test_integer_versus_fraction_and_string(spark):
    schema = {"type": "integer"}
    rows = spark.createDataFrame([("3",), ("3.0",), ('"3"',), ("12345678901234567890",), ("1e2",),
                                  ("15e-1",)], "j string")
    got = [r[0] for r in rows.select(F.expr(compile_sql(schema, "parse_json(j)"))).collect()]
    assert got == [True, False, False, True, True, False]


def test_unsupported_keywords_are_refused():
    with pytest.raises(UnsupportedRule):
        check_schema_supported(json.dumps({"type": "string", "format": "date"}))
    with pytest.raises(UnsupportedRule):
        check_schema_supported(json.dumps({"type": "object", "additionalProperties": {"type": "string"}}))
    assert check_schema_supported(json.dumps({"description": "d", "self": {}, "type": "object"}))["type"] == "object"
