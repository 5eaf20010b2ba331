"""Column functions on small hand-made rows, including the dirty shapes landing files carry."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidemark.functions import (
    file_name_date,
    file_year,
    funding_key,
    is_json_object,
    iso_date_strict,
    json_string_member,
    leading_iso_date,
    org_key,
    partition_path_date,
)

BOM = "﻿"


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_json_object_detection(spark):
    # Made-up lines for the test, deliberately corrupted: truncated, BOM-prefixed, an error page.
    values = [
        '{"project_num":"x"}', ' {"a":1}\r', "", "   \t", "null", "[1]", '"s"',
        '{"a":[1,2', BOM + '{"a":1}', "<html>502</html>", '{"a":1} junk', None, "{}{}", '{"a":1}, {"b":2}',
        '{"a":1,"a":2}',
    ]
    got = _one(spark, values, is_json_object)
    assert got == [True, True, False, False, False, False, False, False, False, False, False, False, False, False, True]


def test_project_num_must_be_a_json_string(spark):
    values = ['{"project_num":"P1"}', '{"project_num":5}', '{"project_num":null}', '{"a":1}', '{"project_num":{"x":1}}']
    assert _one(spark, values, lambda c: json_string_member(c, "project_num")) == ["P1", None, None, None, None]


def test_leading_date_rule(spark):
    values = [
        "2024-03-05", "2024-03-05T10:11:12", "2024-03-05T10:11:12.123456", "2024-03-05T23:11:12Z",
        "2024-03-05 08:00", "03/05/2024", "2024-02-30", "", "2024-03-05x", "2024-03-05\n", None,
    ]
    d = dt.date(2024, 3, 5)
    assert _one(spark, values, leading_iso_date) == [d, d, d, d, d, None, None, None, None, None, None]


def test_strict_date_formats(spark):
    values = [
        "2024-03-05", "2024-03-05T10:11:12", "2024-03-05T10:11:12.123456", "2024-03-05T23:11:12Z",
        "2024-03-05T10:11:12.123", "03/05/2024", "2024-02-30", "", "2024-03-05T25:00:00", "2024-03-05 10:11:12",
    ]
    d = dt.date(2024, 3, 5)
    assert _one(spark, values, iso_date_strict) == [d, d, d, None, None, None, None, None, None, None]


def test_org_key_treats_null_as_empty_and_collides_on_underscores(spark):
    rows = [("a_b", "c", "d"), ("a", "b_c", "d"), (None, "x", None), ("", "x", "")]
    df = spark.createDataFrame(rows, "n string, c string, s string")
    keys = [r[0] for r in df.select(org_key(F.col("n"), F.col("c"), F.col("s"))).collect()]
    assert keys[0] == keys[1] == hashlib.md5(b"a_b_c_d").hexdigest()
    assert keys[2] == keys[3] == hashlib.md5(b"_x_").hexdigest()


def test_funding_key_is_md5_of_number_and_year(spark):
    df = spark.createDataFrame([("P1", 2024), (None, 2024), ("P1", None)], "p string, y int")
    got = [r[0] for r in df.select(funding_key(F.col("p"), F.col("y"))).collect()]
    want = [hashlib.md5(t.encode()).hexdigest() for t in ("P1_2024", "_2024", "P1_")]
    assert got == want


def test_file_name_facts(spark):
    paths = [
        "landing/projects/projects_FY2024_2025-06-01_batch0000_010000.jsonl",
        "landing/year=2026/month=02/day=22/projects_FY2016_batch0000000.jsonl",
        "landing/projects/projects_FY2024_2025-02-30_batch0001_010000.jsonl",
        "landing/year=2026/month=02/day=30/projects_FY2016_batch1.jsonl",
    ]
    assert _one(spark, paths, file_year) == [2024, 2016, 2024, 2016]
    assert _one(spark, paths, file_name_date) == [dt.date(2025, 6, 1), None, None, None]
    assert _one(spark, paths, partition_path_date) == [None, dt.date(2026, 2, 22), None, None]


def test_one_rule_for_json_objects(spark):
    """Invented lines that lenient parsers take for objects, and odd ones that are objects."""
    from tidemark.functions.json import is_json_object, object_string_member
    from tidemark.operators.profile import json_records

    broken = ["{'k': 'v'}", '{"k": "v", "a": NaN}', '{"k": "v"}]x}', '{"k": "v"}{"b": 2}', '{"k": "a\tb"}', '{"k": "v"},{"k": "v"}', "null", ""]
    valid = ['{"k": "v", "a": 1, "a": 2}', ' {"k": "v"}\r', "{}"]
    lines = spark.createDataFrame([(t,) for t in broken + valid], "data_object string")
    is_object, value = object_string_member(F.col("data_object"), "k")
    found = lines.select("data_object", is_json_object(F.col("data_object")).alias("a"), is_object.alias("b"), value.alias("v")).collect()
    assert {r.data_object for r in found if r.a} == {r.data_object for r in found if r.b} == set(valid)
    assert [r.v for r in found if r.b] == ["v", "v", None]
    assert json_records(lines).count() == 3
