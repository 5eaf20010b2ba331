"""Edge cases of the grant model on small raw tables built in the test (all records are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.profile import field_coverage, field_types, nested_field_paths
from tidemark.plans.bronze import bronze_envelope
from tidemark.plans.normalize import normalize

AS_OF = dt.datetime(2026, 7, 5, tzinfo=dt.timezone.utc)
D1, D2 = dt.date(2025, 6, 1), dt.date(2025, 6, 8)
RAW = "project_num string, fiscal_year int, data_object string, source_date date, ingestion_datetime timestamp"


def _raw(spark, records):
    """Raw rows from (file year, extract date, record dict or text)."""
    rows = []
    for year, day, rec in records:
        text = rec if isinstance(rec, str) else json.dumps(rec)
        key = rec.get("project_num") if isinstance(rec, dict) else None
        rows.append((key, year, text, day, AS_OF))
    return spark.createDataFrame(rows, RAW)


def _org(name="Acme_Labs", city="Springfield", state="ZZ"):
    return {"org_name": name, "org_city": city, "org_state": state}


def test_one_organisation_with_three_projects(spark):
    raw = _raw(spark, [(2024, D1, {"project_num": f"P{i}", "fiscal_year": 2024, "organization": _org()}) for i in range(3)])
    t = normalize(raw, AS_OF, ["silver_organizations", "project_organizations"], persist=False).tables
    assert t["silver_organizations"].count() == 1
    assert t["project_organizations"].count() == 3


def test_terms_only_from_lists(spark):
    shapes = [["a", "b"], "<a><b>", [], None]
    recs = [(2024, D1, {"project_num": f"P{i}", "fiscal_year": 2024, "terms": s}) for i, s in enumerate(shapes)]
    recs.append((2024, D1, {"project_num": "P9", "fiscal_year": 2024}))
    t = normalize(_raw(spark, recs), AS_OF, ["silver_terms", "silver_projects"], persist=False).tables
    assert sorted((r.project_num, r.term_text) for r in t["silver_terms"].collect()) == [("P0", "a"), ("P0", "b")]
    assert t["silver_projects"].count() == 5


def test_file_year_and_payload_year_differ(spark):
    lines = spark.createDataFrame(
        [("landing/projects/projects_FY2024_2025-06-01_batch0000_010000.jsonl", 1, json.dumps({"project_num": "P1", "fiscal_year": 2023}))],
        "file_path string, line_number int, value string",
    )
    raw = bronze_envelope(lines, AS_OF)
    assert raw.first().fiscal_year == 2024
    projects = normalize(raw, AS_OF, ["silver_projects"], persist=False).tables["silver_projects"]
    assert projects.first().fiscal_year == 2023


def test_two_subprojects_share_one_project_row(spark):
    recs = [(2024, D1, {"project_num": "P1", "fiscal_year": 2024, "subproject_id": s, "appl_id": a}) for s, a in (("0001", 1), ("0002", 2))]
    lines = spark.createDataFrame(
        [("landing/projects/projects_FY2024_2025-06-01_batch0000_010000.jsonl", i + 1, json.dumps(r[2])) for i, r in enumerate(recs)],
        "file_path string, line_number int, value string",
    )
    raw = bronze_envelope(lines, AS_OF)
    projects = normalize(raw, AS_OF, ["silver_projects"], persist=False).tables["silver_projects"]
    assert projects.count() == 1


def test_field_types_and_coverage_of_mixed_values(spark):
    texts = ['{"k":1}', '{"k":"x"}', '{"k":null}', '{"other":true}']
    raw = spark.createDataFrame([(None, 2024, t, D1, AS_OF) for t in texts], RAW)
    types = {r.field: (r.json_types, r.records) for r in field_types(raw).collect()}
    assert types["k"] == (["null", "number", "string"], 3)
    cov = {r.field: (r.populated, r.empty, r.coverage_pct) for r in field_coverage(raw).collect()}
    assert cov["k"] == (2, 1, 50.0)
    assert cov["other"] == (1, 0, 25.0)


def test_silver_plans_have_no_single_partition_exchange(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet"))
    for name, df in normalize(raw, AS_OF, persist=False).tables.items():
        plan = df.select(F.col("project_num"))._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, name


def test_list_elements_are_typed_one_by_one(spark):
    """An invented record whose lists hold elements of other types between good ones."""
    from datetime import date, datetime, timezone

    from tidemark.plans.normalize import build_table

    payload = '{"project_num": "P1", "fiscal_year": 2024, "publications": [{"pmid": 1}, "x", 7, null, {"pmid": 2}], "terms": ["a", 5, {"z": 1}, null, "b"]}'
    raw = spark.createDataFrame([("P1", 2024, payload, date(2026, 1, 4))], "project_num string, fiscal_year int, data_object string, source_date date")
    as_of = datetime(2026, 7, 5, tzinfo=timezone.utc)
    assert sorted(r.pmid for r in build_table(raw, "silver_publications", as_of).collect()) == [1, 2]
    assert sorted(r.term_text for r in build_table(raw, "silver_terms", as_of).collect()) == ["a", "b"]


def test_records_that_repeat_a_member_name_are_profiled(spark, tmp_path):
    # Made-up records for the test; "a" is repeated at the top and inside a list.
    texts = ['{"a":1,"a":"x","b":[{"c":1,"c":null}]}', '{"a":null}']
    raw = spark.createDataFrame([(t,) for t in texts], "data_object string")
    assert {tuple(map(str, r)) for r in field_types(raw).collect()} == {("a", "['null', 'string']", "2"), ("b", "['array']", "1")}
    assert {r.field: (r.populated, r.empty) for r in field_coverage(raw).collect()} == {"a": (1, 1), "b": (1, 0)}
    paths = {r.path: r.json_types for r in nested_field_paths(raw, str(tmp_path)).collect()}
    assert paths == {"a": ["null", "string"], "b": ["array"], "b[]": ["object"], "b[].c": ["null"]}
