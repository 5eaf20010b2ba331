"""One lake over several loads, its reports and its search documents. All records are made up."""

from __future__ import annotations

import json

import pytest

from tidemark import jobs
from tidemark.plans.lake import Lake
from tidemark.plans.normalize import build_table
from tidemark.session import resolve_as_of
from tidemark.sources import tables

WITHOUT_LOAD_TIME = ["project_num", "fiscal_year", "data_object", "source_date"]


def contents(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_a_lake_over_three_loads(spark, data_dir, tmp_path):
    sf, folder = str(data_dir / "sf0.001"), str(tmp_path / "lake")
    log = jobs.standing_lake_loads(spark, sf, lake_dir=folder).collect()
    assert len(log) == 3 * 14 and sum(r.updated for r in log) > 0
    rows = {(r.load, r.table_name): r for r in log}
    start = {"bronze_projects": tables.read_source_table(spark, sf, "bronze_projects").count(), "id_registry": tables.read_source_table(spark, sf, "id_registry").count()}
    for (load, name), row in rows.items():
        before = rows[load - 1, name].row_count if load > 1 else start.get(name, 0)
        assert row.row_count == before + row.inserted
    lake, once = Lake(spark, folder), jobs.bronze_ingest(spark, sf)
    dated = "fiscal_year is not null"
    assert contents(lake.bronze().where(dated), *WITHOUT_LOAD_TIME) == contents(once.where(dated), *WITHOUT_LOAD_TIME)
    again = jobs.standing_lake_loads(spark, sf, lake_dir=folder).collect()
    assert {(r.inserted, r.updated) for r in again} == {(0, 0)}
    assert {r.table_name: r.row_count for r in again} == {r.table_name: r.row_count for r in log if r.load == 3}


def test_search_documents(spark, data_dir, tmp_path):
    sf, folder = str(data_dir / "sf0.001"), str(tmp_path / "search")
    found = {(r.project_num, r.fiscal_year): r for r in jobs.grant_search_documents(spark, sf, lake_dir=folder).collect()}
    raw, stamp = tables.read_source_table(spark, sf, "bronze_projects"), resolve_as_of(spark)
    projects = build_table(raw, "silver_projects", stamp).dropna(subset=["project_num", "fiscal_year"]).collect()
    assert set(found) == {(r.project_num, r.fiscal_year) for r in projects} and len({r.grant_id for r in found.values()}) == len(found)
    for name, table, column in (("terms", "silver_terms", "term_text"), ("pmids", "silver_publications", "pmid")):
        linked = {key: set() for key in found}
        for r in build_table(raw, table, stamp).collect():
            if (r.project_num, r.fiscal_year) in linked and r[column] is not None:
                linked[r.project_num, r.fiscal_year].add(r[column])
        assert {key: r[name] for key, r in found.items()} == {key: sorted(values) for key, values in linked.items()}
    written = [json.loads(r.value) for r in spark.read.text(f"{folder}/grant_documents", recursiveFileLookup=True).collect()]
    assert {(d["project_num"], d["fiscal_year"]) for d in written} == set(found) and all(len(d) == 14 for d in written)


def test_the_weekly_run_from_pages_to_silver(spark, data_dir, tmp_path):
    sf, folder = str(data_dir / "sf0.001"), str(tmp_path / "lake")
    first = contents(jobs.extract_to_lake(spark, sf, lake_dir=folder), *WITHOUT_LOAD_TIME, "ingestion_datetime")
    landed = spark.read.text(f"{folder}/landing", recursiveFileLookup=True, pathGlobFilter="part-*").count()
    stored = {(p, y) for p, y, *_ in first}
    fetched = {(json.loads(r.record).get("project_num"), r.fiscal_year) for r in jobs.paged_source(spark, sf).collect()}
    assert {key for key in fetched if isinstance(key[0], str)} <= stored
    before = tables.read_source_table(spark, sf, "bronze_projects")
    assert len(first) == before.count() + len({k for k in fetched if isinstance(k[0], str)} - {(r.project_num, r.fiscal_year) for r in before.collect()})
    assert contents(jobs.extract_to_lake(spark, sf, lake_dir=folder), *WITHOUT_LOAD_TIME, "ingestion_datetime") == first
    assert spark.read.text(f"{folder}/landing", recursiveFileLookup=True, pathGlobFilter="part-*").count() == landed
    assert Lake(spark, folder).silver("silver_projects").count() > 0


def test_tables_below_a_folder_with_brackets_are_merged(spark, tmp_path):
    path, stage = str(tmp_path / "lake [a]" / "table"), str(tmp_path / "stage")
    schema = "id int, year int, source_date date, value string"
    for i in (1, 2):
        rows = spark.createDataFrame([(i, 2024, None, "x")], schema)
        written = tables.merge_into_table(rows, path, ["id", "year"], stage, partition_by="year")
        assert (written.inserted, written.updated) == (1, 0)
    assert contents(tables.read_table(spark, path), "id") == [(1,), (2,)]
    assert tables.merge_into_table(rows.limit(0), f"{path}2", ["id"], stage).inserted == 0
