"""Withdrawn extracts and merged files leave a lake with exactly the right rows."""

from __future__ import annotations

from datetime import date

import pytest

from tidemark import jobs
from tidemark.plans.grant_model import GRANT_TABLES
from tidemark.plans.lake import Lake
from tidemark.plans.normalize import build_table
from tidemark.sources import tables

FIRST, LAST = date(2025, 10, 5), date(2026, 1, 4)


def contents(df, *left_out):
    return sorted(map(tuple, df.select(*[c for c in df.columns if c not in left_out]).collect()), key=repr)


def is_withdrawn(day):
    return day is not None and FIRST <= day <= LAST


def test_a_lake_can_lose_all_its_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    record = '{"project_num": "P", "fiscal_year": 2024}'  # made up for the test
    rows = [("P", 2024, record, FIRST, None), (None, None, "x", LAST, None)]
    raw = spark.createDataFrame(rows, tables.BRONZE_SCHEMA)
    lines = spark.createDataFrame([], "file_path string, line_number int, value string")
    for frame, name in ((raw, "bronze_projects"), (lines, "landing_lines")):
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    for _ in range(2):
        assert jobs.withdraw_extracts(spark, str(tmp_path), lake_dir=lake.folder).count() == 0
        assert lake.silver("silver_projects").count() == 0


def test_small_files_are_merged_and_no_row_changes(spark, data_dir, tmp_path):
    sf, folder = str(data_dir / "sf0.001"), str(tmp_path / "lake")
    jobs.incremental_refresh(spark, sf, lake_dir=folder)
    lake = Lake(spark, folder)
    tables.replace_folders(lake.bronze().repartition(5), lake.bronze_path, "fiscal_year")
    stored = lambda: {"bronze_projects": contents(lake.bronze()), **{name: contents(lake.silver(name)) for name in GRANT_TABLES}}
    before = stored()
    found = {r.table_name: r for r in jobs.lake_maintenance(spark, sf, lake_dir=folder).collect()}
    assert stored() == before and {name: r.row_count for name, r in found.items()} == {name: len(rows) for name, rows in before.items()}
    assert all(r.files_after <= r.files_before for r in found.values())
    assert found["bronze_projects"].files_after == len({r[1] for r in before["bronze_projects"]})
    assert tables.read_table(spark, f"{folder}/replaced_copies").count() > 0


def test_large_partitions_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(20000).selectExpr("sha2(cast(id as string), 256) value", "if(id < 100, null, 2024) year")
    tables.write_table(rows.repartition(40), path, "year")
    target = 200_000
    tables.merge_small_files(spark, path, tables.read_table(spark, path).schema, target, "year")
    sizes = {part: (files, size) for part, files, size in tables.file_sizes(spark, path, "year")}
    assert sizes[None][0] == 1 and 1 < sizes[2024][0] <= sizes[2024][1] // target + 1
    files = lambda: sorted(tables.read_table(spark, path).inputFiles())
    first = files()
    tables.merge_small_files(spark, path, tables.read_table(spark, path).schema, target, "year")
    assert files() == first and contents(tables.read_table(spark, path)) == contents(rows)
