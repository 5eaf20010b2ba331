"""Landing files on disk, partitioned tables, pruning and rerun safety."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tidemark.plans.bronze import BRONZE_COLUMNS, bronze_rejects, ingest_lines
from tidemark.session import new_run_dir
from tidemark.sources import tables
from tidemark.sources.tables import BRONZE_SCHEMA, create_table_if_missing, pruned_table_scan, read_table

AS_OF = dt.datetime(2026, 7, 5, tzinfo=dt.timezone.utc)
BOM = "﻿"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(_local(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_partitioned_table_scan_prunes_years(spark, data_dir):
    path = f"{new_run_dir(spark, 'test-sink')}/bronze_projects"
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet"))
    assert create_table_if_missing(spark, raw, path, "fiscal_year")
    assert not create_table_if_missing(spark, raw, path, "fiscal_year")
    assert sorted(os.listdir(_local(path)))[0].startswith("fiscal_year=") or "_SUCCESS" in os.listdir(_local(path))
    scan = pruned_table_scan(spark, path, "[2023, 2024]")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "fiscal_year" in plan
    assert scan.count() == raw.filter(F.col("fiscal_year").isin(2023, 2024)).count()
    stored = read_table(spark, path)
    assert sorted(map(tuple, stored.select(*BRONZE_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, raw.select(*BRONZE_COLUMNS).collect()), key=repr
    )


def test_ingest_rerun_changes_nothing_and_leaves_other_years(spark, data_dir):
    run = new_run_dir(spark, "test-ingest")
    path = f"{run}/bronze_projects"
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet")).select(*BRONZE_COLUMNS)
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "landing_lines.parquet"))
    create_table_if_missing(spark, raw, path, "fiscal_year")
    untouched = [d for d in os.listdir(_local(path)) if d.startswith("fiscal_year=") and d != "fiscal_year=2024"]
    before = {d: sorted(os.listdir(os.path.join(_local(path), d))) for d in untouched}
    ingest_lines(lines, path, f"{run}/_staging", AS_OF, years=[2024])
    after_once = sorted(map(tuple, read_table(spark, path, BRONZE_SCHEMA).collect()), key=repr)
    assert {d: sorted(os.listdir(os.path.join(_local(path), d))) for d in untouched} == before
    ingest_lines(lines, path, f"{run}/_staging", dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc), years=[2024])
    after_twice = sorted(map(tuple, read_table(spark, path, BRONZE_SCHEMA).collect()), key=repr)
    assert after_once == after_twice


def test_rejects_are_recorded_once_across_reruns(spark, data_dir):
    run = new_run_dir(spark, "test-rejects")
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "landing_lines.parquet"))
    for _ in range(2):
        ingest_lines(lines, f"{run}/bronze", f"{run}/_staging", AS_OF, rejects_path=f"{run}/rejects")
    stored = spark.read.parquet(f"{run}/rejects")
    assert stored.count() == bronze_rejects(lines).count()
    assert stored.select("file_path", "line_number").distinct().count() == stored.count()


def test_sql_over_tables_binds_tables_and_parameters(spark, data_dir):
    from tidemark.sources.tables import sql_over_tables

    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet"))
    result = sql_over_tables(
        spark, {"raw": raw}, "SELECT count(*) AS n FROM {raw} WHERE fiscal_year = :year", {"year": 2024}
    )
    assert result.columns == ["n"]
    assert result.first().n == raw.filter(F.col("fiscal_year") == 2024).count()


def test_payloads_are_not_shuffled_to_merge_the_raw_table(spark, monkeypatch, capsys):
    folder = new_run_dir(spark, "test-places")
    # Made-up grant records; P1 is stored twice.
    old, new = dt.date(2025, 1, 5), "projects_FY2024_2025-06-01_batch0000_010000.jsonl"
    stored = [(k, 2024, f'{{"project_num":"{k}"}}', old, AS_OF) for k in ("P1", "P1", "P2")]
    create_table_if_missing(spark, spark.createDataFrame(stored, BRONZE_SCHEMA), f"{folder}/bronze", "fiscal_year")
    lines = [(new, i, f'{{"project_num":"{k}","v":2}}') for i, k in enumerate(("P1", "P3"), 1)]
    write_beside = tables.write_beside

    def explained(df, *args):
        df.explain("formatted")
        return write_beside(df, *args)

    monkeypatch.setattr(tables, "write_beside", explained)
    lines = spark.createDataFrame(lines, "file_path string, line_number int, value string")
    written = ingest_lines(lines, f"{folder}/bronze", f"{folder}/_staging", AS_OF)
    assert (written.inserted, written.updated) == (1, 2)
    rows = sorted(r.data_object for r in read_table(spark, f"{folder}/bronze").collect())
    assert rows == ['{"project_num":"P1","v":2}'] * 2 + ['{"project_num":"P2"}', '{"project_num":"P3","v":2}']
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "data_object" in columns]
    # A small table stays in few files: one of stored rows and one of new ones.
    assert [files for _, files, _ in tables.file_sizes(spark, f"{folder}/bronze", "fiscal_year")] == [2]
