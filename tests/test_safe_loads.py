"""Loads that stop half way lose nothing, and reruns add nothing. All records are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from tidemark.plans.bronze import ingest_lines
from tidemark.sources import tables

AS_OF = datetime(2026, 7, 5, tzinfo=timezone.utc)
SCHEMA = "id int, year int, source_date date, value string"


def rows(spark, *values):
    return spark.createDataFrame([(i, y, datetime(2026, 1, day).date(), v) for i, y, day, v in values], SCHEMA)


def landed(spark, award, day, name="projects_FY2024_2026-01-{day:02d}_batch0001_000000.jsonl"):
    line = f'{{"project_num": "P1", "fiscal_year": 2024, "award_amount": {award}}}'
    return spark.createDataFrame([(f"landing/projects/{name.format(day=day)}", 1, line)], "file_path string, line_number int, value string")


@pytest.mark.parametrize("partition_by", [None, "year"])
@pytest.mark.parametrize("fail_at", [1, 2])
def test_a_stopped_publish_keeps_the_old_rows(spark, tmp_path, monkeypatch, partition_by, fail_at):
    path, stage = str(tmp_path / "lake" / "table"), str(tmp_path / "stage")
    merge = lambda source: tables.merge_into_table(source, path, ["id", "year"], stage, partition_by=partition_by)
    merge(rows(spark, (1, 2024, 1, "a"), (2, 2025, 1, "b")))
    renames, rename = [], tables._rename

    def stopped(*args):
        renames.append(args)
        if len(renames) == fail_at:
            raise OSError("stopped by the test")
        rename(*args)

    monkeypatch.setattr(tables, "_rename", stopped)
    newer = rows(spark, (1, 2024, 2, "c"), (3, 2024, 2, "d"))
    with pytest.raises(OSError):
        merge(newer)
    monkeypatch.setattr(tables, "_rename", rename)
    stored = lambda: {(r.id, r.value) for r in tables.read_table(spark, path).collect()}
    assert stored() == {(1, "a"), (2, "b")}
    merge(newer)
    assert stored() == {(1, "c"), (2, "b"), (3, "d")}


def test_lines_without_a_file_year_are_stored_once(spark, tmp_path):
    path = str(tmp_path / "bronze")
    for _ in range(3):
        ingest_lines(landed(spark, 1, 4, name="export.jsonl"), path, str(tmp_path / "stage"), AS_OF)
    assert tables.read_table(spark, path).count() == 1


def test_two_loads_into_one_lake(spark, tmp_path):
    """A lake outlives its runs: the second load finds the first one's rows, keys and freshness."""
    from tidemark import jobs

    lake = str(tmp_path / "lake")
    for day, award in ((4, 1), (11, 2)):
        given = str(tmp_path / f"week{day}")
        landed(spark, award, day).write.parquet(f"{given}/landing_lines.parquet")
        spark.createDataFrame([], tables.BRONZE_SCHEMA).write.parquet(f"{given}/bronze_projects.parquet")
        jobs.incremental_refresh(spark, given, lake_dir=lake)
        fresh = tables.read_table(spark, f"{lake}/layer_freshness").where("layer = 'silver'").first()
        assert (fresh.rows, fresh.max_source_date.day) == (1, day)
    assert [r.award_amount for r in tables.read_table(spark, f"{lake}/silver/silver_projects").collect()] == [2]
