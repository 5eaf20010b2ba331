"""Physical plan checks: no Python in the silver path, skew-safe dedup, top-k, pruned reads."""

from __future__ import annotations

import datetime as dt
from tidemark.plans.normalize import normalize

AS_OF = dt.datetime(2026, 7, 5, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_build_stays_in_the_jvm_and_limits_before_the_shuffle(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet"))
    tables = normalize(raw, AS_OF, persist=False).tables
    for name, df in tables.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = _plan(tables["silver_projects"])
    # row_number() = 1 plans a partial group limit ahead of the exchange, so a hot key
    # sends at most one row per map task through the shuffle.
    assert "WindowGroupLimit" in plan


def test_source_scan_reads_only_needed_columns(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_projects.parquet"))
    plan = _plan(normalize(raw, AS_OF, ["silver_terms"], persist=False).tables["silver_terms"])
    assert "ReadSchema: struct<project_num:string,fiscal_year:int,data_object:string,source_date:date>" in plan
