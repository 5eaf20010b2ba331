"""The command-line entry point."""

from __future__ import annotations

import pytest

from tidemark.__main__ import main
from tidemark.session import new_run_dir


def test_runs_a_job_and_writes_its_result(spark, data_dir):
    out = f"{new_run_dir(spark, 'test-cli')}/result"
    assert main(["projects_by_year", str(data_dir / "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["fiscal_year", "project_count"]


def test_rejects_names_that_are_not_jobs(spark, data_dir):
    for name in ("ThreadPoolExecutor", "_table", "nope"):
        with pytest.raises(SystemExit):
            main([name, str(data_dir / "sf0.001")])
