"""Every job that has reference SQL returns exactly what the SQL returns over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from tidemark import jobs
from tidemark.sql import reference_names, reference_sql

# Jobs whose row order is part of the result.
ORDERED = {
    "projects_by_year", "top_organizations", "top_investigators", "top_terms", "trial_linked_projects",
    "funding_by_agency", "investigator_funding", "field_coverage",
}
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = data_dir / scale
    if not tables_dir.exists():
        tables_dir = data_dir.parent / scale
    if not tables_dir.exists():
        pytest.skip(f"no {scale} tables")
    result = getattr(jobs, name)(spark, str(tables_dir))
    diff = compare(result, str(tables_dir), reference_sql(name), ordered=name in ORDERED)
    assert diff is None, diff
