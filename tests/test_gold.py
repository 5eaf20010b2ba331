"""Star schema integrity: every non-null fact key exists in its dimension."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark import jobs


def test_fact_keys_exist_in_dimensions(spark, data_dir):
    star = jobs._Star(spark, str(data_dir / "sf0.01"))
    fact = star.table("fact_funding")
    pairs = [("org_key", "dim_organizations"), ("ic_code", "dim_agencies"), ("grant_id", "dim_grants")]
    for key, dim in pairs:
        keys = star.table(dim).select(key).distinct()
        orphans = fact.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
        assert orphans.count() == 0, key
    assert fact.filter(F.col("grant_id").isNull() & F.col("project_num").isNotNull() & F.col("fiscal_year").isNotNull()).count() == 0


def test_grant_ids_are_unique_per_grant(spark, data_dir):
    grants = jobs.dim_grants(spark, str(data_dir / "sf0.01"))
    ids = grants.filter(F.col("grant_id").isNotNull()).groupBy("grant_id").count()
    assert ids.filter(F.col("count") > 1).count() == 0
