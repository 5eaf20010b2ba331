"""Gapless identifiers: key order, independence from partitioning, reruns and overflow."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tidemark.operators.ids import assign_ids, high_water_mark, issue_ids
from tidemark.session import new_run_dir

AS_OF = dt.datetime(2026, 7, 5, tzinfo=dt.timezone.utc)
REGISTRY = "issued_id string, id_number bigint, id_prefix string, project_num string, fiscal_year int, issued_at timestamp"


def test_numbers_follow_key_order_after_the_mark(spark):
    keys = spark.createDataFrame([("P3", 2024), ("P1", 2024), ("P2", 2023)], "project_num string, fiscal_year int")
    staging = new_run_dir(spark, "test-ids")
    got = assign_ids(keys, ["project_num", "fiscal_year"], 41, "RGL", "GR", AS_OF, staging).orderBy("id_number").collect()
    assert [(r.project_num, r.id_number) for r in got] == [("P1", 42), ("P2", 43), ("P3", 44)]
    assert got[0].issued_id == f"RGL-GR-0000000000042-1.0-{int(AS_OF.timestamp())}"


def test_numbering_does_not_depend_on_partitioning(spark):
    keys = spark.range(500).selectExpr("concat('P', lpad(cast(id as string), 4, '0')) as project_num", "2024 as fiscal_year")
    staging = new_run_dir(spark, "test-ids")
    results = set()
    for parts in (1, 4, 9):
        got = assign_ids(keys.repartition(parts), ["project_num", "fiscal_year"], 0, "RGL", "GR", AS_OF, staging, buckets=parts)
        results.add(tuple(sorted((r.project_num, r.id_number) for r in got.collect())))
    assert len(results) == 1
    numbers = sorted(n for _, n in next(iter(results)))
    assert numbers == list(range(1, 501))


def test_reserved_range_and_reruns(spark):
    registry = spark.createDataFrame(
        [("x", 41, "GR", "P0", 2024, AS_OF), ("y", 100_000_000_007, "GR", "T", 1, AS_OF), ("z", None, "GR", "Q", 1, AS_OF)],
        REGISTRY,
    )
    assert high_water_mark(registry).first()[0] == 41
    keys = spark.createDataFrame([("P0", 2024), ("P1", 2024), ("P2", 2024), ("P3", 2024)], "project_num string, fiscal_year int")
    staging = new_run_dir(spark, "test-ids")
    first = issue_ids(registry, keys, ["project_num", "fiscal_year"], "RGL", "GR", AS_OF, staging)
    new = sorted((r.project_num, r.id_number) for r in first.collect() if r.id_number and 41 < r.id_number < 1000)
    assert new == [("P1", 42), ("P2", 43), ("P3", 44)]
    second = issue_ids(first, keys, ["project_num", "fiscal_year"], "RGL", "GR", AS_OF, staging)
    assert second.count() == first.count()


def test_numbers_wider_than_13_digits_raise(spark):
    keys = spark.createDataFrame([("P1", 2024)], "project_num string, fiscal_year int")
    staging = new_run_dir(spark, "test-ids")
    with pytest.raises((PySparkException, Py4JJavaError)):
        assign_ids(keys, ["project_num", "fiscal_year"], 9_999_999_999_999, "RGL", "GR", AS_OF, staging).collect()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.tuples(st.text("ABC01", min_size=1, max_size=4), st.integers(2016, 2025)), min_size=1, max_size=40, unique=True),
    parts=st.integers(1, 6),
    start=st.integers(0, 1000),
)
def test_numbering_is_gapless_in_key_order_for_any_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "project_num string, fiscal_year int").repartition(parts)
    staging = new_run_dir(spark, "test-ids")
    got = assign_ids(df, ["project_num", "fiscal_year"], start, "RGL", "GR", AS_OF, staging, buckets=parts).collect()
    numbered = sorted((r.id_number, r.project_num, r.fiscal_year) for r in got)
    assert [n for n, _, _ in numbered] == list(range(start + 1, start + 1 + len(keys)))
    assert [(p, y) for _, p, y in numbered] == sorted(keys)


def test_registry_table_carries_the_counter_between_runs(spark):
    from tidemark.operators.ids import append_new_ids

    run = new_run_dir(spark, "test-registry")
    path = f"{run}/registry"
    spark.createDataFrame([("x", 41, "GR", "P0", 2024, AS_OF)], REGISTRY).write.parquet(path)
    first = spark.createDataFrame([("P0", 2024), ("P1", 2024)], "project_num string, fiscal_year int")
    appended = append_new_ids(path, first, ["project_num", "fiscal_year"], "RGL", "GR", AS_OF, f"{run}/s", REGISTRY)
    assert [(r.project_num, r.id_number) for r in appended.collect()] == [("P1", 42)]
    second = spark.createDataFrame([("P1", 2024), ("P2", 2024)], "project_num string, fiscal_year int")
    again = append_new_ids(path, second, ["project_num", "fiscal_year"], "RGL", "GR", AS_OF, f"{run}/s", REGISTRY)
    assert [(r.project_num, r.id_number) for r in again.collect()] == [("P2", 43)]
    rerun = append_new_ids(path, second, ["project_num", "fiscal_year"], "RGL", "GR", AS_OF, f"{run}/s", REGISTRY)
    assert rerun.count() == 0
    assert spark.read.parquet(path).count() == 3
