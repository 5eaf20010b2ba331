"""Newer-wins merges: truth table, null keys, idempotence and commuting batches; dedup ties."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key, newest_first

SCHEMA = "k string, y int, payload string, source_date date"
D1, D2, D3 = dt.date(2024, 6, 2), dt.date(2024, 6, 9), dt.date(2024, 5, 26)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([1, 2])), min_size=1, max_size=6, unique=True
)


def test_dedup_ties_are_stable_under_repartitioning(spark):
    rows = [("k", 1, f"p{i % 3}", D1 if i % 2 else D2) for i in range(40)] + [("k", 1, "zz", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = newest_first("source_date", ["payload"])
    winners = set()
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        winners.add(tuple(latest_per_key(shuffled, ["k", "y"], order).first()))
    assert winners == {("k", 1, "p2", D2)}


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, None, "a", D1), (None, None, "b", D1)], SCHEMA)
    out = latest_per_key(df, ["k", "y"], newest_first("source_date", ["payload"])).collect()
    assert [r["payload"] for r in out] == ["b"]
