"""Gapless, stable identifiers formatted ``<namespace>-<prefix>-<13 digits>-1.0-<epoch seconds>``.

A global ``row_number`` would run in one task and ``monotonically_increasing_id`` leaves
gaps, so numbering is done by range buckets: keys are range-partitioned in key order and
written once (range boundaries are sampled, so they must not be recomputed), each bucket's
size is counted, the running total of bucket sizes gives each bucket's offset (a table with
one row per bucket, small by construction and broadcast), and rows are numbered inside
their bucket. The result does not depend on the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table, stage

# Numbers at or above this value are a reserved test range and never count as issued.
RESERVED_FROM = 100_000_000_000
# Largest number that fits the 13-digit field.
MAX_NUMBER = 9_999_999_999_999


def high_water_mark(registry: DataFrame, column: str = "id_number") -> DataFrame:
    """One row: the highest number below the reserved range, or 0 (nulls ignored)."""
    below = F.when(F.col(column) < RESERVED_FROM, F.col(column))
    return registry.agg(F.coalesce(F.max(below), F.lit(0)).cast("bigint").alias("high_water_mark"))


def format_issued_id(number: Column, namespace: str, prefix: str, as_of: datetime) -> Column:
    """The identifier text; a number wider than 13 digits raises instead of being cut."""
    epoch = str(int(as_of.timestamp()))
    padded = F.when(
        number <= MAX_NUMBER, F.lpad(number.cast("string"), 13, "0")
    ).otherwise(F.raise_error(F.concat(F.lit("identifier number exceeds 13 digits: "), number.cast("string"))))
    return F.concat_ws("-", F.lit(namespace), F.lit(prefix), padded, F.lit("1.0"), F.lit(epoch))


def assign_ids(
    keys: DataFrame,
    key_columns: Sequence[str],
    start_after: int,
    namespace: str,
    prefix: str,
    as_of: datetime,
    staging_dir: str,
    buckets: int | None = None,
) -> DataFrame:
    """Number ``keys`` (distinct, non-null) in ascending key order from ``start_after + 1``.

    Returns the key columns plus ``id_number`` and ``issued_id``.
    """
    spark = keys.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc() for c in key_columns]
    bucketed = (
        keys.select(*key_columns)
        .repartitionByRange(buckets, *order)
        .withColumn("__bucket", F.spark_partition_id())
    )
    bucketed = stage(bucketed, staging_dir)
    sizes = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(*order)
    number = (F.lit(start_after) + F.col("__offset") + F.row_number().over(within)).cast("bigint")
    numbered = bucketed.join(F.broadcast(offsets), "__bucket").select(*key_columns, number.alias("id_number"))
    return numbered.withColumn("issued_id", format_issued_id(F.col("id_number"), namespace, prefix, as_of))


def issue_ids(
    registry: DataFrame,
    keys: DataFrame,
    key_columns: Sequence[str],
    namespace: str,
    prefix: str,
    as_of: datetime,
    staging_dir: str,
) -> DataFrame:
    """The registry plus identifiers for keys it does not hold yet.

    Keys already registered (plain equality) keep theirs; new keys are numbered after the
    high-water mark. A rerun with the returned registry adds nothing.
    """
    new_keys = keys.select(*key_columns).distinct().join(registry.select(*key_columns), list(key_columns), "left_anti")
    mark = high_water_mark(registry).first()[0]
    numbered = assign_ids(new_keys, key_columns, mark, namespace, prefix, as_of, staging_dir)
    new_rows = numbered.select(
        "issued_id",
        "id_number",
        F.lit(prefix).alias("id_prefix"),
        *key_columns,
        F.lit(as_of).cast("timestamp").alias("issued_at"),
    )
    return registry.select(*new_rows.columns).unionByName(new_rows)


def append_new_ids(
    registry_path: str,
    keys: DataFrame,
    key_columns: Sequence[str],
    namespace: str,
    prefix: str,
    as_of: datetime,
    staging_dir: str,
    registry_schema: str,
) -> DataFrame:
    """Append identifiers for unregistered keys to the registry table at ``registry_path``.

    The counter is carried by the table itself: each run reads the high-water mark from the
    registry, so numbers continue across runs and a rerun appends nothing. Returns the rows
    appended.
    """
    spark = keys.sparkSession
    registry = read_table(spark, registry_path, T.StructType.fromDDL(registry_schema))
    issued = issue_ids(registry, keys, key_columns, namespace, prefix, as_of, staging_dir)
    new_rows = stage(issued.join(registry.select("issued_id"), "issued_id", "left_anti"), staging_dir)
    new_rows.write.mode("append").option("compression", "zstd").parquet(registry_path)
    return new_rows
