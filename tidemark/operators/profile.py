"""Field profiling of raw JSON records, over whole tables and JVM-side.

Records are parsed once into Spark's variant type; members and list elements are exploded
level by level, and every level is reduced to distinct (path, type) pairs with partial
aggregation before the shuffle, so no record or path is ever gathered in one place.
JSON types are reported as array, boolean, null, number, object or string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import is_json_object, json_type_name


def json_records(df: DataFrame, column: str = "data_object") -> DataFrame:
    """``record`` (variant) for every row whose ``column`` is one JSON object, duplicates kept.

    Of a member name that a record repeats, the last value counts. The session is told to
    accept such records, because Spark otherwise can't parse them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    objects = df.filter(is_json_object(F.col(column)))
    return objects.select(F.try_parse_json(F.col(column)).alias("record")).filter(F.col("record").isNotNull())


def _members(value) -> "F.Column":
    return F.try_variant_get(value, "$", "map<string,variant>")


def _elements(value) -> "F.Column":
    return F.try_variant_get(value, "$", "array<variant>")


def top_level_members(records: DataFrame) -> DataFrame:
    """One row per member of every record: ``field``, ``value`` (variant), ``json_type``."""
    exploded = records.select(F.explode(_members(F.col("record"))).alias("field", "value"))
    return exploded.withColumn("json_type", json_type_name(F.col("value")))


def field_types(df: DataFrame, column: str = "data_object") -> DataFrame:
    """Per top-level member: its sorted distinct JSON types and how many records hold it."""
    members = top_level_members(json_records(df, column))
    return members.groupBy("field").agg(
        F.array_sort(F.collect_set("json_type")).alias("json_types"),
        F.count(F.lit(1)).alias("records"),
    )


def _is_empty(value, json_type) -> "F.Column":
    empty_text = (json_type == "string") & (F.try_variant_get(value, "$", "string") == "")
    empty_list = (json_type == "array") & (F.array_size(_elements(value)) == 0)
    return (json_type == "null") | F.coalesce(empty_text, F.lit(False)) | F.coalesce(empty_list, F.lit(False))


def half_even_percent(part: "F.Column", whole: "F.Column") -> "F.Column":
    """100 * part / whole rounded to 2 decimals, exact halves to even, in integer arithmetic
    so binary floating point never decides a tie."""
    scaled = part.cast("bigint") * F.lit(10000)
    quotient = F.floor(scaled / whole).cast("bigint")
    remainder = scaled - quotient * whole
    twice = remainder * 2
    bump = F.when(twice > whole, 1).when((twice == whole) & (quotient % 2 == 1), 1).otherwise(0)
    return ((quotient + bump) / F.lit(100.0)).cast("double")


def field_coverage(df: DataFrame, column: str = "data_object") -> DataFrame:
    """Per top-level member: populated and empty record counts and the populated share of
    all records. Empty means null, "" or []; absent members count in neither.

    Each record also emits one entry with a null field name, so the same aggregation counts
    the records; no second pass over the payloads is needed.
    """
    records = json_records(df, column)
    sentinel = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))
    entries = F.array_append(F.map_entries(_members(F.col("record"))), sentinel)
    members = records.select(F.explode(entries).alias("e")).select(
        F.col("e.key").alias("field"), F.col("e.value").alias("value")
    )
    typed = members.withColumn("json_type", json_type_name(F.col("value")))
    counts = typed.groupBy("field").agg(
        F.count_if(F.col("field").isNotNull() & _is_empty(F.col("value"), F.col("json_type"))).alias("empty"),
        F.count(F.lit(1)).alias("__present"),
    )
    # One row per distinct field plus the record count: a window over it is tiny.
    total = F.max(F.when(F.col("field").isNull(), F.col("__present"))).over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .filter(F.col("field").isNotNull())
        .select(
            "field",
            (F.col("__present") - F.col("empty")).alias("populated"),
            "empty",
            half_even_percent(F.col("__present") - F.col("empty"), F.col("__total")).alias("coverage_pct"),
        )
        .orderBy(F.col("coverage_pct").desc(), F.col("field").asc())
    )


def nested_field_paths(df: DataFrame, staging_dir: str, column: str = "data_object") -> DataFrame:
    """Every nested path with its sorted distinct JSON types, visiting every list element.

    A member of an object at path p is ``p.name``; list elements at p share ``p[]``. Each
    level keeps only container values for the next one and is written to ``staging_dir``,
    so the walk ends when a level has no containers and no level is recomputed.
    """
    spark = df.sparkSession
    level = top_level_members(json_records(df, column)).select(
        F.col("field").alias("path"), "value", "json_type"
    )
    found = []
    while True:
        path = f"{staging_dir.rstrip('/')}/paths-{uuid.uuid4().hex}"
        # Only objects and lists are opened at the next level; of the rest the type is enough.
        opened = F.when(F.col("json_type").isin("object", "array"), F.col("value")).alias("value")
        level.select("path", opened, "json_type").write.parquet(path)
        level = spark.read.parquet(path)
        found.append(level.select("path", "json_type").distinct())
        containers = level.filter(F.col("json_type").isin("object", "array"))
        if containers.isEmpty():
            break
        members = containers.filter(F.col("json_type") == "object").select(
            "path", F.explode(_members(F.col("value"))).alias("name", "child")
        ).select(F.concat(F.col("path"), F.lit("."), F.col("name")).alias("path"), F.col("child").alias("value"))
        elements = containers.filter(F.col("json_type") == "array").select(
            F.concat(F.col("path"), F.lit("[]")).alias("path"), F.explode(_elements(F.col("value"))).alias("value")
        )
        level = members.unionByName(elements).withColumn("json_type", json_type_name(F.col("value")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.groupBy("path").agg(F.array_sort(F.collect_set("json_type")).alias("json_types"))
