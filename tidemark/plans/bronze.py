"""Landing lines to the raw (bronze) table.

Input lines have ``file_path``, ``line_number`` and ``value`` (see ``sources.landing``). The
key is read from the payload, the fiscal year and extract date from the file name. Lines
that cannot be keyed are returned as rejects instead of being inserted, so they never pile
up in the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import object_string_member
from tidemark.functions.paths import file_name_date, file_year
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.merge import merge_actions, upsert
from tidemark.sources.tables import (
    BRONZE_SCHEMA, PLACE, Written, merge_into_table, read_table, stage, table_exists, with_places,
)

BRONZE_KEY = ("project_num", "fiscal_year")
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def bronze_envelope(lines: DataFrame, as_of: datetime, keep_path: bool = False) -> DataFrame:
    """One raw-table row per line, no dedup: payload key, file year, payload, file date, load time."""
    value, path = F.col("value"), F.col("file_path")
    _, key = object_string_member(value, "project_num")
    extra = [path] if keep_path else []
    return lines.select(
        key.alias("project_num"),
        file_year(path).alias("fiscal_year"),
        value.alias("data_object"),
        file_name_date(path).alias("source_date"),
        F.lit(as_of).cast("timestamp").alias("ingestion_datetime"),
        *extra,
    )


def bronze_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot enter the raw table, with a reason: blank, malformed or no_key."""
    classified = classified_lines(lines, None)
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_number", F.col("data_object").alias("value"), "reason"
    )


def rejects_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per landing file and reason, with the file's year and extract date."""
    path = F.col("file_path")
    return (
        bronze_rejects(lines)
        .groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_number").alias("first_line"))
        .select(
            "file_path", file_year(path).alias("fiscal_year"), file_name_date(path).alias("source_date"),
            "reason", "lines", "first_line",
        )
    )


def grant_versions(lines: DataFrame) -> DataFrame:
    """Per grant key and extract date: how many distinct payloads were landed, the award and
    publication count of the greatest one, and the change from the previous extract date.

    Lines are first reduced per (key, extract date) with partial aggregation, which bounds
    each key's rows by the number of extracts; only then does a per-key window compare
    consecutive extracts, so a key with a huge number of landed copies is never gathered.
    """
    keyed = classified_lines(lines, None).filter(F.col("reason").isNull())
    facts = F.from_json("__payload", "award_amount bigint, publications array<string>")
    per_day = (
        keyed.select("project_num", "fiscal_year", "source_date", "data_object")
        .groupBy("project_num", "fiscal_year", "source_date")
        .agg(F.count_distinct("data_object").alias("versions"), F.max("data_object").alias("__payload"))
        .select(
            "project_num", "fiscal_year", "source_date", "versions",
            facts.getField("award_amount").alias("award_amount"),
            F.size(facts.getField("publications")).alias("__pubs"),
        )
        .withColumn("publication_count", F.when(F.col("__pubs") >= 0, F.col("__pubs")))
        .drop("__pubs")
    )
    order = Window.partitionBy("project_num", "fiscal_year").orderBy(F.col("source_date").asc_nulls_first())
    previous = F.lag("award_amount").over(order)
    return per_day.select(
        "project_num", "fiscal_year", "source_date", "versions", "award_amount", "publication_count",
        previous.alias("previous_award_amount"),
        (F.col("award_amount") - previous).alias("award_change"),
    )


def latest_lines(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Keyed lines reduced to one per (project_num, fiscal_year): newest file date (null
    loses), then the greatest file path, then the greatest payload."""
    return _latest_of_envelope(bronze_envelope(lines, as_of, keep_path=True))


def _latest_of_envelope(env: DataFrame) -> DataFrame:
    keyed = env.filter(F.col("project_num").isNotNull())
    newest = latest_per_key(keyed, list(BRONZE_KEY), newest_first("source_date", ["file_path", "data_object"]))
    return newest.select(*BRONZE_COLUMNS)


def classified_lines(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Every line with its raw-table row and its reject reason (null for valid lines), from
    one parse of each payload."""
    value, path = F.col("value"), F.col("file_path")
    is_object, key = object_string_member(value, "project_num")
    keyed = lines.select(
        path, "line_number", value, is_object.alias("__is_object"), key.alias("project_num")
    )
    reason = (
        F.when(F.coalesce(F.col("value").rlike(r"^\s*\z"), F.lit(True)), F.lit("blank"))
        .when(~F.col("__is_object"), F.lit("malformed"))
        .when(F.col("project_num").isNull(), F.lit("no_key"))
    )
    return keyed.select(
        "project_num",
        file_year(path).alias("fiscal_year"),
        F.col("value").alias("data_object"),
        file_name_date(path).alias("source_date"),
        F.lit(as_of).cast("timestamp").alias("ingestion_datetime"),
        "file_path",
        "line_number",
        reason.alias("reason"),
    )


def bronze_upsert(target: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """The raw table after a newer-wins merge of the lines' newest versions (plain key equality)."""
    return upsert(target.select(*BRONZE_COLUMNS), latest_lines(lines, as_of), list(BRONZE_KEY))


def merge_outcomes(target: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """Per incoming key: insert, update or keep, with the incoming and existing extract dates."""
    return merge_actions(target, latest_lines(lines, as_of), list(BRONZE_KEY))


def withdrawn_path(bronze_path: str) -> str:
    """The table beside the raw table that names withdrawn extracts by first and last date."""
    return f"{bronze_path}_withdrawn"


def accepted_lines(lines: DataFrame, bronze_path: str) -> DataFrame:
    """Landing lines without those of extracts that were withdrawn from the raw table."""
    path = withdrawn_path(bronze_path)
    if not table_exists(lines.sparkSession, path):
        return lines
    date = file_name_date(F.col("file_path"))
    for first, last in read_table(lines.sparkSession, path).select("first_date", "last_date").distinct().collect():
        lines = lines.filter(~F.coalesce(date.between(first, last), F.lit(False)))
    return lines


def settled_lines(
    lines: DataFrame, bronze_path: str, staging_dir: str, as_of: datetime, years: Sequence[int] | None = None
) -> DataFrame:
    """Landing lines that matter to the raw table, staged: the newest line of every key, with a
    null ``reason``, and every reject. Lines of withdrawn extracts are skipped."""
    lines = accepted_lines(lines, bronze_path)
    if years is not None:
        lines = lines.filter(file_year(F.col("file_path")).isin(list(years)))
    # One pass settles both: the newest line per key, and every reject under a key of its own.
    rejected = F.col("reason").isNotNull()
    classified = classified_lines(lines, as_of).withColumns(
        {"__file": F.when(rejected, F.col("file_path")), "__line": F.when(rejected, F.col("line_number"))}
    )
    order = newest_first("source_date", ["file_path", "data_object"])
    return stage(latest_per_key(classified, [*BRONZE_KEY, "__file", "__line"], order), staging_dir)


def ingest_lines(
    lines: DataFrame,
    bronze_path: str,
    staging_dir: str,
    as_of: datetime,
    rejects_path: str | None = None,
    years: Sequence[int] | None = None,
) -> Written | None:
    """Merge landing lines into the raw table at ``bronze_path``; returns what was written.

    Only lines of the chosen file years are read; only the year partitions the lines touch
    are rewritten. Rejected lines are appended to ``rejects_path`` when given. Rerunning with
    the same lines changes nothing. Lines of withdrawn extracts are skipped.
    """
    return merge_settled(settled_lines(lines, bronze_path, staging_dir, as_of, years), bronze_path, staging_dir, rejects_path)


def merge_settled(settled: DataFrame, bronze_path: str, staging_dir: str, rejects_path: str | None = None) -> Written | None:
    """Merge ``settled_lines`` into the raw table and append their rejects to ``rejects_path``."""
    spark, rejected = settled.sparkSession, F.col("reason").isNotNull()
    stored = with_places(settled)
    newest = stored.filter(~rejected).select(*BRONZE_COLUMNS, *PLACE)
    if table_exists(spark, bronze_path):
        newest = _without_stored_undated(newest, read_table(spark, bronze_path, BRONZE_SCHEMA))
    written = merge_into_table(
        newest, bronze_path, list(BRONZE_KEY), staging_dir, partition_by="fiscal_year", schema=BRONZE_SCHEMA,
        stage_source=False, stored=stored,
    )
    if rejects_path:
        rejects = settled.filter(rejected).select(
            "file_path", "line_number", F.col("data_object").alias("value"), "reason"
        )
        # Lines already recorded by an earlier run are not appended again, so a rerun
        # leaves the rejects table as it is.
        known = read_table(spark, rejects_path, REJECTS_SCHEMA).select("file_path", "line_number")
        fresh = rejects.join(known, ["file_path", "line_number"], "left_anti")
        fresh.write.mode("append").option("compression", "zstd").parquet(rejects_path)
    return written


def _without_stored_undated(newest: DataFrame, stored: DataFrame) -> DataFrame:
    """Leave out rows without a file year that the table has already: their null year matches
    nothing in the merge, so each load would insert them again."""
    undated = F.col("fiscal_year").isNull()
    known = stored.filter(undated).select("project_num", "data_object")
    return newest.filter(~undated).unionByName(newest.filter(undated).join(known, ["project_num", "data_object"], "left_anti").select(newest.columns))
