"""Upkeep of a standing lake: take bad extracts back out, and keep its tables fast to read."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.bronze import BRONZE_KEY, accepted_lines, latest_lines, withdrawn_path
from tidemark.plans.grant_model import GRANT_TABLES
from tidemark.plans.lake import Lake
from tidemark.plans.normalize import table_schema
from tidemark.plans.silver import merge_silver
from tidemark.sources.tables import (
    BRONZE_SCHEMA,
    file_sizes,
    merge_small_files,
    partition_filter,
    read_table,
    replace_folders,
    replaced_copies,
    stage,
    touched_partitions,
    write_beside,
    write_table,
)


def withdraw_extracts(lake: Lake, lines: DataFrame, first: date, last: date, as_of: datetime) -> None:
    """Remove what the extracts dated ``first`` to ``last`` wrote to the raw and silver tables, and
    restore each grant that loses its last raw row from the newest landing line that remains.

    The withdrawal is noted first, so later loads skip these extracts. All tables are written
    beside the stored ones before any is replaced; a run that stops is finished by running it
    again, and running it once more changes nothing.
    """
    spark, key = lake.spark, list(BRONZE_KEY)
    noted = read_table(spark, withdrawn_path(lake.bronze_path), spark.createDataFrame([], "first_date date, last_date date").schema)
    if noted.filter((F.col("first_date") == F.lit(first)) & (F.col("last_date") == F.lit(last))).isEmpty():
        write_table(spark.createDataFrame([(first, last)], noted.schema), withdrawn_path(lake.bronze_path), mode="append")

    withdrawn = F.col("source_date").between(first, last)
    stored = lake.bronze()
    raw_years = touched_partitions(stored.filter(withdrawn), "fiscal_year")
    affected = reduce(DataFrame.union, [lake.silver(name).filter(withdrawn).select("fiscal_year") for name in GRANT_TABLES])
    silver_years = touched_partitions(affected, "fiscal_year")
    if not raw_years and not silver_years:
        return
    raw, written = stored, []
    if raw_years:
        in_years = F.coalesce(partition_filter("fiscal_year", raw_years), F.lit(False))
        remaining = stored.filter(in_years & ~F.coalesce(withdrawn, F.lit(False)))
        lost = stored.filter(in_years & withdrawn).select(*key).dropna().distinct().join(remaining.select(*key), key, "left_anti")
        newest = latest_lines(accepted_lines(lines, lake.bronze_path), as_of)
        restored = stage(newest.join(lost, key, "left_semi").select(stored.columns), lake.staging_dir)
        written = [write_beside(remaining.unionByName(restored), lake.bronze_path, "fiscal_year", raw_years)]
        raw = stored.filter(~in_years).unionByName(read_table(spark, written[0].folder, BRONZE_SCHEMA))
        years = restored.select(F.from_json("data_object", "fiscal_year int").getField("fiscal_year").alias("fiscal_year"))
        silver_years = list({*silver_years, *touched_partitions(years, "fiscal_year")})
    merge_silver(raw, lake.silver_dir, lake.staging_dir, as_of, without=withdrawn, years=silver_years, also=written)


def maintain(lake: Lake, target_mb: int, replaced_before: datetime) -> DataFrame:
    """Merge the small files of the raw and silver tables, several tables at a time; per table its
    rows and the data files a reader opens, before and after.

    Folders with copies that were replaced earlier than ``replaced_before`` are listed in the
    lake's ``replaced_copies`` table, for its owner to delete."""
    spark = lake.spark
    places = {"bronze_projects": (lake.bronze_path, BRONZE_SCHEMA, "fiscal_year")}
    places |= {name: (f"{lake.silver_dir}/{name}", table_schema(name), spec.partition_by) for name, spec in GRANT_TABLES.items()}

    def tidy(name: str) -> tuple[str, int, int, int]:
        path, schema, partition_by = places[name]
        count = lambda: sum(files for _, files, _ in file_sizes(spark, path, partition_by))
        before = count()
        merge_small_files(spark, path, schema, target_mb << 20, partition_by)
        return name, read_table(spark, path, schema).count(), before, count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        tidied = list(pool.map(tidy, places))
    copies = [c for folder in (lake.folder, lake.silver_dir) for c in replaced_copies(spark, folder, replaced_before)]
    replace_folders(spark.createDataFrame(copies, "folder string, replaced_at timestamp"), f"{lake.folder}/replaced_copies")
    return spark.createDataFrame(tidied, "table_name string, row_count bigint, files_before bigint, files_after bigint")
