"""Lake tables stored as partitioned, zstd-compressed Parquet folders.

Plain Parquet has no MERGE, so ``merge_into_table`` merges with a join, writes the result
beside the table and then puts it in place of the table, or of the partitions that the
source touched, by renaming folders. What was there is renamed too and stays in a
``_replaced-...`` folder beside the table, for whoever keeps the lake to delete. So no
failure loses rows: before the renames the table is as it was, and ``restore_table`` takes
back a folder whose successor never arrived. There must be one writer per table at a time.
A stopped merge is finished by rerunning it, since merging twice equals merging once.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import upsert

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("project_num", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("data_object", T.StringType()),
        T.StructField("source_date", T.DateType()),
        T.StructField("ingestion_datetime", T.TimestampType()),
    ]
)

# Folder name that Spark gives to rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table given as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A lake table; a missing table reads as empty when ``schema`` is given."""
    restore_table(spark, path)
    try:
        df = spark.read.parquet(_literal(path))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


# Stored bytes that a task copies when rows stay in place during a merge.
BYTES_PER_TASK = 16 << 20

# Where a stored row lies: its file and its number in that file.
PLACE = ("__stored_in", "__stored_at")


def with_places(stored: DataFrame) -> DataFrame:
    """Rows read from Parquet files, each with its ``PLACE``."""
    if not stored.inputFiles():
        return stored.withColumns({PLACE[0]: F.lit(None).cast("string"), PLACE[1]: F.lit(None).cast("long")})
    return stored.withColumns({PLACE[0]: F.col("_metadata.file_path"), PLACE[1]: F.col("_metadata.row_index")})


def rows_at(stored: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``stored`` that ``places`` names, each as often as it is named.

    Both have the ``PLACE`` columns. Tasks are sent one bit for each stored row, so long rows
    are not moved: every task picks them out of the files that it reads.
    """
    file, row = PLACE
    number = F.col(row) + 1
    counted = places.groupBy(file, row).agg(F.count(F.lit(1)).alias("__times"))
    repeated = F.collect_list(F.when(F.col("__times") > 1, F.struct(row, "__times")))
    marks = counted.groupBy(file, F.bitmap_bucket_number(number).alias("__block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("__bits"),
        F.map_from_entries(repeated).alias("__repeated"),
    )
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    found = (
        stored.withColumn("__block", F.bitmap_bucket_number(number))
        .join(F.broadcast(marks), [file, "__block"])
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
    )
    times = F.coalesce(F.element_at("__repeated", F.col(row)), F.lit(1).cast("long"))
    return found.select(*stored.columns, F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("__copy")).drop("__copy", *PLACE)


def table_exists(spark: SparkSession, path: str) -> bool:
    restore_table(spark, path)
    try:
        spark.read.parquet(_literal(path))
    except AnalysisException:
        # A table whose partitions have all been emptied is still there.
        return bool(_folders(spark, f"{_literal(path)}/*=*"))
    return True


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as zstd Parquet, one folder per ``partition_by`` value (null included).

    There is deliberately no shuffle by the partition column: with a handful of years that
    would put each year in one task. Every task writes its rows of each year it holds (the
    writer sorts locally), and adaptive execution has already coalesced small inputs.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def create_table_if_missing(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None) -> bool:
    """Write ``df`` as a new table unless one exists at ``path``; True when it was created."""
    if table_exists(spark, path):
        return False
    write_table(df, path, partition_by, mode="errorifexists")
    return True


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath().toString()) for f in found or []]


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within its file system; it is never seen half moved."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


@dataclass
class Written:
    """Rows written beside a table, ready to be put in its place by ``publish``."""

    spark: SparkSession
    path: str
    folder: str
    partition_by: str | None
    inserted: int = 0
    updated: int = 0


def write_beside(df: DataFrame, path: str, partition_by: str | None = None, touched: Sequence[object] = ()) -> Written:
    """Write the next contents of the table at ``path``, or of the partitions present in
    ``df``, without touching the table. Partitions in ``touched`` that ``df`` has no rows of
    become empty."""
    parent, _, name = path.rstrip("/").rpartition("/")
    written = Written(df.sparkSession, path, f"{parent}/_next-{time.time_ns()}-{uuid.uuid4().hex[:8]}/{name}", partition_by)
    write_table(df, written.folder, partition_by)
    for value in touched:
        # An empty folder takes the place of the old one, so restore_table won't bring that back.
        path_of = written.spark._jvm.org.apache.hadoop.fs.Path
        folder = path_of(f"{written.folder}/{partition_by}={NULL_PARTITION if value is None else value}")
        folder.getFileSystem(written.spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return written


def publish(written: Written) -> None:
    """Put written rows in place of the table, or of the partitions they have."""
    spark, path = written.spark, written.path
    replaced = written.folder.replace("/_next-", "/_replaced-")
    parts = [""]
    if written.partition_by:
        parts = [f"/{f.rpartition('/')[2]}" for f in _folders(spark, f"{_literal(written.folder)}/*=*")]
    for part in parts:
        if _folders(spark, _literal(path + part)):
            _rename(spark, path + part, replaced + part)
        _rename(spark, written.folder + part, path + part)


def replace_folders(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Put ``df`` in place of the table at ``path``, or of the partitions present in ``df``.

    All rows are written before anything is replaced.
    """
    publish(write_beside(df, path, partition_by))


def restore_table(spark: SparkSession, path: str) -> None:
    """Take back what a stopped ``replace_folders`` had moved away without a successor."""
    parent, _, name = path.rstrip("/").rpartition("/")
    moved = sorted(_folders(spark, f"{_literal(parent)}/_replaced-*/{_literal(name)}"), reverse=True)  # newest first
    if not moved:
        return
    if not _folders(spark, _literal(path)):
        _rename(spark, moved[0], path)
        return
    for folder in (f for m in moved for f in _folders(spark, f"{_literal(m)}/*=*")):
        target = f"{path}/{folder.rpartition('/')[2]}"
        if not _folders(spark, _literal(target)):
            _rename(spark, folder, target)


def _literal(path: str) -> str:
    """A path as a pattern that matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def partition_filter(column: str, values: Sequence[object]):
    """Predicate selecting the given partition values, null included when listed."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def touched_partitions(source: DataFrame, partition_by: str) -> list[object]:
    """Distinct partition values of a source: a handful of years, never data rows."""
    return [r[0] for r in source.select(partition_by).distinct().collect()]


def stage(df: DataFrame, staging_dir: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` below ``staging_dir`` and read it back, cutting its lineage."""
    path = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(_literal(path)).select(*df.columns)


def write_merged(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    staging_dir: str,
    partition_by: str | None = None,
    null_safe: bool = False,
    version: str = "source_date",
    schema: T.StructType | None = None,
    stage_source: bool = True,
    touched: Sequence[object] | None = None,
    without: Column | None = None,
    stored: DataFrame | None = None,
) -> Written | None:
    """Merge ``source`` (one row per key) with the table at ``path`` by newer-wins and write the
    result beside it; ``publish`` then puts it in place. None if there is nothing to change.

    When the partition column is part of the key only the source's partitions are read and
    rewritten; ``touched`` names them where the caller knows them. Otherwise the whole table is
    rewritten. The source is staged first unless ``stage_source`` is False (for sources that
    are cheap to recompute, such as projections of a cached frame). Inserted and updated rows
    are counted while the result is written. Stored rows of the touched partitions for which
    ``without`` holds are taken out before the merge, whatever their version.

    For tables of long rows, ``stored`` gives Parquet rows that the source was taken from, both
    ``with_places``. Then only keys, versions and places are joined, and the rows stay in place
    until they are written.
    """
    spark = source.sparkSession
    schema = schema or source.schema
    counts = Observation()
    if not table_exists(spark, path):
        # Nothing to merge with: every source row is an insert.
        rows = source.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        written = write_beside(rows.observe(counts, F.count(F.lit(1)).alias("insert"), F.lit(0).alias("update")), path, partition_by)
    else:
        if stage_source:
            source = stage(source, staging_dir)
        target = read_table(spark, path, schema)
        if partition_by is not None and partition_by in keys:
            touched = touched_partitions(source, partition_by) if touched is None else touched
            if not touched:
                return None
            target = target.filter(partition_filter(partition_by, touched))
        else:
            touched = None
        if without is not None:
            target = target.filter(~F.coalesce(without, F.lit(False)))
            if touched is not None:
                source = source.filter(partition_filter(partition_by, touched))
        tally = [F.count_if(F.col("__action") == a).alias(a) for a in ("insert", "update")]
        if stored is not None:
            target = with_places(target)
            # Without a shuffle nothing else keeps a small table from being spread over many files.
            size = sum(s for part, _, s in file_sizes(spark, path, partition_by) if touched is None or part in touched)
            rows = target.coalesce(1 + size // BYTES_PER_TASK).unionByName(stored.select(*target.columns))
            short = list(dict.fromkeys([*keys, version, *PLACE]))
            target, source = target.select(*short), source.select(*short)
        merged = upsert(target, source, keys, version=version, null_safe=null_safe, action="__action")
        merged = merged.observe(counts, *tally).drop("__action")
        if stored is not None:
            merged = rows_at(rows, merged)
        emptied = touched or () if without is not None else ()
        written = write_beside(merged, path, partition_by, emptied)
    found = counts.get
    written.inserted, written.updated = int(found["insert"]), int(found["update"])
    return written


def merge_into_table(source: DataFrame, path: str, keys: Sequence[str], staging_dir: str, **options) -> Written | None:
    """``write_merged``, published at once; a missing table is created."""
    written = write_merged(source, path, keys, staging_dir, **options)
    if written:
        publish(written)
    return written


def file_sizes(spark: SparkSession, path: str, partition_by: str | None = None) -> list[tuple]:
    """``(partition value, data files, bytes)`` of a stored table, from its file listing."""
    if not table_exists(spark, path):
        return []
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(_literal(path))
    part = F.col(partition_by) if partition_by and partition_by in files.columns else F.lit(None)
    sizes = files.groupBy(part.alias("part")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return [tuple(r) for r in sizes.collect()]


def merge_small_files(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int, partition_by: str | None = None) -> None:
    """Rewrite the partitions whose files hold less than half of ``target_bytes`` on average into
    files of at least that size, or into one file. Rows stay as they are, and others are not touched.

    It stops once no partition is left to rewrite, so running it again rewrites nothing."""
    while True:
        wanted = {
            part: max(1, size // target_bytes)
            for part, files, size in file_sizes(spark, path, partition_by)
            if files > 1 and files * target_bytes > 2 * size
        }
        if not wanted:
            return
        rows, groups = read_table(spark, path, schema), F.lit(wanted.get(None, 1))
        if partition_by:
            rows = rows.filter(partition_filter(partition_by, list(wanted)))
            for part, files in wanted.items():
                groups = F.when(F.col(partition_by).eqNullSafe(F.lit(part)), files).otherwise(groups)
        # Every (partition, group) goes to one task, and a task writes one file per partition.
        spread = rows.withColumn("__group", F.pmod(F.monotonically_increasing_id(), groups))
        by = [partition_by, "__group"] if partition_by else ["__group"]
        replace_folders(spread.repartition(sum(wanted.values()), *by).drop("__group"), path, partition_by)


def replaced_copies(spark: SparkSession, folder: str, before: datetime) -> list[tuple[str, datetime]]:
    """Folders below ``folder`` that hold what was replaced earlier than ``before``, with the
    time. No table reads them; deleting them is left to whoever keeps the lake."""
    found = []
    for copy in _folders(spark, f"{_literal(folder)}/_replaced-*"):
        at = datetime.fromtimestamp(int(copy.rpartition("/_replaced-")[2].split("-")[0]) / 1e9, timezone.utc)
        if at < before:
            found.append((copy, at))
    return found


_YEAR_LIST = re.compile(r"^\s*\d+\s*(,\s*\d+\s*)*$")


def parse_years(text: str) -> list[int]:
    """Years given as ``'2023,2024'`` or ``'[2023, 2024]'`` (blanks ignored); other text raises."""
    stripped = text.strip()
    if stripped.startswith("["):
        values = json.loads(stripped)
        if not isinstance(values, list) or not all(isinstance(v, int) and not isinstance(v, bool) for v in values):
            raise ValueError(f"not a JSON array of years: {text!r}")
        return values
    if not _YEAR_LIST.match(stripped):
        raise ValueError(f"not a comma list of years: {text!r}")
    return [int(v) for v in stripped.split(",")]


def pruned_table_scan(spark: SparkSession, path: str, years: str | Sequence[int]) -> DataFrame:
    """Four raw-table columns for the chosen years; only those year partitions are read."""
    wanted = parse_years(years) if isinstance(years, str) else list(years)
    return (
        spark.read.parquet(_literal(path))
        .filter(F.col("fiscal_year").isin(wanted))
        .select("project_num", "fiscal_year", "data_object", "source_date")
    )


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL with named parameters over the given tables; the result stays a lazy,
    typed DataFrame. Tables are bound as DataFrame arguments, so no session view is created."""
    return spark.sql(query, args=args or {}, **tables)
