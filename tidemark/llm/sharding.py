"""Divide a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved, ship_package

ADDRESS_BITS = 63
ADDED = ("shard", "shard_depth", "shard_bytes")


def shard_address(key: Column) -> Column:
    """The bits that place a row: 32 of its key's hash, then 31 of its place in the input.

    The second part only matters where the rows of one key alone exceed a shard.
    """
    by_key = F.shiftleft(F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF)), 31)
    by_place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0x7FFFFFFF))
    return by_key.bitwiseOR(by_place)


def _last(start: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last address of each bucket."""
    return start + ((np.int64(1) << (ADDRESS_BITS - depth)) - 1)


def _sums_inside(rows: DataFrame, start: np.ndarray, depth: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First address of every cell that has rows, and running totals of bytes and rows before
    each. A bucket's cells are its parts at the depth ``deeper`` names for it."""
    shared = rows.sparkSession.sparkContext.broadcast((start, _last(start, depth), ADDRESS_BITS - deeper))

    @F.pandas_udf("long")
    def cell(addresses: pd.Series) -> pd.Series:
        first, last, low_bits = shared.value
        address = addresses.to_numpy()
        at = np.maximum(np.searchsorted(first, address, side="right") - 1, 0)
        inside = (first[at] <= address) & (address <= last[at])
        return pd.Series(address >> low_bits[at] << low_bits[at], dtype="Int64").where(inside)

    cells = rows.select(cell("address").alias("cell"), "bytes")
    found = cells.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).toArrow()
    # One row has no cell. A filter in Spark would be pushed down and call the function twice.
    found = found.filter(found["cell"].is_valid())
    order = np.argsort(found["cell"].to_numpy())
    sums = np.column_stack([found["bytes"].to_numpy()[order], found["rows"].to_numpy()[order]])
    return found["cell"].to_numpy()[order], np.vstack([np.zeros((1, 2), np.int64), np.cumsum(sums, axis=0)])


def build_directory(rows: DataFrame, max_bytes: int) -> np.ndarray:
    """The shards as an array of (first address, depth, bytes), in order of address.

    ``rows`` has address and bytes, and is saved once. In each pass Spark sums the bytes inside
    the buckets that are still too large, only as many bits deeper as their size asks for. So
    the driver receives a few sums for each shard, however many documents there are.
    """
    rows = saved(rows)
    size, count = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    if size <= max_bytes or count == 1:
        return np.array([(0, 0, size)], dtype=np.int64)
    shards, too_large = [], np.array([(0, 0, size)], dtype=np.int64)
    while len(too_large):
        start, depth, size = too_large.T
        # One bit more than even halves would need, since halves are never quite even.
        needed = np.ceil(np.log2(size / max(max_bytes, 1))).astype(np.int64) + 1
        limit = np.minimum(depth + np.maximum(needed, 1), ADDRESS_BITS)
        cells, totals = _sums_inside(rows, start, depth, limit)
        waiting = []
        while len(start):
            ends = np.searchsorted(cells, _last(start, depth), side="right")
            size, count = (totals[ends] - totals[np.searchsorted(cells, start)]).T
            settled = (size <= max_bytes) | (count == 1) | (depth == ADDRESS_BITS)
            found = np.column_stack([start, depth, size])
            shards.append(found[settled])
            waiting.append(found[~settled & (depth == limit)])
            split = ~settled & (depth < limit)
            start, depth, limit = start[split], depth[split] + 1, limit[split]
            start = np.concatenate([start, start + (np.int64(1) << (ADDRESS_BITS - depth))])
            depth, limit = np.tile(depth, 2), np.tile(limit, 2)
        too_large = np.concatenate(waiting)
        too_large = too_large[np.argsort(too_large[:, 0])]
    directory = np.concatenate(shards)
    return directory[np.argsort(directory[:, 0])]


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``shard``, numbered from 0, and that shard's depth and bytes.

    A shard is a prefix of address bits. All documents start in one; a shard whose texts
    exceed ``max_bytes`` UTF-8 bytes splits on the next bit, and no other shard is touched.
    A single document above the limit gets a shard of its own. Repeated keys share a shard
    unless they exceed it. Null keys are one key, null texts are empty, and input columns
    named like the added ones are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop(*ADDED)
    address = shard_address(F.col(key))
    directory = build_directory(
        docs.select(address.alias("address"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")),
        max_bytes,
    )
    shared = spark.sparkContext.broadcast(directory)

    @F.pandas_udf("shard long, shard_depth int, shard_bytes long")
    def look_up(addresses: pd.Series) -> pd.DataFrame:
        found = np.searchsorted(shared.value[:, 0], addresses.to_numpy(), side="right") - 1
        return pd.DataFrame(
            {"shard": found, "shard_depth": shared.value[found, 1].astype("int32"), "shard_bytes": shared.value[found, 2]}
        )

    return docs.withColumn("_shard", look_up(address)).select(*docs.columns, "_shard.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder; a shard's documents fit one task by construction."""
    sharded.drop("shard_depth", "shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)
