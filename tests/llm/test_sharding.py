"""Shards: within the limit, whole, and split only where needed."""

from __future__ import annotations

from collections import defaultdict

from tidemark.llm.sharding import shard_documents, write_shards


def bytes_by_shard(rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode())
    return sizes


def test_shards_stay_within_the_limit(spark, documents, tmp_path):
    # One key holds a third of all rows, and one document is larger than a shard.
    rows = [(i if i % 3 else 7, "é" * (i % 50)) for i in range(3000)] + [(-1, "x" * 9000), (None, None), (None, "n")]
    sharded = shard_documents(documents(rows), max_bytes=5000)
    found = sharded.collect()
    sizes = bytes_by_shard(found)
    assert len(found) == len(rows) and all(r.shard_bytes == sizes[r.shard] for r in found)
    assert [s for s, size in sizes.items() if size > 5000] == [r.shard for r in found if r.doc_id == -1]
    assert len(sizes) < 8 * sum(sizes.values()) / 5000
    write_shards(sharded, str(tmp_path / "shards"))
    assert bytes_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect()) == sizes


def test_small_and_empty_tables_are_one_shard(documents):
    assert [(r.shard, r.shard_depth) for r in shard_documents(documents([(1, "a"), (2, "b")])).collect()] == [(0, 0)] * 2
    assert shard_documents(documents([])).count() == 0
