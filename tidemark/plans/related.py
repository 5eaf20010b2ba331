"""Research that is close to a project: core projects compared by the terms they list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.grant_model import PROJECT_KEY
from tidemark.session import ship_package
from tidemark.sources.tables import stage

CORE = "core_project_num"
# Projects in a block, blocks at the least, and pairs of projects that a task looks at together.
BLOCK, LEAST_BLOCKS, PAIRS_AT_ONCE = 8192, 4, 1 << 20


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` successive numbers from ``first[i]`` on, for every i."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def closest_between(asking: pa.Table, others: pa.Table, k: int, rare: int) -> pa.Table:
    """For every project of ``asking`` the ``k`` most similar ones of ``others``, smaller ids first
    if equal. Both have id and terms (numbers, each once).

    Shared terms are counted by the lists of their holders, and those with more than ``rare``
    holders by a matrix product, which takes less time for them."""
    others = others.sort_by("id")
    (ids, n, wanted), (other_ids, m, held) = (
        (t["id"].to_numpy(), pc.list_value_length(t["terms"]).to_numpy(), pc.list_flatten(t["terms"]).to_numpy()) for t in (asking, others)
    )
    _, term = np.unique(np.r_[held, wanted], return_inverse=True)
    held, wanted = term[: len(held)], term[len(held) :]
    holder, width = np.repeat(np.arange(len(m)), m), len(m)
    holders = np.bincount(held, minlength=term.max(initial=-1) + 1)
    first, by_term = np.cumsum(holders) - holders, holder[np.argsort(held, kind="stable")]
    common = holders > rare
    column = np.cumsum(common) - 1
    matrix = np.zeros((common.sum(), width), np.float32)
    matrix[column[held[common[held]]], holder[common[held]]] = 1
    ends, found = np.r_[0, np.cumsum(n)], []
    at_once = max(1, PAIRS_AT_ONCE // max(1, width))
    for low in range(0, len(ids) if width else 0, at_once):
        size = n[low : low + at_once]
        terms, row = wanted[ends[low] : ends[low + len(size)]], np.repeat(np.arange(len(size)), size)
        is_common = common[terms]
        own = np.zeros((len(size), len(matrix)), np.float32)
        own[row[is_common], column[terms[is_common]]] = 1
        terms, row = terms[~is_common], row[~is_common]
        cells = np.repeat(row * width, holders[terms]) + by_term[_spread(first[terms], holders[terms])]
        shared = own @ matrix + np.bincount(cells, minlength=len(size) * width).reshape(-1, width)
        shared[ids[low : low + len(size), None] == other_ids] = 0
        similarity = shared / (size[:, None] + m - shared)
        floor = np.partition(similarity, width - k, axis=1)[:, width - k, None] if width > k else 0
        row, other = np.nonzero((similarity >= floor) & (shared > 0))
        order = np.lexsort((other, -similarity[row, other], row))
        counts = np.bincount(row, minlength=len(size))
        order = order[_spread(np.zeros_like(counts), counts) < k]
        row, other = row[order], other[order]
        found.append((ids[low + row], other_ids[other], shared[row, other].astype(np.int64), similarity[row, other]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.float64)]
    return pa.table(dict(zip(("id", "related", "shared_terms", "similarity"), columns)))


def related_projects(terms: DataFrame, projects: DataFrame, staging_dir: str, k: int = 10, rare: int = 256) -> DataFrame:
    """For every core project the ``k`` others with the most similar terms: ``rank``,
    ``related_project``, ``shared_terms`` and ``similarity`` (shared terms / terms of either).

    Common terms pair nearly all projects, so pairs are never rows. The projects are dealt into
    blocks, and a task compares two blocks and returns the closest only. That takes time with
    the square of the number of projects, but what is moved stays small, and a task's memory
    depends on the size of a block. ``rare`` only moves work between two ways of counting.
    """
    ship_package(terms.sparkSession)
    keys = list(PROJECT_KEY)
    cores = projects.select(*keys, CORE).filter(F.col(CORE).isNotNull())
    held = stage(terms.select(*keys, "term_text").join(cores, keys).select(CORE, "term_text").distinct(), staging_dir)
    numbers = stage(held.select("term_text").distinct().withColumn("term", F.monotonically_increasing_id()), staging_dir)
    listed = held.join(numbers, "term_text").groupBy(CORE).agg(F.collect_list("term").alias("terms"))
    # Ids have the order of the names, which decides between equal similarities.
    listed = stage(listed.orderBy(CORE).withColumn("id", F.monotonically_increasing_id()), staging_dir)

    blocks = max(LEAST_BLOCKS, -(-listed.count() // BLOCK))
    own, every = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = listed.select("id", "terms", own.cast("int").alias("block"), every.alias("other"))
    others = listed.select("id", "terms", every.alias("block"), own.cast("int").alias("other"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return closest_between(left, right, k, rare)

    pairs = asking.groupBy("block", "other").cogroup(others.groupBy("block", "other"))
    close = pairs.applyInArrow(compare, "id long, related long, shared_terms long, similarity double")
    order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "related")
    closest = close.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = listed.select("id", CORE)
    related = names.select(F.col("id").alias("related"), F.col(CORE).alias("related_project"))
    return closest.join(names, "id").join(related, "related").select(CORE, "rank", "related_project", "shared_terms", "similarity")
