"""Near-duplicate documents by the word shingles they share, found with b-bit MinHash."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import run_hashes
from tidemark.llm.text import in_cells, whole_groups
from tidemark.operators.components import connected_components
from tidemark.session import saved, ship_package

HASHES, BITS = 256, 2
#: A pair at 0.85 shares no band with a probability of 4 in 10 million.
BANDS, BAND_HASHES = 20, 4
FACTORS = np.random.default_rng(1).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
#: Estimates spread by 0.026, so one that is too low by this much is not seen in practice.
MARGIN = 0.15
SLICE, ROWS = 512, 1 << 15
MOST_TOGETHER, MOST_SHINGLES = 1 << 14, 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, A-Z lowered; a shorter text is one run."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    short, least = (values >> np.uint64(32)).astype(np.uint32)[:, None], np.full(HASHES, -1, np.int32).view(np.uint32)
    for start in range(0, len(short), SLICE):
        least = np.minimum(least, (short[start : start + SLICE] * FACTORS).min(axis=0))
    return least.astype(np.uint64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, in 64-bit words."""
    low = (least & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band; equal if all minima of the band are."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least[: BANDS * BAND_HASHES].reshape(BANDS, BAND_HASHES).T:
        keys = (keys ^ column) * MIX
        keys ^= keys >> np.uint64(32)
    return keys


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed low bits, without the matches that are due to chance."""
    differ = one ^ others
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    return (equal - 0.5**BITS) / (1 - 0.5**BITS)


def joining_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``size`` members which are near each other, directly or not.

    ``near`` tells which of some members are near one. Members that are connected already are
    not compared, so a group of close copies takes about one comparison each.
    """
    left = np.arange(size)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            hit = near(one, left)
            found = left[hit].tolist()
            yield from ((one, other) for other in found)
            waiting += found
            left = left[~hit]


def _alike(sizes: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets of these sizes can be similar enough at all."""
    least, most = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
    return (least > 0) & (100 * least >= percent * most)


def links_by_signature(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the members of one band whose estimated similarity may suffice."""
    packs, sizes = np.stack([np.frombuffer(s, np.uint64) for s in table["signature"].to_pylist()]), table["n"].to_numpy()

    def near(one: int, others: np.ndarray) -> np.ndarray:
        close = estimated_similarity(packs[one], packs[others]) >= percent / 100 - MARGIN
        return close & _alike(sizes, one, others, percent)

    return joining_links(len(table), near)


def links_by_shingles(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the members of one group whose full sets are similar enough."""
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(distinct), bool)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        result = _alike(sizes, one, others, percent)
        at, n = starts[others[result]], sizes[others[result]]
        if len(at):
            own = codes[starts[one] : starts[one] + sizes[one]]
            marked[own] = True
            first = np.cumsum(n) - n
            shared = np.add.reduceat(marked[codes[np.arange(n.sum()) + np.repeat(at - first, n)]], first, dtype=np.int64)
            marked[own] = False
            result[result] = 100 * shared >= percent * (sizes[one] + n - shared)
        return result

    return joining_links(len(table), near)


def links_within(
    rows: DataFrame, group: str, search: Callable[[pa.Table, int], Iterator[tuple[int, int]]], percent: int
) -> DataFrame:
    """Links (a, b) between nodes that ``search`` finds in each cell of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, [group, "cell"], ROWS):
            node, pairs = table["node"].to_numpy(), []
            starts = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
            for start, end in zip(starts.tolist(), ends[starts].tolist()):
                if end - start > 1:
                    pairs += [(node[start + a], node[start + b]) for a, b in search(table[start:end], percent)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return rows.repartition(group, "cell").sortWithinPartitions(group, "cell").mapInArrow(run, "a long, b long")


def shingle_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 85, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of word shingles have a Jaccard similarity of
    ``percent`` / 100 or more. ``component_id`` is the smallest key reachable, and a document
    is kept if that is its own.

    Equal sets are searched once. Sets that share a band of minima are compared by the low bits
    of all minima, with a margin, and so fall into loose groups; within those the full sets
    decide. Very large bands and groups are dealt out to pairs of blocks.

    A text that is null or has no word has an empty set and no links. Rows that repeat a key
    are one document with several texts. Rows without a key are linked to nothing but equal
    sets, and are kept if they have no component.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("node"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    @F.arrow_udf("n long, same binary, signature binary, bands array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found = shingles(t.as_py(), shingle_words)
            least = minima(found)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), packed(least).tobytes(), band_keys(least).view(np.int64)))
        n, same, signature, bands = zip(*rows)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n", "same", "signature", "bands"],
        )

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), shingle_words).tobytes() for t in texts], pa.binary())

    sketched = saved(texts.select("node", sketch("text").alias("s")).select("node", "s.*"))
    sets = saved(sketched.where("n > 0").groupBy("same").agg(F.min("node").alias("node"), *[F.first(c).alias(c) for c in ("n", "signature", "bands")]))
    bands = sets.where("node is not null").select("node", "n", "signature", F.explode("bands").alias("band"))
    loose = connected_components(links_within(in_cells(bands, ["band"], F.col("node"), MOST_TOGETHER), "band", links_by_signature, percent))
    grouped = saved(loose.union(loose.select("component", "component")).distinct().toDF("node", "group"))
    members = saved(texts.join(grouped, "node").select("node", "group", full_set("text").alias("shingles")))
    cells = in_cells(members, ["group"], F.col("node"), MOST_SHINGLES, F.length("shingles") / 8)
    components = connected_components(links_within(cells, "group", links_by_shingles, percent))
    by_set = sets.join(components, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))
    found = sketched.join(by_set, "same", "left").withColumn("component_id", F.coalesce("component_id", "node"))
    return found.select(F.col("node").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("node").eqNullSafe(F.col("component_id")).alias("kept"))
