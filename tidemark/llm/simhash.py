"""Near-duplicate documents by SimHash, searched with a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import saved, ship_package

HASH_SEED = 42
FAN_OUT = 8
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is 1 if set in over half of the shingles' hashes.

    Letters A-Z are lowered. A text with fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), HASH_SEED) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[start : start + SLICE].astype("<u8").view(np.uint8), bitorder="little")
        ones += np.add.reduce(bits.reshape(-1, 64), axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes in Gray order under levels of nodes; a node keeps the bits its codes share."""

    def __init__(self, codes: np.ndarray):
        self.patterns, self.shared = [codes], [np.full(len(codes), ~np.uint64(0))]
        every, some = codes, codes
        while len(every) > FAN_OUT:
            groups = np.arange(0, len(every), FAN_OUT)
            every, some = np.bitwise_and.reduceat(every, groups), np.bitwise_or.reduceat(some, groups)
            self.patterns.append(every)
            self.shared.append(~(every ^ some))

    def links(self, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i, j) that connect each code i to every code j in i+1 .. ends[i]-1 within
        ``max_bits``, directly or through codes that this also connects.

        Differences in a node's shared bits add up on the way down, and a node beyond
        ``max_bits`` is left with all that is below it. A node whose codes all qualify,
        whatever their other bits, gives one pair: its codes are linked to each other.
        """
        codes, top = self.patterns[0], len(self.patterns) - 1
        queries = np.flatnonzero(ends > np.arange(len(codes)) + 1)
        roots = np.arange(len(self.patterns[top]))
        waiting = [
            (top, np.repeat(part, len(roots)), np.tile(roots, len(part)), None)
            for part in np.array_split(queries, len(queries) // SLICE + 1)
        ]
        while waiting:
            level, query, node, above = waiting.pop()
            if len(query) > 16 * SLICE:
                half = len(query) // 2
                waiting += [(level, query[s], node[s], above and (above[0][s], above[1][s])) for s in (slice(half), slice(half, None))]
                continue
            width = FAN_OUT**level
            first = np.maximum(node * width, query + 1)
            inside = first < np.minimum((node + 1) * width, ends[query])
            query, node, first = query[inside], node[inside], first[inside]
            shared = self.shared[level][node]
            new = shared if above is None else shared & ~above[1][inside]
            bits = np.bitwise_count((codes[query] ^ self.patterns[level][node]) & new).astype(np.int64)
            if above is not None:
                bits += above[0][inside]
            whole = bits + np.bitwise_count(~shared) <= max_bits
            yield query[whole], first[whole]
            open_ = (bits <= max_bits) & ~whole
            if level and open_.any():
                below = (node[open_][:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                exists = below < len(self.patterns[level - 1])
                query, bits, shared = (np.repeat(x[open_], FAN_OUT)[exists] for x in (query, bits, shared))
                waiting.append((level - 1, query, below[exists], (bits, shared)))


def join_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of each pair; a set's label is its smallest member."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def link_buckets(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links between the nodes of whole buckets: each member of a local group to its first."""
    codes, bucket = rows["code"].to_numpy().view(np.uint64), rows["bucket"].to_numpy()
    order = np.lexsort((gray_rank(codes), bucket, rows["part"].to_numpy()))
    codes, bucket, part, node = codes[order], bucket[order], rows["part"].to_numpy()[order], rows["node"].to_numpy()[order]
    starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])])
    ends = np.repeat(np.r_[starts[1:], len(codes)], np.diff(np.r_[starts, len(codes)]))
    labels = np.arange(len(codes))
    for a, b in GrayIndex(codes).links(ends, max_bits):
        labels = join_sets(labels, a, b)
    moved = np.flatnonzero(labels != np.arange(len(codes)))
    return pd.DataFrame({"a": node[moved], "b": node[labels[moved]]})


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all codes within ``max_bits`` bits of each other.

    ``codes`` has distinct long codes with a long node. The 64 bits are cut into
    ``max_bits + 2`` blocks, so two such codes agree on at least two blocks: every pair of
    blocks deals the codes into small buckets, and each bucket is searched by an index.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(e - s)) - 1) << int(s) for s, e in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    buckets = F.array(*[F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("bucket")) for i, m in enumerate(masks)])
    dealt = codes.select("code", "node", F.inline(buckets)).repartition("part", "bucket").sortWithinPartitions("part", "bucket")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            last = (batch["part"] == batch["part"].iloc[-1]) & (batch["bucket"] == batch["bucket"].iloc[-1])
            cut = int(np.argmax(last.to_numpy()))
            same = held and tuple(held[-1][["part", "bucket"]].iloc[-1]) == tuple(batch[["part", "bucket"]].iloc[-1])
            if same and cut == 0:  # the bucket goes on
                held.append(batch)
                continue
            done = pd.concat([*held, batch.iloc[:cut]])
            if len(done):
                yield link_buckets(done, max_bits)
            held = [batch.iloc[cut:]]
        if held:
            yield link_buckets(pd.concat(held), max_bits)

    return dealt.mapInPandas(search, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the
    component is the smallest key reachable. Equal fingerprints are searched once, so large
    groups of copies cost no more than single documents. Null or empty texts have
    fingerprint 0 and are linked like any other. Rows that repeat a key each take the
    component of their own text. A null key takes its text's component, null if no other
    document has that fingerprint.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    coded = saved(docs.select(F.col(key).cast("long").alias("node"), code(F.col(text).cast("binary")).alias("code")))
    nodes = saved(coded.groupBy("code").agg(F.min("node").alias("node")))
    components = connected_components(near_links(nodes.where("node is not null"), max_bits))
    by_code = nodes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(by_code, "code").select(
        F.col("node").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
