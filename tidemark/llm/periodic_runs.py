"""Passages that repeat themselves without a break, found by longest common extensions."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_groups
from tidemark.session import ship_package

# Every distance modulo 31 lies between two of these six places: a difference cover.
COVER_PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
SLOT = np.zeros(COVER_PERIOD, np.int64)
SLOT[COVER] = np.arange(len(COVER))
#: For a distance, a place of the cover whose partner at that distance is in the cover too.
PARTNERED = np.array([next(c for c in COVER if (c + d) % COVER_PERIOD in COVER) for d in range(COVER_PERIOD)])
LEAST_COMPARED = 8
GROUP_BYTES = 8 << 20
PAIRS = 1 << 21


class Extensions:
    """How far a sequence of codes goes on alike from two of its places.

    Codes up to ``last_break`` occur once each and end the texts between them. Places are
    compared word by word until both reach the cover, which takes 8 to 38 words. Suffixes are
    sorted only there, and only in texts where a comparison gets that far; the rest of an
    extension is the least common prefix between two sorted suffixes, from a sparse table.
    """

    def __init__(self, codes: np.ndarray, last_break: int):
        self.codes = np.r_[codes, np.zeros(COVER_PERIOD + 1, codes.dtype)]
        self.breaks = np.flatnonzero(codes <= last_break)

    def common(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from places i and j on, up to a limit each."""
        length, live = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in count():
            live = live[limit[live] > step]
            live = live[self.codes[i[live] + step] == self.codes[j[live] + step]]
            if not len(live):
                return length
            length[live] += 1

    def first_words(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal words up to the next places of the cover, and whether all of them are equal."""
        limit = LEAST_COMPARED + (PARTNERED[(j - i) % COVER_PERIOD] - i - LEAST_COMPARED) % COVER_PERIOD
        length = self.common(i, j, limit)
        return length, length == limit

    def whole(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from places i and j on."""
        length, on = self.first_words(i, j)
        if on.any():
            length[on] += self._between_suffixes(i[on] + length[on], j[on] + length[on])
        return length

    def _between_suffixes(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefixes of the suffixes at places of the cover."""
        texts = np.zeros(len(self.breaks) + 1, bool)
        texts[np.searchsorted(self.breaks, i)] = True
        places = (np.arange(0, len(self.codes) - COVER_PERIOD, COVER_PERIOD)[:, None] + COVER).ravel()
        samples = np.flatnonzero(texts[np.searchsorted(self.breaks, places)] & (places < len(self.codes) - COVER_PERIOD))
        order, levels = self._sorted(samples, places)
        rank = np.zeros(len(places), np.int64)
        rank[samples[order]] = np.arange(len(order))
        table = [self._neighbours(samples[order], places, levels)]
        while 2 << len(table) - 1 <= len(table[0]):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        a, b = (rank[x // COVER_PERIOD * len(COVER) + SLOT[x % COVER_PERIOD]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        height, least = np.frexp(high - low)[1] - 1, np.zeros(len(i), np.int64)
        for h in np.unique(height):
            at = np.flatnonzero(height == h)
            least[at] = np.minimum(table[h][low[at]], table[h][high[at] - (1 << h)])
        return least

    def _sorted(self, samples: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the sampled suffixes, and the rank of their first 31, 62, 124 ... words."""
        words = self.codes[places[samples][:, None] + np.arange(COVER_PERIOD + 1)].astype(np.uint64)
        words[:, -1] = 0
        keys = words[:, ::2] << np.uint64(32) | words[:, 1::2]
        order, step, levels = np.lexsort(keys.T[::-1]), len(COVER), []
        while True:
            new = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
            ranks = np.zeros(len(places), np.int32)
            ranks[samples[order]] = np.cumsum(np.r_[True, new])
            if new.all():
                return order, levels
            levels.append(ranks)
            following = ranks.take(samples + step, mode="clip").astype(np.int64)
            keys = (ranks[samples].astype(np.int64) << 32 | following)[:, None]
            order, step = np.argsort(keys[:, 0], kind="stable"), 2 * step

    def _neighbours(self, samples: np.ndarray, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix and the next one."""
        a, b = samples[:-1].copy(), samples[1:].copy()
        length = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level].take(a, mode="clip") == levels[level].take(b, mode="clip")
            length[same] += COVER_PERIOD << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        i, j = places[samples[:-1]] + length, places[samples[1:]] + length
        return length + self.common(i, j, np.full(len(i), COVER_PERIOD))


def runs_of_words(texts: list[list[bytes]], repeats: int, words: int) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run, ordered by text, start and period.

    A run with period p is at least ``repeats`` times as long, so one of the places 0, g, 2g,
    ... with g = (repeats - 1) * p lies in it and equals the place p words on. Extending these
    pairs to both sides finds all runs; the smallest period of a stretch is the one that counts.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    number: defaultdict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.uint32, sizes.sum())
    codes = np.r_[np.uint32(0), np.insert(codes, np.cumsum(sizes), np.arange(1, len(texts) + 1))]
    first = np.cumsum(sizes + 1) - sizes
    ahead, behind = Extensions(codes, len(texts)), Extensions(codes[::-1], len(texts))

    periods = sizes // repeats
    text = np.repeat(np.arange(len(texts)), periods)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    pairs = -(-(sizes[text] - period) // ((repeats - 1) * period))
    found = []
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(pairs) // PAIRS)) + 1):
        n = pairs[part]
        p, nth = np.repeat(period[part], n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i = np.repeat(first[text[part]], n) + nth * (repeats - 1) * p
        same = codes[i] == codes[i + p]
        i, p = i[same], p[same]
        (after, more), (before, less) = ahead.first_words(i, i + p), behind.first_words(len(codes) - i - p, len(codes) - i)
        may = more | less | (p + after + before >= np.maximum(words, repeats * p))
        found.append((i[may], p[may]))
    i, p = (np.concatenate(x) for x in zip(*found)) if found else (text, period)
    before = behind.whole(len(codes) - i - p, len(codes) - i)
    start, length = i - before, before + p + ahead.whole(i, i + p)
    long = length >= np.maximum(words, repeats * p)
    start, length, p = start[long], length[long], p[long]
    order = np.lexsort((p, length, start))
    start, length, p = start[order], length[order], p[order]
    once = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, p = start[once], length[once], p[once]
    order = np.lexsort((p, start))
    text = np.searchsorted(first, start[order], "right") - 1
    return text, start[order] - first[text], length[order], p[order]


def without_repeats(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words outside of runs, and the first period of each run that no other run repeats."""
    if not len(start):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return b" ".join(compress(words, np.cumsum(edges)[:-1] == 0))


RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of every text, and the text without their repeats.

    A run is a stretch of words in which words ``period`` apart are equal, and which no
    neighbouring word continues; it has ``min_repeats`` (2 at least) periods and ``min_words``
    words or more. Adds ``n_words``, ``runs`` (start, length and smallest period in words, by
    start and period) and ``collapsed``, the text without the words that a run repeats, joined
    by single spaces; existing columns of these names are replaced.

    A text that is null or has no word has no runs and an empty ``collapsed``. Texts are
    searched whole, each in one task, which holds about 200 bytes a word; no row is moved.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def search(texts: pa.Array) -> pa.Array:
        given, parts = texts.to_pylist(), []
        for a, b in in_groups((t or b"" for t in given), GROUP_BYTES):
            split = [(t or b"").split() for t in given[a:b]]
            of, *runs = runs_of_words(split, min_repeats, min_words)
            cuts = np.searchsorted(of, np.arange(len(split) + 1))
            kept = [without_repeats(w, *(r[s:e] for r in runs)) for w, s, e in zip(split, cuts, cuts[1:])]
            listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(r) for r in runs], fields=list(RUN)))
            parts.append(pa.StructArray.from_arrays([pa.array([len(w) for w in split], pa.int64()), listed, pa.array(kept, pa.binary())], ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays(parts)

    given = docs.drop("n_words", "runs", "collapsed")
    found = given.select(F.struct("*").alias("row"), search(F.col(text).cast("binary")).alias("found"))
    columns = [F.col("row").getField(c).alias(c) for c in given.columns]
    return found.select(*columns, "found.n_words", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
