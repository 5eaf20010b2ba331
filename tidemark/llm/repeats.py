"""Remove passages that occur earlier in the corpus, word by word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_groups, summed
from tidemark.session import ship_package

ANCHOR_WORDS = 8
BITMAP_BITS = 27
GROUP_BYTES = 8 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LAST = np.iinfo(np.int64).max
START_BITS = 40


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, from the hashes of the words."""
    size = len(words) - length + 1
    hashes = np.zeros(max(0, size), np.uint64)
    for i in range(length if size > 0 else 0):
        hashes *= MULTIPLIER
        hashes += words[i : i + size]
    return hashes ^ hashes >> np.uint64(29)


def extreme(values: np.ndarray, length: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each run of ``length`` values."""
    width, size = 1, len(values) - length + 1
    while 2 * width <= length:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[:size], values[length - width : length - width + size])


class Windows:
    """The windows of ``length`` words of several texts.

    Of the shorter runs of words in a window, the one with the smallest hash is its anchor.
    Equal windows have equal anchors, so a window can only recur if its anchor does, and
    neighbouring windows mostly share theirs: there are far fewer anchors than windows.
    """

    def __init__(self, texts: list[bytes], length: int):
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split])
        words = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in split for w in t), np.uint64, sizes.sum())
        self.length, self.first_word = length, np.cumsum(sizes) - sizes
        counts = np.maximum(0, sizes - length + 1)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = self.start + self.first_word[self.text]
        short = min(ANCHOR_WORDS, length)
        self._runs, self._width = run_hashes(words, short), length - short + 1
        lowest = extreme(self._runs, self._width, np.minimum) if len(words) >= length else self._runs[:0]
        self._at, self.anchors, self._words = at, lowest[at], words

    def anchor_places(self) -> np.ndarray:
        """The anchor at every place that is one for some window."""
        highest = np.zeros(len(self._runs) + self._width - 1, np.uint64)
        highest[self._at + self._width - 1] = self.anchors
        return self._runs[(extreme(highest, self._width, np.maximum) == self._runs)] if len(self._at) else self._runs[:0]

    def hashes(self) -> np.ndarray:
        return run_hashes(self._words, self.length)[self._at] if len(self._at) else self._words[:0]


def text_tag(text: bytes) -> int:
    """Tells texts apart that share a key; stands above the start in a place."""
    return (xxhash.xxh3_64_intdigest(text) & 0x3FFFFF) << START_BITS


def as_runs(keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Sorted single windows as runs of neighbouring ones."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1] + 1)][: len(keys)])
    return pa.RecordBatch.from_pydict({"key": keys[first], "place": places[first], "windows": np.diff(np.r_[first, len(keys)])})


def later_windows(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows by hash, key and place, and which of them the first one precedes."""
    order = np.lexsort((places, keys, hashes))
    hashes, keys, places = hashes[order], keys[order], places[order]
    first = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)], np.arange(len(hashes)), 0))
    return order, (keys != keys[first]) | (places != places[first])


def kept_words(text: bytes, runs: np.ndarray | None, length: int) -> tuple[bytes, int, int]:
    """The words outside of all given runs of windows, and how many there were and went."""
    words = text.split()
    if runs is None:
        return b" ".join(words), len(words), 0
    places, windows = np.asarray(runs).reshape(-1, 2).T
    own = places >> START_BITS == text_tag(text) >> START_BITS
    starts = places[own] & (1 << START_BITS) - 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + windows[own] + length - 1, -1)
    kept = np.cumsum(edges)[:-1] == 0
    return b" ".join(compress(words, kept)), len(words), int(len(words) - kept.sum())


def remove_repeats(docs: DataFrame, window_words: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every passage removed that starts earlier in the corpus.

    A window is ``window_words`` consecutive words of one document. A word goes if a window
    that covers it has the same words as a window of a smaller key, or as an earlier one of
    the same document. Windows are judged on the input, so the first copy always stays
    whole. The words that are kept are joined by single spaces. Adds ``n_words`` and
    ``n_removed``; existing columns of these names are replaced.

    The first pass counts anchors. A bitmap of those that recur, of fixed size, lets the
    second pass leave out nearly all windows that are unique; what it lets through by chance
    only costs time. Each task then settles its own windows and sends on the first of each
    kind, so a passage in a third of the corpus is no larger than others.

    A null text is empty. Null keys are the largest. Equal rows do not precede each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.drop("n_words", "n_removed").withColumns({"_key": F.coalesce(F.col(key).cast("long"), F.lit(LAST)), "_text": F.coalesce(F.col(text), F.lit("")).cast("binary")})

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], Windows]]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in in_groups(texts, GROUP_BYTES):
                yield keys[a:b], texts[a:b], Windows(texts[a:b], window_words)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, windows in grouped(batches):
            anchors, n = summed(windows.anchor_places().view(np.int64))
            yield pa.RecordBatch.from_pydict({"anchor": anchors, "n": n})

    recurring = keyed.select("_key", "_text").mapInArrow(count_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    filled = recurring.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bitmap.view(np.uint64))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may recur: those settled here as runs, and the first of each kind."""
        for keys, texts, windows in grouped(batches):
            slots = windows.anchors >> np.uint64(64 - BITMAP_BITS)
            may = np.flatnonzero(shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            tags = np.array([text_tag(t) for t in texts], np.int64)
            hashes, texts_of = windows.hashes()[may].view(np.int64), windows.text[may]
            keys_of, places = keys[texts_of], tags[texts_of] + windows.start[may]
            order, later = later_windows(hashes, keys_of, places)
            runs = as_runs(keys_of[order][later], places[order][later])
            yield runs.append_column("hash", pa.nulls(len(runs), pa.int64()))
            first = order[~later]
            yield pa.RecordBatch.from_pydict({"key": keys_of[first], "place": places[first], "windows": np.ones(len(first), np.int64), "hash": hashes[first]})

    def settle_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs that tasks have settled, and those among the firsts of all tasks."""
        table = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("key", "place", "windows", "hash")]))
        settled = pc.is_null(table["hash"])
        yield from table.filter(settled).drop_columns("hash").combine_chunks().to_batches()
        firsts = table.filter(pc.invert(settled))
        hashes, keys, places = (firsts[c].to_numpy() for c in ("hash", "key", "place"))
        order, later = later_windows(hashes, keys, places)
        yield as_runs(keys[order][later], places[order][later])

    found = keyed.select("_key", "_text").mapInArrow(settle, "key long, place long, windows long, hash long")
    found = found.repartition(F.coalesce("hash", F.xxhash64("key", "place"))).mapInArrow(settle_all, "key long, place long, windows long")
    runs = found.groupBy(F.col("key").alias("_key")).agg(F.flatten(F.collect_list(F.array("place", "windows"))).alias("_runs"))

    @F.pandas_udf("kept binary, n_words long, n_removed long")
    def keep(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_words(t, r, window_words) for t, r in zip(texts, runs)], columns=["kept", "n_words", "n_removed"])

    columns = [F.col("_kept.kept").cast("string").alias(c) if c == text else F.col(c) for c in docs.drop("n_words", "n_removed").columns]
    return keyed.join(runs, "_key", "left").withColumn("_kept", keep("_text", "_runs")).select(*columns, "_kept.n_words", "_kept.n_removed")
