"""Find benchmark items in documents, paraphrases included, by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import extreme
from tidemark.llm.text import in_groups, summed
from tidemark.session import ship_package

FEATURES = 1 << 15
DIMENSIONS = 128
STEP_WORDS = 32  # passages are runs of one and of two steps
UNIT_WORDS = 4  # shorter passages, of two and of four units, are for items of up to twice their length
RUN_WORDS, RUNS_PER_ANCHOR = 4, 8
RUN_FACTOR = 0x1E3779B97F4A7C15
PASSAGES_AT_ONCE, CELLS_AT_ONCE = 2048, 1 << 22  # steps, and pairs of a step and an item
WORD_BINS = 1 << 11
ITEMS_PER_BLOCK = 20_000
GROUP_BYTES = 1 << 20
MIN_COSINE, MIN_COVERED, MIN_ANSWER = 0.5, 0.7, 0.6
LEAKS = "array<struct<item_id:long,cosine:double,covered:double>>"
# ASCII signs other than letters and digits part words, so punctuation makes no difference.
SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(SIGNS).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def feature_ids(words: list[bytes]) -> np.ndarray:
    return word_hashes(words) & FEATURES - 1


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    runs = hashes[: max(0, len(hashes) - size + 1)]
    for after in range(1, size):
        runs = runs * RUN_FACTOR + hashes[after : after + len(runs)]
    return runs


def split_steps(texts: list[str], step_words: int = STEP_WORDS) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, hashes of all words, and per step its start, its text and its number there."""
    split = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in split])
    steps = -(-sizes // step_words)
    text = np.repeat(np.arange(len(split)), steps)
    nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    return split, word_hashes([w for t in split for w in t]), (np.cumsum(sizes) - sizes)[text] + nth * step_words, text, nth


def sums_from(starts: np.ndarray, rows: np.ndarray, index: np.ndarray, most: int) -> np.ndarray:
    """Sum of ``rows[index]`` from each start to the next, ``most`` rows at the most, a place at a time."""
    sizes = np.diff(np.r_[starts, len(index)])
    sums = rows[index[starts]]
    for place in range(1, most):
        whole = np.flatnonzero(sizes > place)
        sums[whole] += rows[index[starts[whole] + place]]
    return sums


def with_later(vectors: np.ndarray, text: np.ndarray, ahead: int) -> np.ndarray:
    """Each vector plus the one ``ahead`` places later if that is of the same text."""
    sums = vectors.copy()
    sums[:-ahead] += np.where((text[ahead:] == text[:-ahead])[:, None], vectors[ahead:], 0)
    return sums


def unit_length(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def common_words(wanted: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit per wanted word."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    every = left = (1 << len(wanted)) - 1
    for word in region:
        met = left & places.get(word, 0)
        left = (left + met | left - met) & every
    return len(wanted) - left.bit_count()


def covered(wanted: list[bytes], region: list[bytes]) -> float:
    """Largest share of ``wanted`` that a stretch of one and a half times its length keeps in order."""
    width = len(wanted) * 3 // 2 + 2
    starts = range(0, max(1, len(region) - width + len(wanted) // 4 + 1), max(1, len(wanted) // 4))
    return max(common_words(wanted, region[s : s + width]) for s in starts) / len(wanted)


def answer_of(text: str) -> list[bytes]:
    """An item's answer: its last sentence of three words or more, else all of it."""
    sentences = [words_of(s) for s in re.split(r"(?<=[.!?])\s+", text)]
    return next((s for s in reversed(sentences) if len(s) >= 3), words_of(text))


def anchors_of(items: list[list[bytes]], idf: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word runs that give items away: per run length the sorted hashes and their items.

    Of every ``RUNS_PER_ANCHOR`` neighbouring runs of an item the one with the rarest words
    is taken. So each item has an anchor, and a text that holds the item has it too.
    """
    found: dict[int, list[tuple[int, int]]] = {}
    for item, words in enumerate(items):
        size, hashes = min(RUN_WORDS, len(words)), word_hashes(words)
        runs = run_hashes(hashes, size)
        rarity = np.convolve(idf[hashes & FEATURES - 1], np.ones(size), "valid")
        for start in range(0, len(runs), RUNS_PER_ANCHOR):
            rarest = start + int(np.argmax(rarity[start : start + RUNS_PER_ANCHOR]))
            found.setdefault(size, []).append((int(runs[rarest]), item))
    return {size: tuple(np.array(sorted(set(pairs)), np.int64).T.copy()) for size, pairs in found.items()}


@dataclass
class LatentIndex:
    """Benchmark items as unit vectors of a latent space, with what confirms a match."""

    projection: np.ndarray
    vectors: np.ndarray
    ids: list[int]
    items: list[list[bytes]]
    answers: list[list[bytes]]
    anchors: dict[int, tuple[np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(w) for w in self.items], np.int64)
        self.word_bins = word_hashes([w for item in self.items for w in item]) & WORD_BINS - 1
        self.first_bins = np.cumsum(self.lengths) - self.lengths

    def anchored(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words where an item's anchor starts, and the items."""
        for size, (keys, items) in self.anchors.items():
            runs = run_hashes(hashes, size)
            places = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
            first, end = (np.searchsorted(keys, runs[places], side) for side in ("left", "right"))
            counts = end - first
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield np.repeat(places, counts), items[np.repeat(first, counts) + nth]

    def worth_comparing(self, bins: np.ndarray, starts: np.ndarray, step: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether enough of each item's words are around its step, in any order.

        ``bins`` are those of all words, ``starts`` where the steps begin. Words that share a bin
        count as one, so no item is left out that could be found.
        """
        if not len(step):
            return np.zeros(0, bool)
        around, low = -(-int(self.lengths.max()) // STEP_WORDS), int(step[0])
        first, end = max(0, low - around), min(len(starts), int(step[-1]) + around + 2)
        sizes = np.diff(np.r_[starts, len(bins)])[first:end]
        present = np.zeros((int(step[-1]) - low + 2 * around + 2, WORD_BINS), bool)
        present[np.repeat(np.arange(first, end) - low + around, sizes), bins[starts[first] : starts[first] + sizes.sum()]] = True
        near = extreme(present, 2 * around + 2, np.logical_or)
        n = self.lengths[item]
        begins = np.cumsum(n) - n
        wanted = self.word_bins[np.arange(n.sum()) + np.repeat(self.first_bins[item] - begins, n)]
        return np.add.reduceat(near[np.repeat(step - low, n), wanted], begins, dtype=np.int64) >= MIN_COVERED * n

    def leaks(self, texts: list[str]) -> list[list[tuple[int, float, float]]]:
        """Per text the items found in it: (id, cosine, share of the item's words in order)."""
        found: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        split, hashes, starts, unit_text, nth = split_steps(texts, UNIT_WORDS)
        if len(starts) and self.ids:
            units = sums_from(starts, self.projection, hashes & FEATURES - 1, UNIT_WORDS)
            begins = nth % (STEP_WORDS // UNIT_WORDS) == 0
            step_of, firsts = np.cumsum(begins) - 1, np.flatnonzero(begins)
            text, step_starts = unit_text[firsts], starts[firsts]
            first, bins = np.searchsorted(text, np.arange(len(texts))), hashes & WORD_BINS - 1
            single, pairs = sums_from(firsts, units, np.arange(len(units)), STEP_WORDS // UNIT_WORDS), with_later(units, unit_text, 1)
            steps, short_ones = (single, with_later(single, text, 1)), []
            for passages, of_units, stride in ((pairs, 2, 1), (with_later(pairs, unit_text, 2), 4, 2)):
                places = np.flatnonzero(nth % stride == 0)
                short_ones.append((passages, np.flatnonzero(self.lengths <= 2 * of_units * UNIT_WORDS), places, step_of[places]))
            anchored = [(np.searchsorted(step_starts, places, "right") - 1, items) for places, items in self.anchored(hashes)]
            at_once = min(PASSAGES_AT_ONCE, max(1, CELLS_AT_ONCE // len(self.ids)))
            # Steps are taken in parts, so memory depends neither on the texts nor on the items.
            for low in range(0, len(text), at_once):
                high = min(low + at_once, len(text))
                cosines = np.maximum(*(unit_length(passages[low:high]) @ self.vectors.T for passages in steps))
                for passages, short, places, of_step in short_ones:
                    part = slice(*np.searchsorted(of_step, (low, high)))
                    close = unit_length(passages[places[part]]) @ self.vectors[short].T
                    passage, item = np.nonzero(close >= MIN_COSINE)
                    np.maximum.at(cosines, (of_step[part][passage] - low, short[item]), close[passage, item])
                likely = cosines >= MIN_COSINE
                for step, items in anchored:
                    inside = (step >= low) & (step < high)
                    likely[step[inside] - low, items[inside]] = True
                step, item = np.nonzero(likely)
                may = self.worth_comparing(bins, step_starts, step + low, item)
                for step, item in zip(step[may].tolist(), item[may].tolist()):
                    of = text[low + step]
                    words, wanted, own = split[of], self.items[item], found[of]
                    at = (low + step - first[of]) * STEP_WORDS
                    region = words[max(0, at - len(wanted)) : at + 2 * STEP_WORDS + len(wanted)]
                    # No order of words can keep more of the item than the words that are there.
                    if sum(map(set(region).__contains__, wanted)) < MIN_COVERED * len(wanted):
                        continue
                    share = covered(wanted, region)
                    if share >= MIN_COVERED and covered(self.answers[item], region) >= MIN_ANSWER:
                        best = own.get(self.ids[item], (0.0, 0.0))
                        own[self.ids[item]] = (max(best[0], float(cosines[step, item])), max(best[1], share))
        return [[(i, *scores) for i, scores in sorted(f.items())] for f in found]


def passage_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse passage frequency of each feature over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in in_groups(texts, GROUP_BYTES):
                _, hashes, starts, _, _ = split_steps(texts[a:b])
                features = hashes & FEATURES - 1
                step = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(features)]))
                present, _ = summed(step * FEATURES + features)
                totals[:-1] += np.bincount(present & FEATURES - 1, minlength=FEATURES)
                totals[-1] += len(starts)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES + 1), "n": totals})

    counted = docs.select(text).mapInArrow(count, "feature long, n long")
    table = counted.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(FEATURES + 1)
    totals[table["feature"].to_numpy()] = table["n"].to_numpy()
    return np.log((1 + totals[-1]) / (1 + totals[:-1])).astype(np.float32) + np.float32(0.01)


def latent_space(items: DataFrame, idf: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Main directions of the items' TF-IDF vectors by a randomised singular value decomposition.

    A random block of directions is multiplied by the matrix and its transpose, part by
    part on the executors, and made orthogonal again on the driver, ``rounds`` times.
    """
    spark = items.sparkSession
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS), np.float32))[0]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((idf, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, directions = shared.value
            product = np.zeros((FEATURES, DIMENSIONS), np.float32)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    ids, n = np.unique(feature_ids(words_of(text)), return_counts=True)
                    row = n * weights[ids]
                    row /= np.linalg.norm(row) + 1e-9
                    product[ids] += np.outer(row, row @ directions[ids])
            rows = np.flatnonzero(product.any(axis=1))
            yield pa.RecordBatch.from_pydict({"feature": rows, "row": [product[r].tobytes() for r in rows]})

        total = np.random.default_rng(1).standard_normal((FEATURES, DIMENSIONS), np.float32) * np.float32(1e-6)
        for part in items.select("text").coalesce(8).mapInArrow(multiply, "feature long, row binary").toLocalIterator():
            total[part["feature"]] += np.frombuffer(part["row"], np.float32)
        basis = np.linalg.qr(total)[0]
        shared.destroy()
    return basis


def searcher(shared: Broadcast[LatentIndex]):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        found = [x for a, b in in_groups(texts, GROUP_BYTES) for x in shared.value.leaks(texts[a:b])]
        return pd.Series([[{"item_id": i, "cosine": c, "covered": s} for i, c, s in x] for x in found], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that a document holds, (item_id, cosine, covered).

    ``benchmark`` has item_id and text. Passages of every whole document are compared with
    all items in a latent space. Close ones, and all that share a rare run of words with an
    item, are confirmed if they keep most of the item's words in order, and of its answer,
    the last sentence. So every exact copy and paraphrases are found, and common words in
    another order are not. Words are compared without case and punctuation.

    Items are searched in blocks of ``ITEMS_PER_BLOCK``, so the model that tasks hold is
    bounded. Null and empty texts and items match nothing, an item without an id counts as
    -1, repeated items are found once per id, and an existing column ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), "text").where("text is not null").distinct()
    blocks = items.count() // ITEMS_PER_BLOCK + 1
    idf = passage_frequencies(docs, text)
    leaks = F.array().cast(LEAKS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        projection = latent_space(part, idf) * idf[:, None]
        rows = [r for r in part.orderBy("item_id", "text").collect() if words_of(r["text"])]
        wanted = [words_of(r["text"]) for r in rows]
        vectors = np.array([projection[feature_ids(w)].sum(axis=0) for w in wanted], np.float32).reshape(-1, DIMENSIONS)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        index = LatentIndex(projection, vectors, [r["item_id"] for r in rows], wanted, [answer_of(r["text"]) for r in rows], anchors_of(wanted, idf))
        shared = spark.sparkContext.broadcast(index)

        leaks = F.concat(leaks, searcher(shared)(F.col(text)))
    return docs.drop("leaks").withColumn("leaks", leaks)
