"""Group spelling variants: words one edit apart, found by blocks of letter counts."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_cells, whole_groups
from tidemark.session import saved, ship_package

LETTER = "[A-Za-zÀ-ÿ]"
#: A word is cut into so many parts; one edit leaves all of them but one as they are.
PARTS = 3
#: Letters are counted modulo 32, which never makes two words look further apart.
COUNTED = 32
MOST_TOGETHER = 1 << 14
TILE, ACROSS, ROWS = 128, 4096, 1 << 16


def letter_counts(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """How often each word has each letter: one row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COUNTED
    cells = np.repeat(np.arange(len(words)) * COUNTED, lengths) + letters
    return np.bincount(cells, minlength=len(words) * COUNTED).reshape(-1, COUNTED).astype(np.float64)


def close_pairs(counts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows i < j < ends[i] whose letter counts have a squared distance of two at most.

    The distances of a block of rows to another come from the product of the two blocks. An
    inserted or deleted letter makes the distance 1, a replaced one 2 at most.
    """
    squares = (counts * counts).sum(axis=1)
    for top in range(0, len(counts), TILE):
        some = slice(top, top + TILE)
        rows = np.arange(top, min(top + TILE, len(counts)))[:, None]
        for left in range(top, ends[rows[-1, 0]], ACROSS):
            others = slice(left, min(left + ACROSS, ends[rows[-1, 0]]))
            near = squares[some, None] + squares[others] - 2 * (counts[some] @ counts[others].T) <= 2
            columns = np.arange(others.start, others.stop)
            i, j = np.nonzero(near & (columns > rows) & (columns < ends[some, None]))
            yield i + top, j + left


def place_of_edit(a: str, b: str) -> int | None:
    """Where the only inserted, deleted or replaced letter is; None if there is more than one."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return at if a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :] else None


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """(word, near, n) for every two of the distinct ``words`` (word, n) one edit apart, both ways.

    Words of adjacent lengths meet if they agree outside of one part, so each pair meets once
    in the part that holds its edit.
    """
    def part(letters, i: int):
        start, end = F.floor(letters * i / PARTS).cast("int"), F.floor(letters * (i + 1) / PARTS).cast("int")
        rest = F.substring(F.col("word"), F.col("letters") - letters + end + 1, F.col("letters"))
        same = F.xxhash64(letters, F.lit(i), F.substring("word", F.lit(1), start), rest)
        return F.struct(same.alias("same"), letters.alias("shorter"), F.lit(i).alias("part"))

    sized = words.withColumn("letters", F.length("word"))
    parts = F.array(*[part(F.col("letters") - less, i) for less in (0, 1) for i in range(PARTS)])
    dealt = sized.select("word", "n", F.inline(parts)).where(F.col("shorter") >= min_letters)
    dealt = in_cells(dealt, ["same"], F.col("word"), MOST_TOGETHER)
    group = ["same", "cell", "shorter", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, group, ROWS):
            text, n = table["word"].to_pylist(), table["n"].to_numpy()
            length = np.array([len(w) for w in text])
            shorter, part, block = (table[c].to_numpy() for c in ("shorter", "part", "block"))
            mixed = np.array([len(set(c.split())) > 1 for c in table["cell"].to_pylist()])
            found = []
            for i, j in close_pairs(letter_counts(text, length), ends):
                may = (np.minimum(length[i], length[j]) == shorter[i]) & ((block[i] != block[j]) | ~mixed[i])
                for a, b in zip(i[may].tolist(), j[may].tolist()):
                    at = place_of_edit(text[a], text[b])
                    if at is not None and part[a] == min(((at + 1) * PARTS - 1) // shorter[a], PARTS - 1):
                        found.append((a, b))
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            one, two = np.r_[a, b], np.r_[b, a]
            yield pa.RecordBatch.from_pydict({"word": table["word"].combine_chunks().take(one), "near": table["word"].combine_chunks().take(two), "n": n[two]})

    return dealt.repartition("same", "cell").sortWithinPartitions(*group).mapInArrow(search, "word string, near string, n long")


def spelling_variants(
    docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10, text: str = "text"
) -> DataFrame:
    """Every word of the corpus with the more common word that it may be a variant of.

    Words are whole runs of Latin letters (A-Z is lowered, accented letters stay as they are)
    with ``min_letters`` letters that occur ``min_count`` times or more. Words are near if one
    letter is inserted, deleted or replaced. The form of a word is its most frequent near word
    (of equal ones the first by code point) if that occurs ``times`` as often, else null; its
    root is what forms lead to in the end, or the word itself.

    Returns word, form, root, n, n_near (number of near words) and form_n (n of the form).
    Null texts have no words. Only word counts are moved, never texts.
    """
    ship_package(docs.sparkSession)
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))).alias("run"))
    lowered = runs.select(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
    words = saved(lowered.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    near = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= times * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ))
    # Forms are ever more frequent, so the few steps to the last one double in length each time.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
