"""Identify the language of texts: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_groups
from tidemark.session import ship_package

UNDETERMINED = "und"
# Families of languages by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
BINS = 4096
GROUP_BYTES = 1 << 18
# Bytes below 128 that are not letters become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_bins(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, one after another, and where each text starts.

    Trigrams of white space only have the bin ``BINS``, which no model weighs.
    """
    cleaned = [b" %b  " % t.lower().encode("utf-8", "replace").translate(LETTERS) for t in texts]
    letters = np.frombuffer(b"".join(cleaned) + b"  ", np.uint8).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    bins = (trigrams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    bins[trigrams == 0x202020] = BINS
    return bins, np.cumsum([0, *map(len, cleaned)])[:-1]


def trigram_counts(text: str) -> bytes:
    """The bins that a text has and how often, as pairs of 32-bit numbers."""
    counts = np.bincount(trigram_bins([text])[0], minlength=BINS + 1)[:BINS]
    present = np.flatnonzero(counts)
    return np.stack([present, counts[present]], axis=1).astype(np.uint32).tobytes()


def shares_of(counts: Iterable[bytes], size: int) -> np.ndarray:
    """Share of each bin among the trigrams of each text, from ``trigram_counts``."""
    shares = np.zeros((size, BINS), np.float32)
    for row, pairs in zip(shares, counts):
        present, n = np.frombuffer(pairs, np.uint32).reshape(-1, 2).T
        row[present] = n / max(1, n.sum())
    return shares


def fit_svm(shares: np.ndarray, positive: np.ndarray, epochs: int = 60, penalty: float = 1e-3) -> np.ndarray:
    """Weights per bin, then the intercept, of a linear support vector machine.

    Bins are standardised for training and both classes weigh the same; the returned weights
    apply to plain shares.
    """
    mean = shares.mean(axis=0)
    spread = np.sqrt(np.maximum(0, np.einsum("ij,ij->j", shares, shares) / len(shares) - mean * mean)) + np.float32(1e-4)
    x = np.ones((len(shares), BINS + 1), np.float32)
    np.subtract(shares, mean, out=x[:, :BINS])
    x[:, :BINS] /= spread * np.float32(np.sqrt(BINS))
    y = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(y)
    rng, weights, mean_weights, step = np.random.default_rng(0), np.zeros(BINS + 1), np.zeros(BINS + 1), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), len(y) // 64 + 1):
            step += 1
            inside = batch[y[batch] * (x[batch] @ weights) < 1]
            gradient = penalty * weights - (balance[inside] * y[inside]) @ x[inside] / max(1, len(batch))
            weights -= gradient / (penalty * (step + 100))
            mean_weights += (weights - mean_weights) / step
    plain = mean_weights[:BINS] / spread / np.sqrt(BINS)
    return np.append(plain, mean_weights[BINS] - plain @ mean)


@dataclass
class LanguageModel:
    """One machine per family against all others, one per pair of languages of a family."""

    families: list[list[str]]
    machines: np.ndarray
    pairs: list[tuple[str, str]]

    @classmethod
    def fit(cls, shares: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        members: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            members.setdefault(family_of.get(lang, lang), []).append(lang)
        families = list(members.values())
        pairs = [p for family in families for p in combinations(family, 2)]
        machines = [fit_svm(shares, np.isin(langs, family)) for family in families]
        for a, b in pairs:
            either = (langs == a) | (langs == b)
            machines.append(fit_svm(shares[either], langs[either] == a))
        return cls(families, np.array(machines).reshape(-1, BINS + 1), pairs)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text; the score is the chance, by the logistic of the
        margins, of its family times that of the language within the family."""
        if not self.families:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bins, starts = trigram_bins(texts)
        counts = np.maximum(1, np.add.reduceat(bins != BINS, starts, dtype=np.int64))
        weights = np.hstack([self.machines[:, :BINS], np.zeros((len(self.machines), 1))])
        sums = np.array([np.add.reduceat(w[bins], starts) for w in weights]) / counts
        chance = 1 / (1 + np.exp(-2 * np.clip(sums + self.machines[:, BINS:], -30, 30)))
        of_pair = dict(zip(self.pairs, chance[len(self.families) :]))
        best = np.argmax(chance[: len(self.families)], axis=0)
        found = []
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0))
                continue
            family = self.families[best[i]]
            won = {
                a: [of_pair[a, b][i] if a < b else 1 - of_pair[b, a][i] for b in family if b != a] for a in family
            }
            lang = max(family, key=lambda a: (sum(p > 0.5 for p in won[a]), sum(won[a])))
            found.append((lang, float(chance[best[i], i] * min(won[lang], default=1.0))))
        return found


def fit_languages(labelled: DataFrame, sample: int = 4000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``sample`` labelled rows, as many of each language as there are.

    The sample is drawn by the hash of the text, so it does not depend on the order of rows.
    Whole texts are used. Rows without text or language teach nothing.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BINS + 1)), [])
    parts = 1 << 30
    shares_kept = [x for n, c in sizes.items() for x in (F.lit(n), F.lit(min(parts, parts * sample // (len(sizes) * c))))]
    drawn = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(parts)) < F.element_at(F.create_map(*shares_kept), F.col("lang")))

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(trigram_counts)

    found = drawn.select("lang", counts("text").alias("counts")).toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    return LanguageModel.fit(shares_of((c.as_py() for c in found["counts"]), len(found)), np.array(found["lang"].to_pylist(), dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    A text that is null or has no letter is undetermined, ``und``, with score 0. Existing
    columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        found = [x for a, b in in_groups(texts, GROUP_BYTES) for x in shared.value.predict(texts[a:b])]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", predict(text)).select(*docs.columns, "_found.*")
