"""Score texts with a hierarchical Pitman-Yor language model of letters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_groups, summed
from tidemark.session import saved, ship_package

END = b"\n"
DEPTH = 5  # bytes of context
DISCOUNT, STRENGTH = 0.65, 0.5
BURN_IN, SAMPLES = 2, 4
GROUP_BYTES = 2 << 20


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z lowered, then the end of the text."""
    return [*(text or b"").lower().split(), END]


def token_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def letter_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text behind its ``DEPTH`` preceding bytes, as one number, and where
    each text starts. Words are parted by a space; before a text there are only ends."""
    lines = [b" ".join(t[:-1]) + END for t in texts]
    padding = END * DEPTH
    letters = np.frombuffer(padding + padding.join(lines), np.uint8).astype(np.int64)
    size = len(letters) - DEPTH
    grams = letters[:size].copy()
    for after in range(1, DEPTH + 1):
        grams <<= 8
        grams |= letters[after : after + size]
    lengths = np.array([len(x) for x in lines])
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    return np.concatenate([grams[s : s + n] for s, n in zip(starts, lengths)]), np.cumsum(lengths) - lengths


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (kind 0) and letter grams (kind 1), merged within the partition."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

    def merged(kind: int) -> pa.RecordBatch:
        keys, counts = (np.concatenate(x) for x in zip(*held[kind]))
        held[kind] = []
        keys, counts = summed(keys, counts)
        return pa.RecordBatch.from_pydict({"kind": np.full(len(keys), kind, np.int32), "key": keys, "n": counts})

    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in in_groups([t or b"" for t in texts], GROUP_BYTES):
            split = [tokens(t) for t in texts[a:b]]
            held[0].append(summed(token_keys([w for t in split for w in t])))
            held[1].append(summed(letter_grams(split)[0]))
            for kind in held:
                if sum(len(k) for k, _ in held[kind]) > 4_000_000:
                    yield merged(kind)
    for kind in held:
        if held[kind]:
            yield merged(kind)


def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter grams of the texts, merged within the partition, with a count of 0."""
    held: list[np.ndarray] = []

    def merged() -> pa.RecordBatch:
        keys = np.unique(np.concatenate(held))
        held.clear()
        return pa.RecordBatch.from_pydict({"key": keys, "n": np.zeros(len(keys), np.int64)})

    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in in_groups([t or b"" for t in texts], GROUP_BYTES):
            held.append(summed(letter_grams([tokens(t) for t in texts[a:b]])[0])[0])
            if sum(map(len, held)) > 4_000_000:
                yield merged()
    if held:
        yield merged()


def seat(customers: np.ndarray, parent: np.ndarray, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables each dish's customers occupy, one dish per element.

    ``parent`` is the dish's chance in the parent restaurant, ``tables`` the number of tables
    in the dish's restaurant. Customers come in one by one at first and then in growing
    parties, which see the same chance of a new table.
    """
    own, active, seated = np.minimum(customers, 1), np.flatnonzero(customers > 1), 1
    while len(active):
        party = np.minimum(max(1, seated // 4), customers[active] - seated)
        fresh = (STRENGTH + DISCOUNT * tables[active]) * parent[active]
        own[active] += rng.binomial(party, fresh / (seated - DISCOUNT * own[active] + fresh))
        seated += max(1, seated // 4)
        active = active[customers[active] > seated]
    return own


def places_in(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number is among the sorted keys; ``len(keys)`` if it is not."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, -1)[at] == wanted, at, len(keys))


def sampled_chances(grams: np.ndarray, counts: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """Chance of each gram's last byte given its context, averaged over Gibbs-sampled seatings.

    Every context of 2 to ``DEPTH`` bytes is a restaurant. It shares a parent, the context
    without its oldest byte, with its siblings, and each of its tables is a customer there.
    ``first`` holds the chance of each byte after each single byte, the parent of the
    shortest contexts. Whole context trees are needed; grams with a count of 0 are not
    seated, only asked for.
    """
    rng, levels, asked = np.random.default_rng(seed), [], []
    keys = grams[counts > 0]
    for depth in range(DEPTH, 1, -1):
        mask = (1 << 8 * (depth + 1)) - 1
        keys, up = np.unique(keys & mask, return_inverse=True)
        contexts, room = np.unique(keys >> 8, return_inverse=True)
        levels.append((keys, up, room))
        asked.append((places_in(keys, grams & mask), places_in(contexts, (grams & mask) >> 8)))
    customers = [np.bincount(levels[0][1], counts[counts > 0]).astype(np.int64)]
    for keys, up, _ in levels[1:]:
        customers.append(np.bincount(up).astype(np.int64))
    tables = [np.minimum(c, 1) for c in customers]
    mean = np.zeros(len(grams))
    for sweep in range(BURN_IN + SAMPLES):
        chances = [first[levels[-1][0] >> 8 & 255, levels[-1][0] & 255]]
        for level in range(len(levels) - 1, 0, -1):
            room = levels[level][2]
            total, laid = np.bincount(room, customers[level]), np.bincount(room, tables[level])
            own = customers[level] - DISCOUNT * tables[level] + (STRENGTH + DISCOUNT * laid[room]) * chances[0]
            chances.insert(0, (own / (STRENGTH + total[room]))[levels[level][1]])
        for level, (_, _, room) in enumerate(levels):
            if level:
                customers[level] = np.bincount(levels[level][1], tables[level - 1]).astype(np.int64)
            tables[level] = seat(customers[level], chances[level], np.bincount(room, tables[level])[room], rng)
        if sweep >= BURN_IN:
            chance = first[grams >> 8 & 255, grams & 255]
            for level in range(len(levels) - 1, -1, -1):
                (entry, context), room = asked[level], levels[level][2]
                own = np.append(customers[level] - DISCOUNT * tables[level], 0)[entry]
                total, laid = (np.append(np.bincount(room, x[level]), 0)[context] for x in (customers, tables))
                chance = (own + (STRENGTH + DISCOUNT * laid) * chance) / (STRENGTH + total)
            mean += chance / SAMPLES
    return mean


def letter_chances(counted: DataFrame, asked: DataFrame) -> DataFrame:
    """Log-probability ``score`` of every gram's last byte given its context: (key, n, score).

    Learned from the ``counted`` grams (key, n), for these and the ``asked`` ones (key, and n
    of 0). The trees of contexts that end in the same two bytes are independent given the
    chances after a single byte, so they are sampled in parallel, each context by itself.
    """
    spark = counted.sparkSession
    pairs = counted.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16)
    counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    rows = counts.reshape(256, 256)
    single = rows.sum(axis=0) + 0.1
    shared = spark.sparkContext.broadcast((rows + single / single.sum()) / (rows.sum(axis=1, keepdims=True) + 1))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        if len(table):
            keys, n = summed(table["key"].to_numpy(), table["n"].to_numpy())
            chances = sampled_chances(keys, n, shared.value, int(keys.min() & 0xFFFFFFFF))
            yield from pa.table({"key": keys, "n": n, "score": np.log10(chances)}).to_batches(1 << 16)

    tree = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    return counted.select("key", "n").union(asked.select("key", "n")).repartition(tree).mapInArrow(sampled, "key long, n long, score double")


def most_frequent(counted: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the rows with the greatest ``n``, ``most`` at the most."""
    sizes = sorted(((r["n"], r["count"]) for r in counted.groupBy("n").count().collect()), reverse=True)
    kept = np.cumsum([c for _, c in sizes]) <= most
    least = min((n for (n, _), k in zip(sizes, kept) if k), default=None)
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    table = counted.where(F.col("n") >= least).select("key", F.col(value).alias("value")).toArrow()
    order = np.argsort(table["key"].to_numpy())
    return table["key"].to_numpy()[order], table["value"].to_numpy()[order].astype(float)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", broadcast_tokens: int = 1 << 20, broadcast_grams: int = 1 << 21) -> DataFrame:
    """``docs`` without its text but with the scores of its whole texts, learned from ``training``.

    Adds ``n_tokens`` and ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score``, the log10 probability under smoothed token frequencies, and ``score``,
    under the letter model: the product over all letters, so words never seen have a chance
    too. Tokens are words with A-Z lowered and one end per text. Existing columns of these
    names are replaced. A null text is empty. With nothing to learn from, all bytes are
    equally likely. Perplexity is ``10 ** (-sum(score) / sum(n_tokens))``.

    The most frequent tokens and letter grams are looked up in broadcast tables of
    ``broadcast_tokens`` and ``broadcast_grams`` rows at most, all others by a join, so the
    vocabulary and the contexts may grow without a limit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counted = training.select(F.col(text).cast("binary").alias("text")).mapInArrow(count_tokens, "kind int, key long, n long")
    counts = saved(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.where("kind = 0")
    n_train, n_types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = np.log10(n_train + 0.1 * (n_types + 1))
    asked = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(distinct_grams, "key long, n long")
    grams = saved(letter_chances(counts.where("kind = 1"), asked))
    shared = spark.sparkContext.broadcast((*most_frequent(words, "n", broadcast_tokens), *most_frequent(grams, "score", broadcast_grams)))

    @F.pandas_udf("n_tokens long, found long, base double, score double, rare array<long>, rare_grams array<long>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        keys, known, gram_keys, gram_scores = shared.value
        rows = []
        for a, b in in_groups([t or b"" for t in texts], GROUP_BYTES):
            split = [tokens(t) for t in texts.iloc[a:b]]
            lengths = np.array([len(t) for t in split])
            starts = np.cumsum(lengths) - lengths
            wanted = token_keys([w for t in split for w in t])
            at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            found = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            base = np.where(found, np.log10((known[at] if len(keys) else 0) + 0.1), 0.0)
            grams, letters = letter_grams(split)
            distinct, back = np.unique(grams, return_inverse=True)
            places = places_in(gram_keys, distinct)
            score = np.add.reduceat(np.append(gram_scores, 0.0)[places][back], letters)
            missing = (places == len(gram_keys))[back]
            rare_grams = [g[m] for g, m in zip(np.split(grams, letters[1:]), np.split(missing, letters[1:]))]
            hits, sums = np.add.reduceat(found.astype(np.int64), starts), np.add.reduceat(base, starts)
            rare = [wanted[s : s + n][~found[s : s + n]] for s, n in zip(starts, lengths)]
            rows += zip(lengths, hits, sums, score, rare, rare_grams)
        return pd.DataFrame(rows, columns=["n_tokens", "found", "base", "score", "rare", "rare_grams"])

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.drop(*added).columns if c != text]
    given = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("doc"), scores(F.col(text).cast("binary")).alias("s"))
    scored = saved(given.select("doc", "s.*", F.monotonically_increasing_id().alias("row")))
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("sum"))
    others_scored = scored.select("row", F.explode("rare_grams").alias("key")).join(grams.select("key", F.col("score").alias("log")), "key")
    others_scored = others_scored.groupBy("row").agg(F.sum("log").alias("logs"))
    return scored.join(rare, "row", "left").join(others_scored, "row", "left").select(
        *[F.col("doc").getField(c).alias(c) for c in others],
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * float(size)).alias("base_score"),
        (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"),
    )
