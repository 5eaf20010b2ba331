"""Order MinHash against a plain version, and its behaviour under edits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.llm.order_minhash import likeness, order_minhash


def compared(spark, pairs):
    frame = spark.createDataFrame(list(pairs), "a string, b string")
    both = frame.select("a", "b", order_minhash(F.col("a")).alias("x"), order_minhash(F.col("b")).alias("y"))
    return [r.like for r in both.withColumn("like", likeness(F.col("x"), F.col("y"))).collect()]


def test_likeness_falls_with_edits_and_with_a_changed_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    text = [rng.choice(words) for _ in range(1200)]

    def edited(changes):
        copy = list(text)
        for i in rng.sample(range(len(copy)), changes):
            copy[i] = "x"
        return " ".join(copy)

    # The same k-mers but for three places, in another order.
    moved = " ".join(text[900:] + text[600:900] + text[300:600] + text[:300])
    other = " ".join(rng.choice(words) for _ in range(1200))
    same, few, many, turned, none = compared(spark, [(" ".join(text), t) for t in ("\n".join(text), edited(20), edited(300), moved, other)])
    assert same == 1 and 0.7 < few < 1 and 0 < many < few - 0.2 and none < 0.05
    assert turned < 0.5


def test_short_texts_follow_a_changed_order_too(spark):
    rng = random.Random(3)
    for size in (30, 60, 130):
        texts = [[f"w{rng.randrange(100_000)}" for _ in range(size)] for _ in range(40)]
        swapped = compared(spark, [(" ".join(t), " ".join(t[size // 2 :] + t[: size // 2])) for t in texts])
        # Two k-mers keep their order if they come from the same half, about every other time.
        assert 0.35 < sum(swapped) / len(swapped) < 0.55


def test_repeated_kmers_are_numbered(spark):
    once, often = "a b c d", "a b c d " * 40
    assert compared(spark, [(often, often), (once, often), (often, often + "a b c d " * 40)])[0] == 1
    assert max(compared(spark, [(once, often), (often, "a b c d " * 80)])) < 1


def test_odd_texts(spark):
    found = compared(spark, [(None, ""), ("", " \n"), ("a", "a"), ("a", "b"), ("a", None), ("é " * 60_000, "é " * 60_000)])
    assert found == [1, 1, 1, 0, 0, 1]
