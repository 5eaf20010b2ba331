"""Source mixing: targets against plain resharing, and what is taken of each source."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidemark.llm.mixing import mix_sources, repeat_copies

SCHEMA = "doc_id long, text string, source string, copies string"


def plain_targets(sizes: dict, weights, volume: float, most: int) -> dict:
    """Share by weight; whoever exceeds ``most`` times its size stops, and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = volume * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= most * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: most * sizes[s] for s in over}
        left, open_ = left - sum(targets[s] for s in over), open_ - over
    return targets


@pytest.mark.parametrize("weights, volume", [((5, 2, 1), 1.5), ((1, 9), 0.4), ((1,), 3.0)])
def test_targets_and_words_taken(spark, weights, volume):
    rng = random.Random(1)
    names = [None, "", "é", "b", "a", "big"]
    rows = [(i, "w " * rng.randint(0, 90), names[min(5, int(rng.paretovariate(0.3)) - 1)], "x") for i in range(5000)]
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), weights, volume).collect()
    expected, taken = plain_targets(sizes, weights, volume, 2), defaultdict(int)
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 2 for r in mixed)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - t) <= 180 + 0.01 * t for s, t in expected.items())


def test_copies_repeat_and_reruns_agree(spark):
    rows = [(1, "a b", "s", "x"), (1, "a b", "s", "x"), (2, None, None, None), (None, "c", "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")
    mixed = mix_sources(docs, volume=2.0)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs.repartition(3), volume=2.0).collect()))
    assert sorted(r.doc_id or 0 for r in repeat_copies(mixed).collect()) == [0, 0, 1, 1, 1, 1]
    assert repeat_copies(mix_sources(docs.limit(0))).count() == 0
