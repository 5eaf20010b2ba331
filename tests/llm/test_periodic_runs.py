"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import periodic_runs
from tidemark.llm.periodic_runs import find_runs


def plain_runs(words, repeats, least):
    """{(start, length): smallest period} over all stretches that no neighbour continues."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def invented_texts(rng):
    """Made-up texts with repeats inside repeats, cut anywhere, over few different words."""
    for _ in range(150):
        words = []
        while len(words) < rng.choice([3, 40, 300]):
            unit = [rng.choice("abc") + "x" * rng.randrange(2) for _ in range(rng.choice([1, 1, 2, 3, 7, 20, 45]))]
            if rng.random() < 0.3:
                unit = unit * 4 + [rng.choice("abc")]
            part = unit * rng.randint(1, 9)
            words += part[: rng.randint(1, len(part))]
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2)])
def test_matches_a_plain_search(spark, documents, repeats, least):
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "é " * 2000, *invented_texts(random.Random(repeats))]
    found = find_runs(documents(list(enumerate(texts))).repartition(3), repeats, least).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words, repeats, least)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        repeated = {i for s, p, n in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row.n_words == len(words) and row.text == texts[row.doc_id]


def test_pairs_of_places_in_many_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS", 50)
    texts = [t.encode().split() for t in invented_texts(random.Random(9))]
    runs = np.stack(periodic_runs.runs_of_words(texts, 3, 4)).T.tolist()
    assert runs == [[i, s, n, p] for i, words in enumerate(texts) for s, p, n in plain_runs(words, 3, 4)]


def test_a_long_text_and_clashing_columns(spark):
    words = [str(i % 70_001) for i in range(300_000)]
    docs = spark.createDataFrame([(" ".join(words), 1, "x")], "text string, runs int, found string")
    row = find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 70_001)] and row.found == "x"
    assert row.collapsed == " ".join(words[:70_001])
    assert find_runs(docs.limit(0)).count() == 0
