"""Groups by shared shingles against a comparison of every two documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import shingle_sets
from tidemark.llm.shingle_sets import estimated_similarity, minima, packed, shingle_groups


def plain_groups(rows, words, percent):
    """{key: (set size, component)} by comparing all sets."""
    sets = []
    for key, text in rows:
        w = (text or "").encode().lower().split()
        sets.append((key, {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()))
    component = {key: key for key, _ in sets}
    for i, (a, one) in enumerate(sets):
        for b, other in sets[:i]:
            if one and 100 * len(one & other) >= percent * len(one | other) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {key: (len(s), component[key]) for key, s in sets}


def family(rng, size, words, changes):
    """Made-up copies of one text, each with up to so many words replaced."""
    base = [str(rng.randrange(500)) for _ in range(words)]
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(words)] = str(rng.random())
        yield " ".join(copy)


@pytest.mark.parametrize("most", [(1 << 14, 1 << 22), (20, 2000)])
def test_matches_comparing_all_documents(spark, documents, monkeypatch, most):
    monkeypatch.setattr(shingle_sets, "MOST_TOGETHER", most[0])
    monkeypatch.setattr(shingle_sets, "MOST_SHINGLES", most[1])
    rng = random.Random(8)
    texts = [None, "", " \n", None, "one", "ONE", "One two", "a b c d e", "a b c d e f"]
    for size, words, changes in [(60, 300, 12), (40, 100, 3), (2, 2000, 30), (2, 40, 1), (30, 12, 1)]:
        texts += family(rng, size, words, changes)
    texts += rng.sample(texts, 20)
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    found = shingle_groups(documents(rows).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows, 5, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_estimates_are_close():
    rng = np.random.default_rng(3)
    for shared in (0, 500, 850, 990):
        errors = []
        for _ in range(200):
            values = rng.integers(0, 1 << 63, 2000 - shared, np.uint64)
            a, b = packed(minima(values[:1000])), packed(minima(values[-1000:]))
            errors.append(float(estimated_similarity(a, b[None])[0]) - shared / (2000 - shared))
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045


def test_null_and_repeated_keys_and_no_rows(spark, documents):
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (7, text), (7, "other"), (3, text + " x"), (None, "alone"), (9, None), (9, None)]
    found = [(r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in shingle_groups(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted(
        [(0, 36, 3, False), (7, 36, 3, False), (7, 1, 3, False), (3, 37, 3, True), (0, 1, None, True), (9, 0, 9, True), (9, 0, 9, True)], key=str
    )
    assert shingle_groups(documents([])).count() == 0
