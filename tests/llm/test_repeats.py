"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.repeats import remove_repeats


def plain_removal(rows, length):
    """Kept words per key: a word goes if a window over it starts earlier in the corpus."""
    seen, kept = set(), {}
    for key, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        kept[key] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)
    return kept


@pytest.mark.parametrize("length", [3, 20])
def test_matches_a_plain_search(spark, documents, length):
    rng = random.Random(length)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([5, 21, 60]))] for _ in range(25)]
    texts = [None, "", "one", "x " * 100, "p q r " * 30]
    for _ in range(200):
        parts = [w for _ in range(rng.randint(1, 5)) for w in (rng.choice(passages) if rng.random() < 0.6 else [str(rng.random())] * 3)]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts += rng.sample(texts, 30)
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    found = remove_repeats(documents(rows).repartition(7), length).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == plain_removal(rows, length)


def test_null_and_repeated_keys_and_no_rows(spark, documents):
    text, other = " ".join(map(str, range(30))), " ".join(map(str, range(50, 80)))
    rows = [(1, text), (1, text), (1, other), (None, text), (None, "a b")]
    found = sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in remove_repeats(documents(rows)).collect())
    assert found == [(1, 30, 0), (1, 30, 0), (1, 30, 0), (9, 2, 0), (9, 30, 30)]
    assert remove_repeats(documents([])).count() == 0
