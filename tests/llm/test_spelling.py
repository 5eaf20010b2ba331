"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, letters, least, times):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= letters)
    n = {w: c for w, c in n.items() if c >= least}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= times * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def invented_texts(rng):
    """Made-up texts of made-up words, some misspelt several times over."""
    words = ["".join(rng.choice("abeéÉst") for _ in range(rng.randint(2, 14))) for _ in range(40)] + ["a" * 30, "ÿ" * 9]
    for _ in range(400):
        word = rng.choice(words[: rng.randint(1, len(words))])
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "ß"]) + word[at + rng.randint(0, 1) :]
        yield rng.choice(["{}", "{}, {}!", "x {}1{}\n"]).replace("{}", rng.choice([word, word.upper(), word])) * rng.choice([1, 2, 30])


@pytest.mark.parametrize("most_together", [1 << 14, 6])
def test_matches_comparing_all_words(spark, documents, monkeypatch, most_together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", most_together)
    texts = [None, "", "Übermaß Übermaß übermaß", *invented_texts(random.Random(5))]
    for letters in (2, 7):
        found = spelling.spelling_variants(documents(list(enumerate(texts))).repartition(3), letters, 2, 3).collect()
        assert len(found) == len({r.word for r in found}) > 20
        assert {tuple(r) for r in found} == plain_variants(texts, letters, 2, 3)


def test_no_rows_and_one_endless_word(spark, documents):
    assert spelling.spelling_variants(documents([])).count() == 0
    long = "ab" * 50_000
    found = spelling.spelling_variants(documents([(1, f"{long} {long} {long}"), (2, f"{long}c {long}c")]), times=1).collect()
    assert {(r.word[-3:], r.root == long, r.n, r.n_near) for r in found} == {("bab", True, 3, 1), ("abc", True, 2, 1)}
