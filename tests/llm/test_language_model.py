"""The letter model: proper distributions, exact token frequencies, held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tidemark.llm.language_model import DEPTH, count_tokens, letter_chances, letter_grams, score_texts, tokens


PARTS = [c + v for c in "bdlnst" for v in ("a", "o", "ur")]
MOST_PARTS, MOST_WORDS = 5, 60


def invented_texts(count: int, seed: int) -> list[str]:
    """Words of up to five syllables, so that new texts have many words of their own."""
    rng = random.Random(seed)
    lengths = [[rng.randint(1, MOST_PARTS) for _ in range(rng.randint(1, MOST_WORDS))] for _ in range(count)]
    return [" ".join("".join(rng.choices(PARTS, k=n)) for n in text) for text in lengths]


def true_score(text: str) -> float:
    """Log-probability of a text under the rule that invents them."""
    words = text.split()
    syllables = sum(len(w.replace("ur", "u")) // 2 for w in words)
    return -math.log10(MOST_WORDS) - len(words) * math.log10(MOST_PARTS) - syllables * math.log10(len(PARTS))


def test_grams_hold_each_byte_behind_its_context():
    grams, starts = letter_grams([tokens(b"Ab  c"), tokens(None)])
    assert [g.to_bytes(DEPTH + 1, "big") for g in grams.tolist()] == [b"\n\n\n\n\na", b"\n\n\n\nab", b"\n\n\nab ", b"\n\nab c", b"\nab c\n", b"\n\n\n\n\n\n"]
    assert starts.tolist() == [0, 5]


def test_chances_after_any_context_sum_to_one(spark, documents):
    texts = documents(list(enumerate(invented_texts(60, 1)))).selectExpr("cast(text as binary)")
    counted = texts.mapInArrow(count_tokens, "kind int, key long, n long").where("kind = 1")
    contexts = [int.from_bytes(c, "big") for c in (b"ba lo", b"zzzzz", b"\n\n\n\nt", b"urbal")]
    asked = spark.createDataFrame([(int(c << 8 | b), 0) for c in contexts for b in range(256)], "key long, n long")
    scores = {r.key: r.score for r in letter_chances(counted, asked).collect()}
    for context in contexts:
        assert math.isclose(sum(10 ** scores[int(g)] for g in context << 8 | np.arange(256)), 1, rel_tol=1e-5)


def test_contexts_do_not_change_each_other(documents):
    # Made-up words: what follows one says nothing about the other.
    pairs = [("phktg", "gtwid"), ("inyfu", "gfwoq"), ("qerry", "tfpws"), ("ylnoi", "feuxj")]
    training = [(i, word + end) for i in range(300) for pair in pairs for word, end in zip(pair, "xz")]
    asked = documents([(i, a + end) for i, (a, _) in enumerate(pairs) for end in "xz"])
    for table_rows in (1 << 21, 5, 0):
        scores = [r.score for r in score_texts(asked, documents(training), broadcast_grams=table_rows).orderBy("doc_id", "score").collect()]
        assert all(usual - odd > 3 for odd, usual in zip(scores[::2], scores[1::2]))


def test_scores_match_counting_and_come_near_the_truth(spark, documents):
    training, new = invented_texts(300, 2), [*invented_texts(50, 3), None, "", "LO lo\x0bunseen"]
    counts = Counter(w for t in training for w in tokens(t.encode()))
    total, types = sum(counts.values()), len(counts)
    for table_rows in (1 << 20, 5, 0):
        scored = score_texts(documents(list(enumerate(new))), documents(list(enumerate(training))), broadcast_tokens=table_rows).collect()
        for row in scored:
            words = tokens((new[row.doc_id] or "").encode())
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words))
        # No model can score new texts better on average than the rule that made them.
        truth, score = sum(map(true_score, new[:50])), sum(r.score for r in scored if r.doc_id < 50)
        assert 1.15 * truth < score < 0.99 * truth


def test_columns_named_like_steps_of_the_work_pass_through(spark):
    docs = spark.createDataFrame([(1, "a b", 2, "x", None, 3.5, 7)], "n long, text string, found int, base string, rare string, rare_grams double, row int")
    row = score_texts(docs, docs).first()
    assert tuple(row)[:6] == (1, 2, "x", None, 3.5, 7) and (row.n_tokens, row.n_known) == (3, 3)


def test_nothing_to_learn_from_and_nothing_to_score(spark, documents):
    row = score_texts(documents([(1, "a b")]), documents([])).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isclose(row.score, -4 * math.log10(256), rel_tol=1e-5)
    assert score_texts(documents([]), documents([(1, "a b")])).count() == 0
