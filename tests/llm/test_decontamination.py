"""Benchmark leaks: copies and paraphrases are found, other texts are left alone."""

from __future__ import annotations

import random

from tidemark.llm.decontamination import common_words, find_leaks

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "tä", "vo") for b in ("n", "ra", "st", "lim", "que", "pon", "x", "dd", "é")]


def sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=rng.randint(5, 14))).capitalize() + "." for _ in range(count)]


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_words_matches_the_plain_recurrence():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(1, 90))] for _ in range(2))
        assert common_words(a, b) == plain_common(a, b)


def test_planted_items_are_found_and_others_are_not(spark, documents):
    rng = random.Random(4)
    items = [" ".join(sentences(rng, rng.randint(2, 5))) for _ in range(60)]
    rows, planted = [], set()
    for doc in range(240):
        parts = sentences(rng, rng.randint(0, 40))
        if doc % 3 == 0:
            item = rng.randrange(len(items))
            words = items[item].split()
            if doc % 2:  # a paraphrase: every eighth word differs, and case
                words = [w.upper() if i % 8 else rng.choice(WORDS) for i, w in enumerate(words)]
            parts.insert(rng.randint(0, len(parts)), " ".join(words))
            planted.add((doc, item))
        rows.append((doc, "\n".join(parts)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(documents(rows), benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted


def test_short_copies_are_found_across_passages_and_among_many_items(spark, documents):
    rng = random.Random(5)
    words = [a + b + c for a in WORDS for b in ("", "ti", "no") for c in WORDS[::3]]
    items = [" ".join(rng.choices(words, k=2 if i < 20 else 15)) for i in range(2000)]
    rows, planted = [], set()
    for item in range(0, 400):
        text = rng.choices(words, k=100)
        text[25:25] = items[item].split()
        rows.append((item, " ".join(text)))
        planted.add((item, item))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(documents(rows), benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.covered == 1 for r in found)


def test_odd_texts_and_empty_tables(spark, documents):
    schema = "item_id long, text string"
    odd = documents([(1, None), (2, ""), (None, "Kan lora mist. Rulim seque."), (3, "- !")])
    benchmark = spark.createDataFrame([(None, "Kan lora mist. Rulim seque."), (5, None), (6, ""), (7, "!")], schema)
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in find_leaks(odd, benchmark).collect()] == [(1, []), (2, []), (None, [-1]), (3, [])]
    assert find_leaks(odd, spark.createDataFrame([], schema)).where("size(leaks) = 0").count() == 4
    assert find_leaks(documents([]), benchmark).count() == 0
