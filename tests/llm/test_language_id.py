"""Language identification: held-out accuracy on invented languages, and odd texts."""

from __future__ import annotations

import random

from tidemark.llm.language_id import fit_languages, identify_languages

# Made-up texts: each language draws on syllables of its own besides shared ones.
SYLLABLES = {"en": ["the", "ing", "sh"], "de": ["sch", "ung", "ei"], "es": ["ción", "os", "ñ"], "fr": ["eau", "é", "que"], "xx": ["qa", "wi"]}


def text_in(lang: str, rng: random.Random) -> str:
    parts = SYLLABLES[lang] + ["a", "re", "on"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(8, 80)))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng), lang, 0.5) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = fit_languages(docs.where("doc_id % 3 != 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_no_labels(spark):
    schema = "text string, lang string"
    model = fit_languages(spark.createDataFrame([("the shing", "en"), ("sch ung", "de"), (None, "fr"), ("x", None)], schema))
    texts = spark.createDataFrame([(None, None), ("", None), ("12 %", None), ("Ж", None), ("the " * 50_000, None)], schema)
    assert [r.lang_pred for r in identify_languages(texts, model).collect()][:3] == ["und"] * 3
    assert identify_languages(texts, model).where("lang_pred in ('en', 'de')").count() == 2
    untaught = fit_languages(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in identify_languages(texts, untaught).collect()} == {"und"}
