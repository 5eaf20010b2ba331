"""The corpus pipeline: each stage's decisions, and all stages on a small odd table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, in_a_known_language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard_depth string"


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_when_no_language_is_labelled(spark, label):
    texts = ["some words", "Ж", "12 %", "", None]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = in_a_known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def invented_rows(rng):
    """Made-up documents in two made-up languages, with odd rows, copies and a benchmark item."""
    words = {"en": ["the", "wind", "house", "walks", "thing"], "fr": ["le", "vent", "maison", "marche", "chose"]}
    for i in range(60):
        lang = rng.choice(["en", "fr"])
        yield i, " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "ly"]) for _ in range(60)), lang, "ab"[i % 2], 9, "x"


def test_all_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    rows = list(invented_rows(rng))
    item = " ".join(f"item{i}" for i in range(30))
    rows += [(60, rows[3][1], "en", "b", 9, None), (61, f"{rows[4][1]} {item}", "en", "a", None, None), rows[5], rows[5]]
    rows += [(62, None, None, None, None, None), (63, "", "fr", None, 0, None), (64, "42 !", None, "a", 4, None), (None, "a lonely thing", None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= {*range(60), None}
    assert {r.text for r in found} <= {r[1] for r in rows} and all(r.shard is not None for r in found)


def test_stages_take_no_rows_and_keep_columns(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in STAGES:
        kept = stage(spark, empty, str(tmp_path))
        assert kept.count() == 0 and (name == "shards" or kept.columns == empty.columns)


def test_texts_that_share_an_id_are_both_kept(spark):
    docs = spark.createDataFrame([(1, "one text of its own"), (1, "another text altogether"), (1, "another text altogether")], "doc_id long, text string")
    assert {r.text for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()} == {"one text of its own", "another text altogether"}
