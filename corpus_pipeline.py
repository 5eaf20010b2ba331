"""From raw documents to training shards: five stages, each stored before the next one reads it.

``python -c "import corpus_pipeline"`` needs nothing but the library; run it on a session with
``run(spark, tables_dir)``, where the folder holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tidemark.llm.mixing import mix_sources, repeat_copies
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import simhash_groups
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_source_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told: a text that is null or has no letter goes.

    The label ``und`` names no language. Without any label there is nothing to tell languages
    apart by, and every text with a letter stays.
    """
    model = fit_languages(docs.where(F.col("lang") != UNDETERMINED))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group.

    Equal rows are one document; different texts that repeat a doc_id all stay. A document
    without one can't represent a group, so it stays.
    """
    first = simhash_groups(docs, shingle_words=3, max_bits=3).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates()
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither exactly nor paraphrased."""
    found = find_leaks(docs, read_source_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_copies(mix_sources(docs)).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document of the mix with its shard."""
    return shard_documents(docs)


STAGES = [
    ("language", in_a_known_language),
    ("near_duplicates", one_of_near_copies),
    ("benchmark_leaks", without_benchmark_items),
    ("source_mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the session's shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_source_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
