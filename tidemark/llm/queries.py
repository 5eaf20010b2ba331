"""Each corpus operator applied to its whole table: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language_id import fit_languages, identify_languages
from tidemark.llm.language_model import score_texts
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import KINDS, find_personal_data, span_list
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.sharding import shard_documents
from tidemark.llm.shingle_sets import shingle_groups
from tidemark.llm.simhash import simhash_groups
from tidemark.sources.tables import read_source_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    mixed = mix_sources(read_source_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    sharded = shard_documents(read_source_table(spark, tables_dir, "documents"))
    return sharded.select("doc_id", F.octet_length("text").alias("bytes"), "shard", "shard_depth", "shard_bytes")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_source_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def shingle_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared five-word shingles, and whether it stands for the group."""
    return shingle_groups(read_source_table(spark, tables_dir, "documents"), shingle_words=5, percent=85)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_source_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document; a tenth of the documents is held out from learning."""
    docs = read_source_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out")
    )
    return score_texts(docs, docs.where(~F.col("held_out")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, and how many of them match exact patterns."""
    found = find_personal_data(read_source_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("exact", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages of 20 words, and what is left."""
    kept = remove_repeats(read_source_table(spark, tables_dir, "documents").select("doc_id", "text"), window_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or paraphrased: a row per pair."""
    docs, benchmark = (read_source_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
