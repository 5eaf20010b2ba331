"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import null_safe_key, prefix_sums, word_count

ADDED = ("size", "source_size", "target", "copies")
ROWS_PER_BLOCK = 50_000


def source_targets(sources: DataFrame, weights: Sequence[float], volume: float, max_copies: int) -> DataFrame:
    """Words to take of each source. ``sources`` has one row per source: source, source_size.

    Sources take the weights in turn, by code point with null last, and share ``volume``
    times all words by weight. A source that would exceed ``max_copies`` times its own words
    stops there, and the others share the excess by weight. In order of the level at which
    they stop, the highest level reached on the way is the one at which all sources agree.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank - 1, F.lit(len(weights))) + 1)
    stops_first = Window.orderBy(F.col("_cap") / F.col("_weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * volume - F.coalesce(F.sum("_cap").over(stops_first), F.lit(0.0))
    weights_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(stops_first), F.lit(0.0))
    return (
        sources.withColumns({"_weight": weight, "_cap": F.col("source_size") * float(max_copies)})
        .withColumn("_level", left / weights_left)
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
        .drop("_weight", "_cap", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Every document with the number of ``copies`` that the mix takes of it.

    Each document of a source expects ``target / source_size`` copies. These expectations are
    summed over the source, shortest documents first, from one random offset per source; a
    document is taken once for every whole number its own share crosses. So the words taken
    of a source come near its target, and a document gets the expected number rounded down
    or up. Documents of one length band are spread over blocks by the hash of their key, so
    a dominant source is no bottleneck.

    Adds ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``;
    input columns of these names are replaced. A null text is empty, a null source is a
    source of its own, repeated rows count as separate documents, and a source without words
    is not taken. An empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    blocks = docs.count() // ROWS_PER_BLOCK + 1
    sized = docs.withColumn("size", word_count(F.col(text))).withColumns(
        {
            "_source": null_safe_key(F.col(source)),
            "_band": F.floor(F.log2(F.col("size") + 1) * 8),
            "_part": F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(blocks)),
        }
    )
    totals = sized.groupBy("_source").agg(F.first(source).alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, volume, max_copies).drop("source")
    ranked = prefix_sums(
        sized, "_source", ["_band", "_part"], [F.col("size"), F.xxhash64(key), F.col(key)], {"_rank": F.lit(1)}
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).cast("decimal(12,10)")
    offset = (F.pmod(F.xxhash64(F.col("_source"), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)).cast("decimal(11,10)")

    def crossed(documents: Column) -> Column:
        return F.floor(documents.cast("decimal(18,0)") * F.col("_rate") + F.col("_offset")).cast("long")

    return (
        ranked.join(targets.withColumns({"_rate": rate, "_offset": offset}), "_source")
        .withColumn("copies", crossed(F.col("_rank") + 1) - crossed(F.col("_rank")))
        .select(*docs.columns, *ADDED)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, without the added columns."""
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.withColumn("_copy", each).drop("_copy", *ADDED)
