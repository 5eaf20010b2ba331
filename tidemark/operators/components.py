"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of its component.

    The first two columns of ``links`` are the ends; rows with a null end are ignored. The
    component is the smallest node reachable. Each round hangs larger neighbours on the
    smallest one, then smaller neighbours too, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. Minima are aggregated before the
    shuffle and neighbours are never gathered in one row, so a node may have any number.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((a != b)).distinct()
    seen, edges = None, saved(edges)
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        ends = edges.toDF("node", "other").union(edges.select("low", "high"))
        smallest = ends.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = ends.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(root, "high").where("low > least").select("low", "least")
        edges = saved(root.union(smaller).toDF("high", "low").distinct())
