"""Keep the newest row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(version: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Order for ``latest_per_key``: highest version first (nulls lose), then each tie
    breaker descending with nulls last."""
    return [F.col(version).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_breakers]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (null key values form one group): the first row under ``order``.

    ``row_number() == 1`` lets Catalyst put a partial ``WindowGroupLimit`` before the
    shuffle, so every map task forwards at most one row per key; a key holding a large
    share of the input therefore never reaches one reducer in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )
