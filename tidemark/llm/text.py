"""What the text operators share: word pattern, keys that hold for nulls, prefix sums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import saved

# A word is a run of characters other than the six ASCII white-space characters. Python's
# bytes.split() without arguments cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def null_safe_key(value: Column) -> Column:
    """A text that equals another row's exactly when the values do, null included."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def prefix_sums(
    df: DataFrame, group: str, block: Sequence[str], order: Sequence[Column], values: dict[str, Column]
) -> DataFrame:
    """Add, per name, the sum of its value over all earlier rows of the group.

    Rows are ordered by the ``block`` columns, then by ``order``. Only one block's rows need
    to be together in a task; blocks are linked by their totals. So a group of any size is
    spread over the cluster, as long as its blocks are of moderate size. ``group`` and
    ``block`` columns must not be null.
    """
    keys = [group, *block]
    df = df.withColumns({f"_value_{k}": v for k, v in values.items()})
    totals = df.groupBy(*keys).agg(*[F.sum(f"_value_{k}").alias(f"_total_{k}") for k in values])
    earlier_blocks = Window.partitionBy(group).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys, *[F.coalesce(F.sum(f"_total_{k}").over(earlier_blocks), F.lit(0)).alias(f"_before_{k}") for k in values]
    )
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.join(before, keys).withColumns(
        {k: F.col(f"_before_{k}") + F.sum(f"_value_{k}").over(earlier_rows) - F.col(f"_value_{k}") for k in values}
    )
    return summed.drop(*[f"_{part}_{k}" for k in values for part in ("value", "before")])


def in_groups(texts: Iterable[bytes | str], size: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence of texts into runs of about ``size`` bytes or characters: (start, end) indexes."""
    start = end = total = 0
    for end, text in enumerate(texts, 1):
        total += len(text)
        if total >= size:
            yield start, end
            start, total = end, 0
    if end > start:
        yield start, end


def summed(keys: np.ndarray, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their values, or with their count."""
    if values is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts = np.diff(np.r_[first, len(keys)]) if values is None else np.add.reduceat(values, first) if len(keys) else values
    return keys[first], counts


def in_cells(rows: DataFrame, group: Sequence[str], member: Column, limit: int, weight: Column | None = None) -> DataFrame:
    """Add ``cell`` and ``block``, so that no (group, cell) has a much larger weight than ``limit``.

    A row weighs 1 if no weight is given. Two rows of one group still meet: a larger group is
    cut into blocks of about half the limit, and there is one cell for each pair of blocks. Its
    rows are repeated once for every block; rows of the same block meet in several cells, first
    of all in the one where both blocks are theirs (``cell`` = "block block"). ``member`` tells
    the rows of a group apart.
    """
    weighed = rows.groupBy(*group).agg(F.sum(F.lit(1) if weight is None else weight).alias("blocks"))
    large = saved(weighed.where(F.col("blocks") > limit).withColumn("blocks", F.ceil(F.col("blocks") * 2 / limit)))
    if large.isEmpty():
        return rows.withColumns({"block": F.lit(0).cast("long"), "cell": F.lit("0 0")})
    dealt = rows.join(large, list(group), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    cell = F.concat_ws(" ", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    return dealt.select("*", other).select(*rows.columns, "block", cell)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of whole groups, with the end of each row's group.

    A table has about ``rows`` rows, or one group that is larger.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += len(batch)
            if size < rows:
                continue
        if not size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(size - 1, bool)
        for key in keys:
            column = table[key]
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        starts = np.r_[0, np.flatnonzero(new) + 1]
        cut = size if batch is None else int(starts[-1])
        if cut:
            ends = np.r_[starts[1:], size]
            yield table[:cut], np.repeat(ends, np.diff(np.r_[starts, size]))[:cut]
        held, size = table[cut:].to_batches(), size - cut
        rows = max(rows, 2 * size) if not cut else rows
