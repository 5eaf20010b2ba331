"""Conforming steps shared by every normalised table: typing, projection and load stamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted by cast_to_schema for integer targets: optional sign and decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _strict_integer(text: Column, dtype: T.DataType) -> Column:
    trimmed = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(dtype))


def cast_to_schema(df: DataFrame, schema: T.StructType, skip: Sequence[str] = ()) -> DataFrame:
    """Cast each schema column (except ``skip``) to its type in one projection; other columns
    pass through. Unconvertible values become null; integer targets accept only a sign and
    digits after trimming, so fractions and exponents are null rather than truncated.
    A schema column missing from ``df`` is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    casts = {}
    for field in schema.fields:
        if field.name in skip:
            continue
        col = F.col(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            casts[field.name] = _strict_integer(col.cast("string"), field.dataType)
        else:
            casts[field.name] = col.try_cast(field.dataType)
    return df.withColumns(casts)


def select_by_schema(
    df: DataFrame, columns: T.StructType | Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Project to the schema's columns (a ``StructType`` or a name list), then ``extra``, in
    that order. A column the input lacks is an error."""
    if isinstance(columns, T.StructType):
        names = [f.name for f in columns.fields]
    elif isinstance(columns, (list, tuple)) and all(isinstance(c, str) for c in columns):
        names = list(columns)
    else:
        raise TypeError("columns must be a StructType or a list of column names")
    wanted = [*names, *extra]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*wanted)


def stamp_ingestion(df: DataFrame, as_of: datetime, column: str = "ingestion_datetime") -> DataFrame:
    """Set ``column`` to the run's load time on every row, keeping the column position."""
    return df.withColumn(column, F.lit(as_of).cast("timestamp"))
