"""Normalise raw grant payloads into the silver tables described by the grant specs.

Steps, shared by every table:

1. keep raw rows whose payload is one JSON object;
2. keep the newest raw row per raw key (project number and file year), nulls one group;
3. parse the payload once against the union schema of all requested tables;
4. per table: take the record, flatten the nested object or unnest the nested list, type
   the members, drop rows without the required member, stamp the load time;
5. per table: keep one row per merge key by newest source date, then the greatest
   remaining columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import leading_iso_date
from tidemark.functions.json import is_json_object
from tidemark.functions.keys import org_key
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.plans.grant_model import PROJECT_KEY, TableSpec, element_schema, lookup, parse_schema


def object_payloads(bronze: DataFrame) -> DataFrame:
    """Raw rows whose ``data_object`` is one JSON object."""
    return bronze.filter(is_json_object(F.col("data_object")))


def newest_payloads(objects: DataFrame) -> DataFrame:
    """One raw row per raw (project_num, fiscal_year): newest source_date, then the greatest payload."""
    return latest_per_key(objects, list(PROJECT_KEY), newest_first("source_date", ["data_object"]))


def parse_payloads(
    bronze: DataFrame, specs: Sequence[TableSpec], extra_members: Sequence[str] = ()
) -> DataFrame:
    """Steps 1-3: ``(source_date, rec)`` with ``rec`` the typed record struct."""
    schema = parse_schema(specs, extra_members)
    deduped = newest_payloads(object_payloads(bronze))
    return deduped.select("source_date", F.from_json("data_object", schema).alias("rec"))


def _typed(value: Column, dtype: str) -> Column:
    return leading_iso_date(value) if dtype == "date" else value


def _member(spec: TableSpec, name: str) -> Column:
    """Where a spec's member lives: the record, its nested object, or the unnested item."""
    if spec.shape == "record":
        return F.col("rec").getField(name)
    if spec.shape == "object":
        return F.col("rec").getField(spec.nested).getField(name)
    if spec.shape == "values":
        return F.col("item")
    return F.col("item").getField(name)


def table_rows(parsed: DataFrame, spec: TableSpec, as_of: datetime, carry: Sequence[str] = ()) -> DataFrame:
    """Step 4 for one spec: typed rows before the per-key dedup.

    ``carry`` names extra record members (parsed as text) kept as trailing columns.
    """
    rec = F.col("rec")
    base = parsed
    if spec.shape in ("list", "values"):
        base = parsed.select("source_date", "rec", F.explode(rec.getField(spec.nested)).alias("element"))
        element = F.col("element")
        if spec.shape == "list":
            item = F.from_json(element, element_schema(spec))
        else:
            item = F.when(F.schema_of_variant(element) == "STRING", F.variant_get(element, "$", "string"))
        base = base.select("source_date", "rec", item.alias("item"))
    values = {f.column: _typed(_member(spec, f.member), f.dtype).alias(f.column) for f in spec.fields}
    keys = [rec.getField("project_num").alias("project_num"), rec.getField("fiscal_year").alias("fiscal_year")]
    lead = []
    if spec.with_org_key:
        lead = [org_key(values["org_name"], values["org_city"], values["org_state"]).alias("org_key")]
    rows = base.select(
        *lead,
        *keys,
        *values.values(),
        F.lit(as_of).cast("timestamp").alias("ingestion_datetime"),
        "source_date",
        *[rec.getField(c).alias(c) for c in carry],
    )
    if spec.required:
        rows = rows.filter(F.col(spec.required).isNotNull())
    return rows


def latest_rows(rows: DataFrame, spec: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Step 5: one row per merge key (nulls equal): newest source_date, then the greatest
    remaining columns in column order, descending with nulls last."""
    rest = [c for c in spec.columns if c not in spec.merge_key and c not in ("source_date", "ingestion_datetime")]
    return latest_per_key(rows, list(spec.merge_key), newest_first("source_date", [*rest, *carry]))


@dataclass
class Normalized:
    """Every requested table, built from one parse of the payloads."""

    parsed: DataFrame
    tables: dict[str, DataFrame]
    rows_before_dedup: dict[str, DataFrame]


def normalize(
    bronze: DataFrame,
    as_of: datetime,
    names: Iterable[str] | None = None,
    persist: bool = True,
    extra_members: Sequence[str] = (),
) -> Normalized:
    """Build the named silver tables (all twelve by default) from raw rows.

    Unknown names raise before any table is built. With ``persist`` the parsed payloads are
    cached, so the tables share one parse; call ``release`` when done. ``extra_members``
    are parsed as text alongside, for callers that carry them (see ``table_rows``).
    """
    specs = lookup(names)
    parsed = parse_payloads(bronze, specs, extra_members)
    if persist:
        parsed = parsed.persist()
    rows = {s.name: table_rows(parsed, s, as_of) for s in specs}
    tables = {s.name: latest_rows(rows[s.name], s) for s in specs}
    return Normalized(parsed, tables, rows)


def release(normalized: Normalized) -> None:
    normalized.parsed.unpersist()


def table_schema(name: str) -> T.StructType:
    """The columns of a silver table, without building it."""
    spec = lookup([name])[0]
    types = spec.column_types()
    return T.StructType.fromDDL(", ".join(f"{c} {types[c]}" for c in spec.columns))


def build_table(bronze: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """One silver table straight from raw rows (no cache)."""
    spec = lookup([name])[0]
    parsed = parse_payloads(bronze, [spec])
    return latest_rows(table_rows(parsed, spec, as_of), spec)
