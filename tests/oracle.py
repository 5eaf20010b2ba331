"""Compare a Spark result with DuckDB reference SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ["landing_lines", "bronze_projects", "api_pages", "id_registry"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal (as bags, or as sequences when ``ordered``), else a short diff."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    got = normalise([tuple(r) for r in got_rows])
    want = normalise(expected)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got == want:
        return None
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return f"rows spark={len(got)} duckdb={len(want)}; only spark: {extra}; only duckdb: {missing}"
