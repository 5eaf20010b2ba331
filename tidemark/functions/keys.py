"""Derived hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _joined_md5(*parts: Column) -> Column:
    # concat_ws skips nulls, so each part is coalesced to '' first to keep the separators.
    return F.md5(F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in parts]))


def org_key(name: Column, city: Column, state: Column) -> Column:
    """Lower-case hex MD5 of ``name_city_state`` with nulls as ''; case and blanks count."""
    return _joined_md5(name, city, state)


def funding_key(project_num: Column, fiscal_year: Column) -> Column:
    """Lower-case hex MD5 of ``project_num_fiscal_year`` with nulls as ''."""
    return _joined_md5(project_num, fiscal_year.cast("string"))
