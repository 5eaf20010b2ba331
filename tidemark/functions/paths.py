"""Facts read from landing file paths: file name, fiscal year and extract date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_year(path: Column) -> Column:
    """The digits after ``FY`` in the file name as an int; null if there are none."""
    digits = F.regexp_extract(file_name(path), r"FY(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_name_date(path: Column) -> Column:
    """The first ``_YYYY-MM-DD_`` of the file name as a date; null if absent or invalid."""
    text = F.regexp_extract(file_name(path), r"_(\d{4}-\d{2}-\d{2})_", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def partition_path_date(path: Column) -> Column:
    """The date of the first ``year=YYYY/month=MM/day=DD`` in a path; null if absent or invalid."""
    pattern = r"year=(\d{4})/month=(\d{2})/day=(\d{2})(?!\d)"
    year = F.regexp_extract(path, pattern, 1)
    text = F.concat_ws("-", year, F.regexp_extract(path, pattern, 2), F.regexp_extract(path, pattern, 3))
    return F.when(year != "", F.try_to_date(text, "yyyy-MM-dd"))
