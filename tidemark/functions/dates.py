"""Date text normalisation without time-zone shifts: the calendar date is read from the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes accepted by iso_date_strict, tried in this order:
# ISO date-time with six fraction digits, ISO date-time with seconds, plain ISO date.
STRICT_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{6})?)?\z"


def leading_iso_date(text: Column) -> Column:
    """The leading ``YYYY-MM-DD`` as a date when it is a valid calendar date and the text ends
    there or continues with ``T`` or a space; otherwise null. Used for project dates."""
    head = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})(?:\z|[T ])", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def iso_date_strict(text: Column) -> Column:
    """Date of ``YYYY-MM-DDTHH:MM:SS.ffffff``, ``YYYY-MM-DDTHH:MM:SS`` or ``YYYY-MM-DD`` with a
    valid date and time; anything else (zone suffixes, other layouts, impossible days) is null.
    The time part is validated and dropped, never shifted."""
    shaped = F.coalesce(text.rlike(STRICT_DATE_SHAPE), F.lit(False))
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    clock = F.try_to_timestamp(
        F.concat(F.lit("2000-01-01 "), F.substring(text, 12, 8)), F.lit("yyyy-MM-dd HH:mm:ss")
    )
    time_ok = (F.length(text) == 10) | clock.isNotNull()
    return F.when(shaped & time_ok, day)
