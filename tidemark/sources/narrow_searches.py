"""Fetch years that hold more records than the search API delivers for one search.

A search delivers no more than its first ``DELIVERED`` records but reports its true total. So
the totals are asked for first, and a search that is too wide is replaced by narrower ones: by
agency, then by award range, down to a single amount. Records without an agency are reached by
award ranges over all agencies; what comes twice is kept once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.paged_api import HttpTransport, backoff_seconds, records, slice_outcomes

DELIVERED = 15_000
LEAST, MOST = -(1 << 63), (1 << 63) - 1
# Awards differ by orders of magnitude, so the first cut is by their number of digits.
DIGITS = [LEAST, 0, *[10**n for n in range(3, 11)], MOST + 1]
PARTS = 10


@dataclass(frozen=True)
class Search:
    """Records of a year, of one agency if given, with an award from ``low`` to ``high`` if given."""

    fiscal_year: int
    agency: str | None = None
    low: int | None = None
    high: int | None = None

    def criteria(self) -> dict:
        found: dict = {"agencies": [self.agency]} if self.agency is not None else {}
        if self.low is not None:
            found["award_amount_range"] = {"min_amount": self.low, "max_amount": self.high}
        return found

    def narrower(self, agencies: Sequence[str]) -> list[Search]:
        """Searches that have all records of this one which any narrower search can have."""
        if self.low is None:
            by_agency = [replace(self, agency=a) for a in agencies] if self.agency is None else []
            return [*by_agency, replace(self, low=LEAST, high=MOST)]
        if self.low == self.high:
            return []
        cuts = DIGITS
        if (self.low, self.high) != (LEAST, MOST):
            step = -(-(self.high - self.low + 1) // PARTS)
            cuts = [*range(self.low, self.high + 1, step), self.high + 1]
        return [replace(self, low=a, high=b - 1) for a, b in zip(cuts, cuts[1:])]


@dataclass(frozen=True)
class Planned:
    """A search to fetch. A truncated one has more records than it delivers."""

    search: Search
    total: int
    truncated: bool


def plan_searches(
    totals: Callable[[list[Search]], Sequence[int]], years: Iterable[int], agencies: Sequence[str], cap: int = DELIVERED
) -> list[Planned]:
    """Searches that together deliver every record which a search within ``cap`` can deliver.

    ``totals`` gives the number of records of each of several searches; it is asked once per
    step of narrowing. A search is planned as truncated if it is over the cap and can't be
    narrowed, or if it has records without an award, which no award range finds.
    """
    planned, asked = [], [Search(int(y)) for y in years]
    known: dict[Search, int] = {}
    while asked:
        known.update(zip(asked, map(int, totals(asked))))
        following = []
        for search in asked:
            total = known[search]
            if search.low == LEAST and search.high == MOST and total < known[whole := replace(search, low=None, high=None)]:
                if search.agency is not None:
                    planned.append(Planned(whole, known[whole], True))
            if total <= cap:
                planned += [Planned(search, total, False)] if total else []
                continue
            parts = search.narrower(agencies)
            following += parts
            if not parts:
                planned.append(Planned(search, total, True))
        asked = following
    return planned


def http_totals(url: str, sleep: Callable[[float], None], delay: float = 1.0) -> Callable[[list[Search]], list[int]]:
    """Totals from the live API: the first page of each search, one request per ``delay`` seconds."""

    def total(search: Search) -> int:
        ask = HttpTransport(url, search.fiscal_year, search.criteria(), ["ApplId"])
        for attempt in (1, 2, 3):
            sleep(delay)
            answer = ask(0, attempt)
            if answer.status == 200:
                return int(json.loads(answer.body)["meta"]["total"])
            sleep(backoff_seconds(attempt, answer.status, delay))
        raise OSError(f"no total for {search}: {answer.error}")

    return lambda searches: [total(s) for s in searches]


def slices_option(planned: Sequence[Planned]) -> str:
    """The planned searches as the ``slices`` option of the ``paged_grant_api`` source; the
    run_id of its rows is the place of the search in the plan."""
    return json.dumps([{"run_id": i, "fiscal_year": p.search.fiscal_year, "criteria": p.search.criteria()} for i, p in enumerate(planned)])


def fetched_once(pages: DataFrame) -> DataFrame:
    """fiscal_year, appl_id and record of every fetched record with an integer appl_id, once."""
    typed = records(pages).withColumn("appl_id", F.from_json("record", "appl_id bigint").getField("appl_id"))
    return typed.where("appl_id is not null").select("fiscal_year", "appl_id", "record").dropDuplicates(["fiscal_year", "appl_id"])


def search_report(planned: Sequence[Planned], pages: DataFrame) -> DataFrame:
    """Each search with its criteria, total, fetched records and whether it is truncated."""
    rows = [(i, p.search.fiscal_year, json.dumps(p.search.criteria()), p.total, p.truncated) for i, p in enumerate(planned)]
    searches = pages.sparkSession.createDataFrame(rows, "run_id long, fiscal_year int, criteria string, total long, truncated boolean")
    fetched = slice_outcomes(pages).select("run_id", F.col("results_ok").alias("fetched"), "failed")
    return searches.join(fetched, "run_id", "left").drop("run_id")
