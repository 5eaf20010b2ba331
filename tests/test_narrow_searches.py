"""Narrowing of searches against invented records held in memory."""

from __future__ import annotations

import random

from tidemark.sources.narrow_searches import Search, plan_searches, slices_option
from tidemark.sources.paged_api import PagedApiReader


def matches(search: Search, record) -> bool:
    year, agency, award = record
    in_range = search.low is None or (award is not None and search.low <= award <= search.high)
    return search.fiscal_year == year and search.agency in (None, agency) and in_range


def test_every_reachable_record_is_in_a_search_within_the_cap():
    rng = random.Random(1)
    award = lambda: rng.choice([None, 0, -5, 250_000, 250_000, rng.randrange(10**6), 10**15 + rng.randrange(9)])
    records = [(rng.choice([2023, 2024]), rng.choice(["A", "B", None]), award()) for _ in range(900)] + [(2022, None, None)] * 7
    count = lambda search: sum(matches(search, r) for r in records)
    for cap in (7, 40, 10_000):
        planned = plan_searches(lambda searches: [count(s) for s in searches], [2022, 2023, 2024], ["A", "B"], cap)
        assert all(p.total == count(p.search) and (p.truncated or p.total <= cap) for p in planned)
        for record in set(records):
            year, agency, amount = record
            narrowest = [Search(year), *([Search(year, agency)] if agency else [])]
            narrowest += [Search(s.fiscal_year, s.agency, amount, amount) for s in narrowest if amount is not None]
            reached = any(matches(p.search, record) for p in planned if p.total <= cap)
            assert reached or all(count(s) > cap for s in narrowest)


def test_planned_searches_are_slices_of_the_source():
    planned = plan_searches(lambda searches: [5 if s.agency or s.low is not None else 50 for s in searches], [2024], ["A"], 10)
    reader = PagedApiReader({"url": "", "slices": slices_option(planned)})
    assert [(p.run_id, p.fiscal_year) for p in reader.partitions()] == [(i, 2024) for i in range(len(planned))]
    assert any('"agencies": ["A"]' in p.criteria for p in reader.partitions())
