"""Related projects against a comparison of all pairs, over invented terms."""

from __future__ import annotations

import random

import pytest

from tidemark.plans import related
from tidemark.plans.related import related_projects


def closest(terms: dict[str, set[str]], k: int) -> set[tuple]:
    rows = set()
    for core, own in terms.items():
        scored = [(-len(own & their) / len(own | their), other, len(own & their)) for other, their in terms.items() if other != core and own & their]
        rows |= {(core, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("rare", [1, 4, 1000])
def test_the_closest_projects_are_found_whatever_counts_as_rare(spark, tmp_path, rare):
    draw = random.Random(5)
    # Term 0 is in nearly every list; high numbers are rare.
    terms = {f"C{i:02}": {f"t{int(40 * draw.random() ** 3)}" for _ in range(draw.randint(1, 12))} for i in range(60)}
    terms["alone"] = {"only here"}
    projects = [(f"P-{core}-{year}", year, core) for core in terms for year in (2023, 2024)] + [("P-none", 2024, None), (None, 2024, "C00")]
    listed = [(p, y, t) for p, y, core in projects if p and core for t in sorted(terms[core])[y % 2 :: 2]]
    listed += [("P-none", 2024, "t0"), (None, 2024, "t39"), listed[0]]
    found = related_projects(
        spark.createDataFrame(listed, "project_num string, fiscal_year int, term_text string"),
        spark.createDataFrame(projects, "project_num string, fiscal_year int, core_project_num string"),
        str(tmp_path), k=3, rare=rare,
    )
    assert {tuple(r) for r in found.collect()} == closest(terms, 3)


def test_the_closest_projects_are_found_across_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(related, "BLOCK", 7)
    monkeypatch.setattr(related, "PAIRS_AT_ONCE", 20)
    draw = random.Random(6)
    terms = {f"C{i:02}": {f"t{int(9 * draw.random() ** 2)}" for _ in range(draw.randint(1, 6))} for i in range(50)}
    found = related_projects(
        spark.createDataFrame([(c, 2024, t) for c in terms for t in terms[c]], "project_num string, fiscal_year int, term_text string"),
        spark.createDataFrame([(c, 2024, c) for c in terms], "project_num string, fiscal_year int, core_project_num string"),
        str(tmp_path), k=4,
    )
    assert {tuple(r) for r in found.collect()} == closest(terms, 4)
