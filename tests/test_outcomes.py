"""Outcomes, networks, component costs and history over small invented grants."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from tidemark import jobs
from tidemark.plans import outcomes

AS_OF = datetime(2026, 7, 5, tzinfo=timezone.utc)


def landed(spark, *records):
    """One line per (day, file suffix, record)."""
    path = "landing/projects/projects_FY2024_2026-01-{:02d}_batch0001_{}.jsonl"
    rows = [(path.format(day, batch), i, json.dumps({"project_num": "P", "fiscal_year": 2024, **record})) for i, (day, batch, record) in enumerate(records)]
    return spark.createDataFrame(rows, "file_path string, line_number int, value string")


def test_component_costs_take_each_application_once(spark):
    lines = landed(
        spark,
        (4, "000000", {"appl_id": 1, "total_cost": 10}),
        (11, "000000", {"appl_id": 1, "total_cost": 15}),
        (11, "000000", {"appl_id": 2, "subproject_id": "5", "total_cost_sub_project": 7}),
        (4, "000000", {"appl_id": 2, "subproject_id": "5", "total_cost_sub_project": 99}),
        (4, "000000", {"appl_id": "x"}),
    )
    rows = outcomes.award_component_costs(lines.union(lines), AS_OF).collect()
    assert [tuple(r) for r in rows] == [("P", 2024, 2, 1, 15, 7)]


def test_history_has_a_period_per_change(spark):
    values = {4: 1, 11: 1, 18: 2, 25: 1}
    lines = landed(spark, *[(day, "000000", {"appl_id": 1, "award_amount": v}) for day, v in values.items()], (18, "000001", {"award_amount": 2, "appl_id": 1}))
    rows = sorted((r.valid_from, r.valid_to, r.award_amount) for r in outcomes.application_history(lines, AS_OF).collect())
    day = lambda d: date(2026, 1, d)
    assert rows == [(day(4), day(18), 1), (day(18), day(25), 2), (day(25), None, 1)]


def test_networks_and_outcomes(spark):
    keys = "project_num string, fiscal_year int, "
    listed = [("A", 2024, 3), ("A", 2024, 5), ("B", 2024, 5), ("B", 2024, 9), ("C", 2024, 7), (None, 2024, 7), (None, 2024, 8)]
    people = spark.createDataFrame(listed, keys + "profile_id long")
    projects = spark.createDataFrame([("A", 2024, "X", 10), ("B", 2024, "X", 5), ("C", 2024, None, None), (None, 2024, "Y", 1)], keys + "core_project_num string, award_amount long")
    found = {tuple(r) for r in outcomes.investigator_networks(people, projects).collect()}
    assert found == {(3, 3, 3, 2, 15), (5, 3, 3, 2, 15), (9, 3, 3, 2, 15), (7, 7, 1, 1, None), (8, 8, 1, 0, None)}
    papers = spark.createDataFrame([("A", 2024, 1), ("B", 2024, 1), ("B", 2024, 2)], keys + "pmid long")
    trials = spark.createDataFrame([], keys + "nct_id string")
    whole = {tuple(r) for r in outcomes.project_outcomes(projects, papers, trials, people).collect()}
    assert whole == {("X", 2024, 2024, 1, 15, 2, 0, 3), (None, 2024, 2024, 1, None, 0, 0, 1), ("Y", 2024, 2024, 1, 1, 0, 0, 0)}


def test_jobs_add_up_over_the_tables(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    projects = jobs.silver_projects(spark, sf).toPandas()
    whole = jobs.project_outcomes(spark, sf).toPandas()
    assert whole.total_funding.sum() == projects.award_amount.sum()
    history, costs = jobs.application_history(spark, sf).toPandas(), jobs.award_component_costs(spark, sf).toPandas()
    assert history.valid_to.isna().sum() == history.appl_id.nunique() <= costs.applications.sum()
    networks = jobs.investigator_networks(spark, sf).toPandas()
    assert networks.profile_id.is_unique and (networks.groupby("network_id").size() == networks.groupby("network_id").investigators.first()).all()
    assert jobs.spending_category_trend(spark, sf).count() > 0


def test_funding_periods_break_after_the_gap(spark):
    keys = "project_num string, fiscal_year int, "
    day = date.fromisoformat
    awards = [
        ("A", day("2020-01-01"), day("2020-12-31"), 10),
        ("B", day("2020-02-01"), day("2020-03-01"), None),
        ("C", day("2021-03-31"), day("2021-06-30"), 5),  # 90 days after A ends
        ("D", day("2021-09-29"), day("2021-12-31"), None),  # 91 days after C ends
        ("E", day("2021-05-01"), day("2021-04-01"), 99),
        ("F", None, day("2030-01-01"), 99),
    ]
    projects = spark.createDataFrame([(n, 2024, *rest) for n, *rest in awards], keys + "budget_start_date date, budget_end_date date, award_amount long")
    people = spark.createDataFrame([(n, 2024, 1) for n in "ABCDEF"] + [("C", 2024, 2), (None, 2024, 2), ("E", 2024, 3)], keys + "profile_id long")
    found = {tuple(r) for r in outcomes.investigator_funding_periods(people, projects).collect()}
    assert found == {
        (1, day("2020-01-01"), day("2021-06-30"), 3, 15),
        (1, day("2021-09-29"), day("2021-12-31"), 1, None),
        (2, day("2021-03-31"), day("2021-06-30"), 1, 5),
    }


def test_missing_applications_name_the_layer_that_dropped_them(spark):
    lines = landed(
        spark,
        (4, "000000", {"appl_id": 1}),
        (11, "000000", {"appl_id": 2, "subproject_id": "7"}),
        (11, "000001", {"appl_id": 3}),
        (4, "000000", {"appl_id": 4}),
        (4, "000000", {"appl_id": "x"}),
    )
    stored = [(2024, {"appl_id": 3}, 11), (2023, {"appl_id": 4}, 4)]  # 4 is stored under another file year, but loses to 3
    rows = [("P", year, json.dumps({"project_num": "P", "fiscal_year": 2024, **r}), date(2026, 1, d), AS_OF) for year, r, d in stored]
    raw = spark.createDataFrame(rows, "project_num string, fiscal_year int, data_object string, source_date date, ingestion_datetime timestamp")
    found = {tuple(r) for r in outcomes.missing_applications(lines.union(lines), raw, AS_OF).collect()}
    assert found == {(1, "P", 2024, None, "bronze", 3), (2, "P", 2024, "7", "bronze", 3), (4, "P", 2024, None, "silver", 3)}
