"""Grants over their whole life: outcomes, networks and funding periods of investigators,
component costs, history, and applications that never reached the silver tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.plans.bronze import classified_lines
from tidemark.plans.grant_model import PROJECT_KEY, SILVER_PROJECTS, parse_schema
from tidemark.plans.normalize import build_table, object_payloads, table_rows

PK = list(PROJECT_KEY)


def spending_category_trend(categories: DataFrame, projects: DataFrame) -> DataFrame:
    """Total award per spending category and fiscal year. A project counts in full in each of
    its categories, so totals over categories can exceed a year's funding."""
    joined = categories.select(*PK, "category_name").join(projects.select(*PK, "award_amount"), PK)
    return joined.groupBy("category_name", "fiscal_year").agg(F.sum("award_amount").alias("total_funding"))


def project_outcomes(projects: DataFrame, publications: DataFrame, trials: DataFrame, investigators: DataFrame) -> DataFrame:
    """Per core project: first and last year, years funded, total award, and how many distinct
    publications, trials and investigators its years list. Projects without a core number
    are one group. Outcomes are reduced to distinct ones before they meet the awards, so no
    award is summed more than once."""
    core = "core_project_num"
    named = {"publications": (publications, "pmid"), "trials": (trials, "nct_id"), "investigators": (investigators, "profile_id")}
    listed = None
    for label, (table, identifier) in named.items():
        of_kind = table.select(*PK, F.lit(label).alias("kind"), F.col(identifier).cast("string").alias("id"))
        listed = of_kind if listed is None else listed.union(of_kind)
    found = projects.select(*PK, core).join(listed, PK).select(core, "kind", "id").distinct()
    awards = projects.groupBy(core).agg(
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        F.count_distinct("fiscal_year").alias("years_funded"),
        F.sum("award_amount").alias("total_funding"),
    )
    both = awards.unionByName(found, allowMissingColumns=True)
    facts = [F.max(c).alias(c) for c in ("first_year", "last_year", "years_funded", "total_funding")]
    return both.groupBy(core).agg(*facts, *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in named])


def investigator_networks(investigators: DataFrame, projects: DataFrame) -> DataFrame:
    """Per investigator: the network of everyone reachable over shared awards, with its size,
    number of awards and funding. The smallest profile_id names a network.

    Each award links its investigators to the smallest one among them, so a large team gives
    as many links as it has members."""
    people = investigators.select("profile_id", *PK).distinct()
    awards = people.dropna(subset=PK).groupBy(*PK).agg(F.min("profile_id").alias("lead"))
    links = people.join(awards, PK).select("profile_id", "lead")
    members = people.select("profile_id").distinct().join(connected_components(links), F.col("profile_id") == F.col("node"), "left")
    members = members.select("profile_id", F.coalesce("component", "profile_id").alias("network_id"))
    sizes = members.groupBy("network_id").agg(F.count("*").alias("investigators"))
    funded = awards.join(projects.select(*PK, "award_amount"), PK, "left").join(members, F.col("lead") == F.col("profile_id"))
    funding = funded.groupBy("network_id").agg(F.count("*").alias("awards"), F.sum("award_amount").alias("total_funding"))
    joined = members.join(sizes, "network_id").join(funding, "network_id", "left")
    return joined.select("profile_id", "network_id", "investigators", F.coalesce("awards", F.lit(0)).cast("long").alias("awards"), "total_funding")


def investigator_funding_periods(investigators: DataFrame, projects: DataFrame, max_gap: int = 90) -> DataFrame:
    """Per investigator, the periods of awards with no more than ``max_gap`` days between them:
    first and last day, number of awards and their sum. Awards without both budget dates, or
    that end before they start, are left out.

    Awards that start on one day are added up first, so an investigator's window holds at most
    one row per day."""
    dated = projects.select(*PK, "budget_start_date", "budget_end_date", "award_amount").filter("budget_start_date <= budget_end_date")
    awards = investigators.select("profile_id", *PK).distinct().join(dated, PK)
    days = awards.groupBy("profile_id", "budget_start_date").agg(
        F.max("budget_end_date").alias("until"), F.count("*").alias("awards"), F.sum("award_amount").alias("funding")
    )
    in_time = Window.partitionBy("profile_id").orderBy("budget_start_date")
    covered = F.max("until").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.date_diff("budget_start_date", covered) > max_gap, F.lit(True)).cast("int")
    numbered = days.withColumn("opens", opens).withColumn("period", F.sum("opens").over(in_time))
    return numbered.groupBy("profile_id", "period").agg(
        F.min("budget_start_date").alias("funded_from"),
        F.max("until").alias("funded_to"),
        F.sum("awards").alias("awards"),
        F.sum("funding").alias("total_funding"),
    ).drop("period")


def _applications(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Valid landing lines as silver project rows, one per line, with file and payload."""
    valid = classified_lines(lines, as_of).filter(F.col("reason").isNull())
    record = F.from_json("data_object", parse_schema([SILVER_PROJECTS], ["__file", "__payload"]))
    placed = record.withField("__file", F.col("file_path")).withField("__payload", F.col("data_object"))
    typed = table_rows(valid.select("source_date", placed.alias("rec")), SILVER_PROJECTS, as_of, carry=["__file", "__payload"])
    return typed.filter(F.col("appl_id").isNotNull())


def award_component_costs(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Costs per award and year over the newest version of each of its applications. Total and
    component cost are separate sums, since the first may include the second."""
    needed = [*PK, "appl_id", "subproject_id", "total_cost", "total_cost_sub_project", "source_date", "__file", "__payload"]
    newest = latest_per_key(_applications(lines, as_of).select(*needed), ["appl_id"], newest_first("source_date", ["__file", "__payload"]))
    return newest.groupBy(*PK).agg(
        F.count("*").alias("applications"),
        F.count("subproject_id").alias("components"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_cost_sub_project").alias("component_cost"),
    )


def application_history(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Per application, one row for each period in which its values stayed the same, from
    ``valid_from`` up to but not including ``valid_to`` (null for the latest)."""
    dated = _applications(lines, as_of).filter(F.col("source_date").isNotNull())
    versions = latest_per_key(dated, ["appl_id", "source_date"], newest_first("__file", ["__payload"]))
    values = [*PK, *[f.column for f in SILVER_PROJECTS.fields if f.column != "appl_id"]]
    in_time = Window.partitionBy("appl_id").orderBy("source_date")
    state = F.struct(*values)
    changed = versions.withColumn("__same", state.eqNullSafe(F.lag(state).over(in_time))).filter(~F.col("__same"))
    return changed.select("appl_id", F.col("source_date").alias("valid_from"), F.lead("source_date").over(in_time).alias("valid_to"), *values)


def missing_applications(lines: DataFrame, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Landed applications that no silver project row has, with the layer that dropped them.

    ``raw`` is the raw table after these lines were loaded. ``lost_at`` is ``bronze`` if no
    payload there has the application, else ``silver``; ``kept_appl_id`` is the application
    that silver holds under the same project and year. Key and subproject are those of the
    newest landed version."""
    needed = [*PK, "appl_id", "subproject_id", "source_date", "__file", "__payload"]
    landed = latest_per_key(_applications(lines, as_of).select(*needed), ["appl_id"], newest_first("source_date", ["__file", "__payload"]))
    projects = build_table(raw, "silver_projects", as_of)
    missing = landed.join(projects.select("appl_id"), "appl_id", "left_anti")
    stored = object_payloads(raw).select(F.from_json("data_object", "appl_id bigint").getField("appl_id").alias("appl_id"))
    missing = missing.join(stored.distinct().withColumn("__stored", F.lit(True)), "appl_id", "left")
    kept = projects.select(F.col("project_num").alias("__num"), F.col("fiscal_year").alias("__year"), F.col("appl_id").alias("kept_appl_id"))
    same_key = F.col("project_num").eqNullSafe(F.col("__num")) & F.col("fiscal_year").eqNullSafe(F.col("__year"))
    lost_at = F.when(F.col("__stored"), "silver").otherwise("bronze").alias("lost_at")
    return missing.join(kept, same_key, "left").select("appl_id", *PK, "subproject_id", lost_at, "kept_appl_id")
