"""Runnable jobs over a folder of source tables (``<tables_dir>/<name>.parquet``).

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame. Jobs
that maintain tables do so in ``lake_dir``, where the next run finds them, or by default
below a fresh run folder inside the session's shared work folder (``spark.checkpoint.dir``),
and return what they wrote. Tables that a lake has already are not copied there again. The load time defaults to one
clock reading per session (see ``session.resolve_as_of``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import dates, json, keys, paths
from tidemark.operators import conform, dedup, ids, merge, profile
from tidemark.plans import analytics, bronze, gold, lake, normalize, outcomes, refresh, related, search_documents, silver, upkeep
from tidemark.plans.grant_model import PROJECT_KEY, SILVER_PROJECTS
from tidemark.session import new_run_dir, resolve_as_of
from tidemark.sources import tables

GRANT_NAMESPACE = "RGL"
GRANT_PREFIX = "GR"
PK = list(PROJECT_KEY)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_source_table(spark, tables_dir, name)


def _silver(spark: SparkSession, tables_dir: str, names: Sequence[str], as_of=None) -> dict[str, DataFrame]:
    """Silver tables built lazily from the raw table, sharing one parsed plan."""
    stamp = resolve_as_of(spark, as_of)
    return normalize.normalize(_table(spark, tables_dir, "bronze_projects"), stamp, names, persist=False).tables


def _object_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.object_payloads(_table(spark, tables_dir, "bronze_projects"))


# ------------------------------------------------------------------ landing and raw table


def landing_scan(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """Landing lines of the chosen file years with file name, year and extract date."""
    from tidemark.sources.landing import scan_lines

    return scan_lines(_table(spark, tables_dir, "landing_lines"), years)


def file_name_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract date of every landing file, from the ``_YYYY-MM-DD_`` part of its name."""
    files = _table(spark, tables_dir, "landing_lines").select("file_path").distinct()
    return files.select("file_path", paths.file_name_date(F.col("file_path")).alias("source_date"))


def partition_path_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date of every landing file from a ``year=/month=/day=`` path, null where there is none."""
    files = _table(spark, tables_dir, "landing_lines").select("file_path").distinct()
    return files.select("file_path", paths.partition_path_date(F.col("file_path")).alias("path_date"))


def bronze_envelope(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every landing line as a raw-table row, without dedup."""
    return bronze.bronze_envelope(_table(spark, tables_dir, "landing_lines"), resolve_as_of(spark, as_of))


def bronze_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that cannot enter the raw table, with the reason."""
    return bronze.bronze_rejects(_table(spark, tables_dir, "landing_lines"))


def bronze_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landing lines per file and reason, with the file's year and extract date."""
    return bronze.rejects_summary(_table(spark, tables_dir, "landing_lines"))


def grant_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grant and extract date: distinct payloads landed, award and publication count of the
    greatest one, and the award change from the previous extract."""
    return bronze.grant_versions(_table(spark, tables_dir, "landing_lines"))


def bronze_upsert(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The raw table after merging the newest version of every keyed landing line."""
    return bronze.bronze_upsert(
        _table(spark, tables_dir, "bronze_projects"),
        _table(spark, tables_dir, "landing_lines"),
        resolve_as_of(spark, as_of),
    )


def merge_outcomes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Insert / update / keep per incoming key of a raw-table merge."""
    return bronze.merge_outcomes(
        _table(spark, tables_dir, "bronze_projects"),
        _table(spark, tables_dir, "landing_lines"),
        resolve_as_of(spark, as_of),
    )


def null_safe_upsert(spark: SparkSession, tables_dir: str, as_of=None, target_as_of=None) -> DataFrame:
    """Silver projects from the raw table (stamped ``target_as_of``, by default a week before
    the run) merged with silver projects from the keyed landing lines (stamped ``as_of``) on
    (project_num, fiscal_year) with null keys matching; newer extract dates win whole rows."""
    stamp = resolve_as_of(spark, as_of)
    earlier = resolve_as_of(spark, target_as_of) if target_as_of is not None else stamp - timedelta(days=7)
    target = normalize.build_table(_table(spark, tables_dir, "bronze_projects"), "silver_projects", earlier)
    keyed = bronze.bronze_envelope(_table(spark, tables_dir, "landing_lines"), stamp).filter(F.col("project_num").isNotNull())
    source = normalize.build_table(keyed, "silver_projects", stamp)
    return merge.upsert(target, source, PK, null_safe=True)


def bronze_ingest(spark: SparkSession, tables_dir: str, as_of=None, years: Sequence[int] | None = None, lake_dir: str | None = None) -> DataFrame:
    """Copy the given raw table into a new year-partitioned lake table, merge every landing
    line into it and return the table as written. Rejected lines go to a side table."""
    stamp = resolve_as_of(spark, as_of)
    run = lake_dir or new_run_dir(spark, "bronze")
    path = f"{run}/bronze_projects"
    tables.create_table_if_missing(
        spark, _table(spark, tables_dir, "bronze_projects").select(*bronze.BRONZE_COLUMNS), path, "fiscal_year"
    )
    bronze.ingest_lines(
        _table(spark, tables_dir, "landing_lines"), path, f"{run}/_staging", stamp,
        rejects_path=f"{run}/bronze_rejects", years=years,
    )
    return tables.read_table(spark, path, tables.BRONZE_SCHEMA)


def partitioned_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table as a new year-partitioned zstd table; rows stored per partition."""
    path = f"{new_run_dir(spark, 'sink')}/bronze_projects"
    tables.create_table_if_missing(spark, _table(spark, tables_dir, "bronze_projects"), path, "fiscal_year")
    stored = tables.read_table(spark, path, tables.BRONZE_SCHEMA)
    return stored.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows"))


def pruned_table_scan(spark: SparkSession, tables_dir: str, years: str = "2023,2024") -> DataFrame:
    """Four raw-table columns for years given as text; only those partitions are read.

    The raw table is first written year-partitioned, as the lake keeps it."""
    path = f"{new_run_dir(spark, 'scan')}/bronze_projects"
    tables.create_table_if_missing(spark, _table(spark, tables_dir, "bronze_projects"), path, "fiscal_year")
    return tables.pruned_table_scan(spark, path, years)


def sql_over_tables(
    spark: SparkSession,
    tables_dir: str,
    query: str = "SELECT fiscal_year, count(*) AS rows FROM {bronze_projects} WHERE fiscal_year >= :min_year GROUP BY fiscal_year",
    args: dict | None = None,
) -> DataFrame:
    """Caller SQL with named parameters over the raw table, as a lazy typed DataFrame."""
    return tables.sql_over_tables(
        spark, {"bronze_projects": _table(spark, tables_dir, "bronze_projects")}, query, args or {"min_year": 0}
    )


# ---------------------------------------------------------------------- conforming steps


def json_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed members and one renamed nested path read from each raw payload."""
    schema = "project_num string, fiscal_year int, appl_id bigint, award_amount bigint, organization struct<org_name: string>"
    raw = _table(spark, tables_dir, "bronze_projects")
    rec = F.from_json(F.when(json.is_json_object(F.col("data_object")), F.col("data_object")), schema)
    return raw.select(rec.alias("rec"), "source_date").select(
        "rec.project_num", "rec.fiscal_year", "rec.appl_id", "rec.award_amount",
        F.col("rec.organization.org_name").alias("org_name"), "source_date",
    )


def struct_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation name, city and state lifted to columns; rows without a name dropped."""
    schema = "project_num string, fiscal_year int, organization struct<org_name: string, org_city: string, org_state: string>"
    rec = F.from_json("data_object", schema).alias("rec")
    return (
        _object_payloads(spark, tables_dir).select(rec)
        .select("rec.project_num", "rec.fiscal_year", "rec.organization.org_name", "rec.organization.org_city", "rec.organization.org_state")
        .filter(F.col("org_name").isNotNull())
    )


def array_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per publication with an integer pmid, repeats kept, carrying the project key."""
    # Elements are typed one by one: one that is no object must not null the whole list.
    rec = F.from_json("data_object", "project_num string, fiscal_year int, publications array<string>").alias("rec")
    publication = F.from_json("element", "pmid bigint, pmc_id string").alias("p")
    return (
        _object_payloads(spark, tables_dir).select(rec)
        .select("rec.project_num", "rec.fiscal_year", F.explode("rec.publications").alias("element"))
        .select("project_num", "fiscal_year", publication)
        .select("project_num", "fiscal_year", "p.pmid", "p.pmc_id")
        .filter(F.col("pmid").isNotNull())
    )


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four payload members as text, cast to bigint / int with fiscal_year left as text."""
    raw = _table(spark, tables_dir, "bronze_projects")
    payload = F.when(json.is_json_object(F.col("data_object")), F.col("data_object"))
    members = ["award_amount", "publication_count", "appl_id", "fiscal_year"]
    text = raw.select(
        "project_num", *[json.json_text_member(payload, m).alias(m) for m in members]
    )
    target = T.StructType([
        T.StructField("award_amount", T.LongType()), T.StructField("publication_count", T.IntegerType()),
        T.StructField("appl_id", T.LongType()), T.StructField("fiscal_year", T.IntegerType()),
    ])
    return conform.cast_to_schema(text, target, skip=["fiscal_year"])


def select_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table projected to key, year and date, then the load time."""
    return conform.select_by_schema(
        _table(spark, tables_dir, "bronze_projects"), ["project_num", "fiscal_year", "source_date"], ["ingestion_datetime"]
    )


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct project date text of the payloads with its strictly parsed date."""
    members = ["project_start_date", "project_end_date", "budget_start", "budget_end", "award_notice_date"]
    schema = ", ".join(f"{m} string" for m in members)
    rec = F.from_json("data_object", schema)
    texts = _object_payloads(spark, tables_dir).select(F.explode(F.array(*[rec.getField(m) for m in members])).alias("raw_text"))
    distinct = texts.filter(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", dates.iso_date_strict(F.col("raw_text")).alias("normalized"))


def stamp_ingestion(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every raw row with its load time replaced by this run's."""
    return conform.stamp_ingestion(_table(spark, tables_dir, "bronze_projects"), resolve_as_of(spark, as_of))


def hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct organisation (name, city, state) with its MD5 key."""
    schema = "organization struct<org_name: string, org_city: string, org_state: string>"
    orgs = (
        _object_payloads(spark, tables_dir).select(F.from_json("data_object", schema).alias("rec"))
        .filter(F.col("rec.organization").isNotNull())
        .select("rec.organization.org_name", "rec.organization.org_city", "rec.organization.org_state")
        .distinct()
    )
    return orgs.withColumn("org_key", keys.org_key(F.col("org_name"), F.col("org_city"), F.col("org_state")))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest raw row per (project_num, fiscal_year): source_date, then payload, then load time."""
    return dedup.latest_per_key(
        _table(spark, tables_dir, "bronze_projects"),
        PK,
        dedup.newest_first("source_date", ["data_object", "ingestion_datetime"]),
    )


# ------------------------------------------------------------------------- silver tables


def _one_silver(spark: SparkSession, tables_dir: str, name: str, as_of=None) -> DataFrame:
    return normalize.build_table(_table(spark, tables_dir, "bronze_projects"), name, resolve_as_of(spark, as_of))


def silver_projects(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One typed row per project and year, newest version."""
    return _one_silver(spark, tables_dir, "silver_projects", as_of)


def silver_organizations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Organisations keyed by their hash alone."""
    return _one_silver(spark, tables_dir, "silver_organizations", as_of)


def project_organizations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Organisation of each project and year."""
    return _one_silver(spark, tables_dir, "project_organizations", as_of)


def silver_investigators(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Principal investigators per project and year."""
    return _one_silver(spark, tables_dir, "silver_investigators", as_of)


def silver_program_officers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Programme officers per project and year."""
    return _one_silver(spark, tables_dir, "silver_program_officers", as_of)


def silver_publications(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Publications per project and year."""
    return _one_silver(spark, tables_dir, "silver_publications", as_of)


def silver_clinical_trials(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Clinical trials per project and year."""
    return _one_silver(spark, tables_dir, "silver_clinical_trials", as_of)


def silver_admin_agencies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Administering institute per project and year."""
    return _one_silver(spark, tables_dir, "silver_admin_agencies", as_of)


def silver_funding_agencies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Funding institutes per project and year."""
    return _one_silver(spark, tables_dir, "silver_funding_agencies", as_of)


def silver_spending_categories(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Spending categories per project and year."""
    return _one_silver(spark, tables_dir, "silver_spending_categories", as_of)


def silver_terms(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Research terms per project and year, from term lists only."""
    return _one_silver(spark, tables_dir, "silver_terms", as_of)


def silver_study_sections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Review study section per project and year."""
    return _one_silver(spark, tables_dir, "silver_study_sections", as_of)


# ----------------------------------------------------------------------------- analytics


def projects_by_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Project count per fiscal year, newest first."""
    return analytics.projects_by_year(_silver(spark, tables_dir, ["silver_projects"], as_of)["silver_projects"])


def top_organizations(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """Top 20 organisations of a year by total award."""
    s = _silver(spark, tables_dir, ["project_organizations", "silver_projects"], as_of)
    return analytics.top_organizations(s["project_organizations"], s["silver_projects"], year)


def top_investigators(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """Top 50 investigators of a year by distinct publications."""
    s = _silver(spark, tables_dir, ["silver_investigators", "silver_projects", "silver_publications"], as_of)
    return analytics.top_investigators(s["silver_investigators"], s["silver_projects"], s["silver_publications"], year)


def top_terms(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """Top 100 research terms of a year by distinct projects."""
    s = _silver(spark, tables_dir, ["silver_terms", "silver_projects"], as_of)
    return analytics.top_terms(s["silver_terms"], s["silver_projects"], year)


def funding_by_agency(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """Projects, total and mean award per administering institute of a year."""
    s = _silver(spark, tables_dir, ["silver_admin_agencies", "silver_projects"], as_of)
    return analytics.funding_by_agency(s["silver_admin_agencies"], s["silver_projects"], year)


def trial_linked_projects(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """The 100 largest awards of a year linked to clinical trials."""
    s = _silver(spark, tables_dir, ["silver_projects", "silver_clinical_trials"], as_of)
    return analytics.trial_linked_projects(s["silver_projects"], s["silver_clinical_trials"], year)


def projects_in_year(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """All project columns for one fiscal year."""
    return analytics.projects_in_year(_silver(spark, tables_dir, ["silver_projects"], as_of)["silver_projects"], year)


def projects_with_organization(spark: SparkSession, tables_dir: str, year: int = 2024, as_of=None) -> DataFrame:
    """Projects of a year with organisation name, city and state."""
    s = _silver(spark, tables_dir, ["silver_projects", "project_organizations"], as_of)
    return analytics.projects_with_organization(s["silver_projects"], s["project_organizations"], year)


def organization_funding_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per organisation and fiscal year: distinct projects, total and mean award, and the change
    in total from the organisation's previous funded year."""
    s = _silver(spark, tables_dir, ["project_organizations", "silver_projects"], as_of)
    return analytics.organization_funding_trend(s["project_organizations"], s["silver_projects"])


def agency_funding_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per administering institute and fiscal year: distinct projects, total and mean award, and
    the change in total from the institute's previous funded year."""
    s = _silver(spark, tables_dir, ["silver_admin_agencies", "silver_projects"], as_of)
    return analytics.agency_funding_trend(s["silver_admin_agencies"], s["silver_projects"])


def term_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per research term and fiscal year: distinct projects, their total award, and the change in
    projects from the term's previous year."""
    s = _silver(spark, tables_dir, ["silver_terms", "silver_projects"], as_of)
    return analytics.term_trend(s["silver_terms"], s["silver_projects"])


def spending_category_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Total award per spending category and fiscal year."""
    s = _silver(spark, tables_dir, ["silver_spending_categories", "silver_projects"], as_of)
    return outcomes.spending_category_trend(s["silver_spending_categories"], s["silver_projects"])


def project_outcomes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per core project: years funded, total award, distinct publications, trials and investigators."""
    names = ["silver_projects", "silver_publications", "silver_clinical_trials", "silver_investigators"]
    s = _silver(spark, tables_dir, names, as_of)
    return outcomes.project_outcomes(*[s[n] for n in names])


def investigator_networks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per investigator: the network reachable over shared awards, with its size and funding."""
    s = _silver(spark, tables_dir, ["silver_investigators", "silver_projects"], as_of)
    return outcomes.investigator_networks(s["silver_investigators"], s["silver_projects"])


def award_component_costs(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Costs per award and year over the newest version of all its component applications."""
    return outcomes.award_component_costs(_table(spark, tables_dir, "landing_lines"), resolve_as_of(spark, as_of))


def application_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every application's values over time, one row per period without a change."""
    return outcomes.application_history(_table(spark, tables_dir, "landing_lines"), resolve_as_of(spark, as_of))


def investigator_funding_periods(spark: SparkSession, tables_dir: str, max_gap: int = 90, as_of=None) -> DataFrame:
    """Periods in which each investigator was funded with no gap of more than ``max_gap`` days."""
    t = _silver(spark, tables_dir, ["silver_investigators", "silver_projects"], as_of)
    return outcomes.investigator_funding_periods(t["silver_investigators"], t["silver_projects"], max_gap)


def related_projects(spark: SparkSession, tables_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """For every core project the ``k`` others closest to it in research terms."""
    t = _silver(spark, tables_dir, ["silver_terms", "silver_projects"], as_of)
    return related.related_projects(t["silver_terms"], t["silver_projects"], new_run_dir(spark, "related"), k)


def missing_applications(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Landed applications that silver lacks after a load of all landing lines: the layer that
    dropped each, and the application kept instead."""
    stamp, lines = resolve_as_of(spark, as_of), _table(spark, tables_dir, "landing_lines")
    loaded = bronze.bronze_upsert(_table(spark, tables_dir, "bronze_projects"), lines, stamp)
    return outcomes.missing_applications(lines, tables.stage(loaded, new_run_dir(spark, "missing")), stamp)


# ----------------------------------------------------------------- identifiers and gold


def id_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest issued identifier number below the reserved range, or 0."""
    return ids.high_water_mark(_table(spark, tables_dir, "id_registry"))


def _grant_keys(projects: DataFrame) -> DataFrame:
    return projects.select(*PK).filter(F.col("project_num").isNotNull() & F.col("fiscal_year").isNotNull()).distinct()


def assign_ids(spark: SparkSession, tables_dir: str, max_id_part: int = 41, as_of=None) -> DataFrame:
    """Gapless identifiers after ``max_id_part`` for every grant key, in key order."""
    stamp = resolve_as_of(spark, as_of)
    projects = _silver(spark, tables_dir, ["silver_projects"], stamp)["silver_projects"]
    run = new_run_dir(spark, "ids")
    return ids.assign_ids(_grant_keys(projects), PK, max_id_part, GRANT_NAMESPACE, GRANT_PREFIX, stamp, f"{run}/_staging")


def _issued_registry(spark: SparkSession, tables_dir: str, projects: DataFrame, stamp, run: str) -> DataFrame:
    registry = _table(spark, tables_dir, "id_registry")
    issued = ids.issue_ids(registry, _grant_keys(projects), PK, GRANT_NAMESPACE, GRANT_PREFIX, stamp, f"{run}/_staging")
    return tables.stage(issued, f"{run}/_staging")


def grant_id_issue(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Copy the identifier registry into a lake table, append identifiers for unregistered
    grant keys to it and return the table afterwards."""
    stamp = resolve_as_of(spark, as_of)
    projects = _silver(spark, tables_dir, ["silver_projects"], stamp)["silver_projects"]
    run = lake_dir or new_run_dir(spark, "ids")
    registry_path = f"{run}/id_registry"
    tables.create_table_if_missing(spark, _table(spark, tables_dir, "id_registry"), registry_path, None)
    ids.append_new_ids(
        registry_path, _grant_keys(projects), PK, GRANT_NAMESPACE, GRANT_PREFIX, stamp, f"{run}/_staging", lake.REGISTRY_SCHEMA
    )
    return tables.read_table(spark, registry_path, T.StructType.fromDDL(lake.REGISTRY_SCHEMA))


class _Star:
    """Silver inputs, issued identifiers and every gold table of one build."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None, persist: bool = False):
        stamp = resolve_as_of(spark, as_of)
        raw = _table(spark, tables_dir, "bronze_projects")
        extras = ["project_num_split", "all_text"]
        self.normalized = normalize.normalize(raw, stamp, None, persist=persist, extra_members=extras)
        self.silver = self.normalized.tables
        run = new_run_dir(spark, "gold")
        self.run = run
        registry = _issued_registry(spark, tables_dir, self.silver["silver_projects"], stamp, run)
        self.ids = gold.grant_ids(registry)
        # The grant dimension carries two raw extras from the same parse of the payloads.
        self.projects_with_extras = normalize.latest_rows(
            normalize.table_rows(self.normalized.parsed, SILVER_PROJECTS, stamp, extras), SILVER_PROJECTS, extras
        )

    def table(self, name: str) -> DataFrame:
        s = self.silver
        if name == "dim_grants":
            return gold.dim_grants(self.projects_with_extras, self.ids)
        if name == "dim_organizations":
            return gold.dim_organizations(s["project_organizations"])
        if name == "dim_personnel":
            return gold.dim_personnel(s["silver_investigators"], s["silver_program_officers"])
        if name == "dim_study_sections":
            return gold.dim_study_sections(s["silver_study_sections"])
        if name == "dim_agencies":
            return gold.dim_agencies(s["silver_admin_agencies"], s["silver_funding_agencies"])
        if name == "fact_funding":
            return gold.fact_funding(s["silver_projects"], self.ids, s["project_organizations"], s["silver_admin_agencies"])
        if name in gold.BRIDGE_COLUMNS:
            source, cols = gold.BRIDGE_COLUMNS[name]
            return gold.bridge(s[source], self.ids, cols)
        raise KeyError(f"unknown gold table: {name}")


def dim_grants(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grant dimension with issued identifiers and two raw extras."""
    return _Star(spark, tables_dir, as_of).table("dim_grants")


def dim_organizations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Organisation dimension."""
    s = _silver(spark, tables_dir, ["project_organizations"], as_of)
    return gold.dim_organizations(s["project_organizations"])


def dim_personnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Investigators and programme officers with their role."""
    s = _silver(spark, tables_dir, ["silver_investigators", "silver_program_officers"], as_of)
    return gold.dim_personnel(s["silver_investigators"], s["silver_program_officers"])


def dim_study_sections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Study-section dimension, newest description per code."""
    return gold.dim_study_sections(_silver(spark, tables_dir, ["silver_study_sections"], as_of)["silver_study_sections"])


def dim_agencies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Institute dimension from administering and funding institutes."""
    s = _silver(spark, tables_dir, ["silver_admin_agencies", "silver_funding_agencies"], as_of)
    return gold.dim_agencies(s["silver_admin_agencies"], s["silver_funding_agencies"])


def fact_funding(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Funding fact with grant, organisation and institute keys."""
    return _Star(spark, tables_dir, as_of).table("fact_funding")


def bridge_publications(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grants to publications."""
    return _Star(spark, tables_dir, as_of).table("bridge_publications")


def bridge_clinical_trials(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grants to clinical trials."""
    return _Star(spark, tables_dir, as_of).table("bridge_clinical_trials")


def bridge_spending_categories(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grants to spending categories."""
    return _Star(spark, tables_dir, as_of).table("bridge_spending_categories")


def bridge_terms(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Grants to research terms."""
    return _Star(spark, tables_dir, as_of).table("bridge_terms")


GOLD_TABLES = [
    "dim_grants", "dim_organizations", "dim_personnel", "dim_study_sections", "dim_agencies",
    "fact_funding", "bridge_publications", "bridge_clinical_trials", "bridge_spending_categories", "bridge_terms",
]


def gold_star_build(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Write the ten gold tables of the star schema; one row per table with its row count."""
    star = _Star(spark, tables_dir, as_of, persist=True)
    built = {name: star.table(name) for name in GOLD_TABLES}

    def write(name: str) -> None:
        tables.write_table(built[name], f"{star.run}/gold/{name}")

    # The ten tables are independent: submit their writes together so small jobs share the
    # cluster instead of queueing; the parsed payloads are cached once for all of them.
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            for done in [pool.submit(write, name) for name in GOLD_TABLES]:
                done.result()
    finally:
        normalize.release(star.normalized)
    counts = [
        tables.read_table(spark, f"{star.run}/gold/{name}", built[name].schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in GOLD_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def grants_for_organization(spark: SparkSession, tables_dir: str, year: int = 2024, org_name: str | None = None, as_of=None) -> DataFrame:
    """Grant and funding rows of one organisation name in one year; by default the name with
    the most fact rows that year."""
    star = _Star(spark, tables_dir, as_of)
    fact, dim_orgs = star.table("fact_funding"), star.table("dim_organizations")
    name = org_name if org_name is not None else gold.busiest_organization_name(fact, dim_orgs, year)
    return gold.grants_for_organization(fact, dim_orgs, star.table("dim_grants"), year, name)


def investigator_funding(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per investigator name over all years: distinct publications and total award."""
    s = _silver(spark, tables_dir, ["silver_investigators", "silver_program_officers", "silver_projects", "silver_publications"], as_of)
    personnel = gold.dim_personnel(s["silver_investigators"], s["silver_program_officers"])
    # The fact and the publication bridge hold one row per silver project and publication row;
    # this query uses none of their identifiers, so the silver tables serve directly and no
    # identifiers are issued.
    return gold.investigator_funding(personnel, s["silver_projects"], s["silver_publications"])


# ------------------------------------------------------------------- silver maintenance


def silver_refresh(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Normalise the raw rows of ``years`` (all by default) into the twelve silver tables of a
    new lake folder, merge each by newer-wins, record silver freshness; rows per table."""
    stamp = resolve_as_of(spark, as_of)
    raw = _table(spark, tables_dir, "bronze_projects")
    if years is not None:
        raw = raw.filter(F.col("fiscal_year").isin(list(years)))
    run = lake_dir or new_run_dir(spark, "silver")
    counts = silver.refresh_silver(raw, f"{run}/silver", f"{run}/_staging", stamp)
    projects = tables.read_table(spark, f"{run}/silver/silver_projects", normalize.build_table(raw, "silver_projects", stamp).schema)
    fresh = refresh.layer_freshness(_table(spark, tables_dir, "landing_lines"), raw, projects)
    tables.replace_folders(fresh.filter(F.col("layer") == "silver"), f"{run}/silver_freshness")
    return counts


def normalize_all(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None, as_of=None) -> DataFrame:
    """Rows of every named silver table built from one parse of the raw payloads."""
    return silver.normalize_all(_table(spark, tables_dir, "bronze_projects"), resolve_as_of(spark, as_of), names)


def stage_row_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows read, deduplicated, parsed and ready at each stage of the silver build."""
    return silver.stage_row_counts(_table(spark, tables_dir, "bronze_projects"), resolve_as_of(spark, as_of))


def incremental_refresh(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Landing to bronze to silver for ``years`` over a lake seeded with the given raw table;
    rows per written table."""
    stamp = resolve_as_of(spark, as_of)
    run = lake_dir or new_run_dir(spark, "refresh")
    counts = refresh.incremental_refresh(
        _table(spark, tables_dir, "landing_lines"),
        f"{run}/bronze_projects",
        f"{run}/silver",
        f"{run}/_staging",
        stamp,
        years=years,
        seed_bronze=_table(spark, tables_dir, "bronze_projects"),
        rejects_path=f"{run}/bronze_rejects",
        manifest_path=f"{run}/_run_manifests/{uuid.uuid4().hex}",
    )
    raw = tables.read_table(spark, f"{run}/bronze_projects", tables.BRONZE_SCHEMA)
    projects = tables.read_table(spark, f"{run}/silver/silver_projects", normalize.build_table(raw, "silver_projects", stamp).schema)
    fresh = refresh.layer_freshness(_table(spark, tables_dir, "landing_lines"), raw, projects)
    tables.replace_folders(fresh, f"{run}/layer_freshness")
    return counts


def changed_keys_refresh(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Seed a lake with the given raw table and its silver tables, then load every landing
    line and re-normalise only the raw keys the load inserted or updated; returns those keys
    with their merge action."""
    stamp = resolve_as_of(spark, as_of)
    run = lake_dir or new_run_dir(spark, "changed")
    seed = _table(spark, tables_dir, "bronze_projects").select(*bronze.BRONZE_COLUMNS)
    tables.create_table_if_missing(spark, seed, f"{run}/bronze_projects", "fiscal_year")
    if not tables.table_exists(spark, f"{run}/silver/silver_study_sections"):  # the last one built
        silver.refresh_silver(seed, f"{run}/silver", f"{run}/_staging", stamp)
    return refresh.refresh_changed_keys(
        _table(spark, tables_dir, "landing_lines"), f"{run}/bronze_projects", f"{run}/silver", f"{run}/_staging", stamp,
        rejects_path=f"{run}/bronze_rejects",
    )


def layer_freshness(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Rows, newest extract date and load time per layer and year, with the upstream's
    newest extract date; also written to the run folder for the next run."""
    raw = _table(spark, tables_dir, "bronze_projects")
    projects = normalize.build_table(raw, "silver_projects", resolve_as_of(spark, as_of))
    fresh = refresh.layer_freshness(_table(spark, tables_dir, "landing_lines"), raw, projects)
    path = f"{lake_dir or new_run_dir(spark, 'freshness')}/layer_freshness"
    tables.replace_folders(fresh, path)
    return tables.read_table(spark, path)


def standing_lake_loads(
    spark: SparkSession,
    tables_dir: str,
    cutoffs: Sequence[str] = ("2026-01-04", "2026-06-21", "2026-06-28"),
    as_of=None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load the landing lines into one lake, an extract period after the other; per load and
    table the rows inserted, updated and held afterwards.

    Load n takes the extracts after the previous cutoff up to its own, the last one also later
    and undated lines. A new lake starts with the given raw table and identifiers.
    """
    stamp = resolve_as_of(spark, as_of)
    standing = lake.Lake(spark, lake_dir or new_run_dir(spark, "lake"))
    standing.start(_table(spark, tables_dir, "bronze_projects"), _table(spark, tables_dir, "id_registry"))
    lines = _table(spark, tables_dir, "landing_lines")
    date = paths.file_name_date(F.col("file_path"))
    nth = sum((F.when(date <= F.lit(c).cast("date"), 0).otherwise(1) for c in cutoffs[:-1]), F.lit(1))
    logs = [
        lake.load_extracts(standing, lines.where(nth == load), load, stamp, GRANT_NAMESPACE, GRANT_PREFIX)
        for load in range(1, len(cutoffs) + 1)
    ]
    return reduce(DataFrame.union, logs)


def lake_reports(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Load all landing lines into a lake with its silver tables, then run the funding reports
    on the stored tables; also stores each report with its own columns."""
    stamp = resolve_as_of(spark, as_of)
    standing = lake.Lake(spark, lake_dir or new_run_dir(spark, "reports"))
    standing.start(_table(spark, tables_dir, "bronze_projects"))
    if not lake.has_silver(standing):
        standing.refresh(stamp)
    standing.ingest(_table(spark, tables_dir, "landing_lines"), stamp)
    standing.refresh(stamp)
    return lake.write_reports(standing)


def withdraw_extracts(
    spark: SparkSession, tables_dir: str, first_date: str = "2025-10-05", last_date: str = "2026-01-04", as_of=None, lake_dir: str | None = None
) -> DataFrame:
    """Take the extracts dated from ``first_date`` to ``last_date`` out of a lake and restore the
    grants they had replaced; returns the raw table afterwards."""
    stamp = resolve_as_of(spark, as_of)
    standing = lake.Lake(spark, lake_dir or new_run_dir(spark, "withdraw"))
    standing.start(_table(spark, tables_dir, "bronze_projects"))
    if not lake.has_silver(standing):
        standing.refresh(stamp)
    first, last = date.fromisoformat(first_date), date.fromisoformat(last_date)
    upkeep.withdraw_extracts(standing, _table(spark, tables_dir, "landing_lines"), first, last, stamp)
    return standing.bronze()


def lake_maintenance(
    spark: SparkSession, tables_dir: str, target_mb: int = 128, replaced_before: datetime | None = None, as_of=None, lake_dir: str | None = None
) -> DataFrame:
    """Load all landing lines into a lake, then merge its small files; per table its rows and
    data files before and after."""
    standing = lake.Lake(spark, lake_dir or new_run_dir(spark, "upkeep"))
    incremental_refresh(spark, tables_dir, as_of=as_of, lake_dir=standing.folder)
    return upkeep.maintain(standing, target_mb, replaced_before or datetime.now(timezone.utc))


def grant_search_documents(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Write one search document per grant as JSON lines and return the documents."""
    stamp = resolve_as_of(spark, as_of)
    run = lake_dir or new_run_dir(spark, "search")
    built = normalize.normalize(_table(spark, tables_dir, "bronze_projects"), stamp, search_documents.TABLES, persist=True)
    try:
        registry = _issued_registry(spark, tables_dir, built.tables["silver_projects"], stamp, run)
        documents = tables.stage(search_documents.grant_documents(built.tables, gold.grant_ids(registry)), f"{run}/_staging")
    finally:
        normalize.release(built)
    documents.write.mode("append").option("ignoreNullFields", False).json(f"{run}/grant_documents/{uuid.uuid4().hex}")
    return documents


# ---------------------------------------------------------------------------- profiling


def field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level members of the raw records with their JSON types and record counts."""
    return profile.field_types(_table(spark, tables_dir, "bronze_projects"))


def field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Populated and empty counts and populated share per top-level member."""
    return profile.field_coverage(_table(spark, tables_dir, "bronze_projects"))


def nested_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nested path of the raw records with its JSON types."""
    run = new_run_dir(spark, "paths")
    return profile.nested_field_paths(_table(spark, tables_dir, "bronze_projects"), run)


# ------------------------------------------------------------------ paged API and landing


def _replayed_pages(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Page every recorded slice once and stage the result, so nothing is fetched twice."""
    from tidemark.sources import paged_api

    return tables.stage(paged_api.replay_pages(_table(spark, tables_dir, "api_pages")), f"{run}/_staging")


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every page the paging rules reach over the recorded API answers."""
    from tidemark.sources import paged_api

    return paged_api.records(_replayed_pages(spark, tables_dir, new_run_dir(spark, "pages")))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run: slices, files, records, failed and truncated slices and a status."""
    from tidemark.sources import paged_api

    return paged_api.run_manifest(_replayed_pages(spark, tables_dir, new_run_dir(spark, "pages")))


def landing_sink(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land every successful page as one JSONL file; one row per file with its record count,
    counted from the files as written."""
    from tidemark.sources import landing, paged_api

    stamp = resolve_as_of(spark, as_of)
    run = new_run_dir(spark, "landing")
    landing.write_pages(paged_api.records(_replayed_pages(spark, tables_dir, run)), f"{run}/landing", stamp)
    lines = landing.read_landed_pages(spark, f"{run}/landing")
    return lines.groupBy("run_id", "fiscal_year", "file_name", "source_date").agg(
        F.count(F.lit(1)).cast("int").alias("record_count")
    ).select(
        "run_id", "fiscal_year", F.regexp_extract("file_name", r"_batch(\d+)_", 1).cast("int").alias("batch"),
        "source_date", "record_count",
    )


def extract_to_landing(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Page every slice, land each page as a JSONL file, write the run manifest; one row per
    landed line, read back from the files."""
    from tidemark.sources import landing, paged_api

    stamp = resolve_as_of(spark, as_of)
    run = new_run_dir(spark, "extract")
    pages = _replayed_pages(spark, tables_dir, run)
    landing.write_pages(paged_api.records(pages), f"{run}/landing", stamp)
    tables.write_table(paged_api.run_manifest(pages), f"{run}/ingest_manifest")
    lines = landing.read_landed_pages(spark, f"{run}/landing")
    return lines.select("run_id", "file_name", "line_number", F.col("value").alias("record"))


def extract_to_lake(spark: SparkSession, tables_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """The weekly run: page every slice, land each page as a file, stream the new files into
    the raw table and on into silver; returns the raw table afterwards.

    Running it again with the same load time lands no file twice, and the stream, whose
    progress is kept in the lake, takes only files that it has not seen.
    """
    from tidemark.sources import landing, paged_api
    from tidemark.streaming import landing_stream

    stamp = resolve_as_of(spark, as_of)
    standing = lake.Lake(spark, lake_dir or new_run_dir(spark, "weekly"))
    standing.start(_table(spark, tables_dir, "bronze_projects"))
    landing_dir = f"{standing.folder}/landing"
    pages = _replayed_pages(spark, tables_dir, standing.folder)
    landing.write_pages(paged_api.records(pages), landing_dir, stamp)
    tables.replace_folders(paged_api.run_manifest(pages), f"{standing.folder}/ingest_manifest")
    landing_stream.stream_to_silver(
        landing_stream.landed_pages_stream(spark, landing_dir), standing.bronze_path, standing.silver_dir,
        f"{standing.folder}/_stream", standing.staging_dir, lambda epoch: stamp, rejects_path=f"{standing.folder}/bronze_rejects",
    ).awaitTermination()
    standing.note_freshness(landing.read_landing_folders(spark, landing_dir))
    return standing.bronze()
