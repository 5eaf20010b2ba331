"""Grant star schema: five dimensions, one funding fact and four bridges from silver tables.

Grant identifiers come from the identifier registry (see ``operators.ids.issue_ids``): the
smallest-numbered identifier per (project_num, fiscal_year). Joins on keys use plain
equality, so rows with a null key part get no identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import funding_key
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.plans.grant_model import PROJECT_KEY

PK = list(PROJECT_KEY)

DIM_GRANT_COLUMNS = [
    "project_num", "fiscal_year", "appl_id", "subproject_id", "core_project_num", "project_serial_num",
    "activity_code", "project_title", "abstract_text", "phr_text", "project_detail_url", "contact_pi_name",
    "publication_count", "project_start_date", "project_end_date",
]
PERSON_COLUMNS = ["project_num", "fiscal_year", "profile_id", "first_name", "middle_name", "last_name", "full_name", "is_contact_pi"]


def grant_ids(registry: DataFrame) -> DataFrame:
    """One identifier per grant key: the smallest ``id_number`` registered for it."""
    keyed = registry.filter(F.col("project_num").isNotNull() & F.col("fiscal_year").isNotNull())
    first = latest_per_key(keyed, PK, [F.col("id_number").asc(), F.col("issued_id").asc()])
    return first.select(*PK, F.col("issued_id").alias("grant_id"))


def dim_grants(projects_with_extras: DataFrame, ids: DataFrame) -> DataFrame:
    """Project attributes with the grant identifier and two raw extras: the compact JSON of
    ``project_num_split`` and ``all_text`` from the payload behind each row."""
    return projects_with_extras.join(ids, PK, "left").select(
        "grant_id", *DIM_GRANT_COLUMNS,
        F.col("project_num_split").alias("project_num_split_json"), "all_text",
    )


def dim_organizations(project_orgs: DataFrame) -> DataFrame:
    """One row per distinct (org_name, org_city, org_state), nulls included, with its org_key."""
    return project_orgs.select("org_key", "org_name", "org_city", "org_state").distinct()


def dim_personnel(investigators: DataFrame, officers: DataFrame) -> DataFrame:
    """Investigators (role PI) and programme officers (role PO) per project and year."""
    pis = investigators.select(F.lit("PI").alias("role_type"), *PERSON_COLUMNS)
    pos = officers.select(
        F.lit("PO").alias("role_type"), *PK,
        F.lit(None).cast("bigint").alias("profile_id"), "first_name", "middle_name", "last_name", "full_name",
        F.lit(None).cast("boolean").alias("is_contact_pi"),
    )
    return pis.unionByName(pos)


def dim_study_sections(study_sections: DataFrame) -> DataFrame:
    """One row per review group code: the attributes of its newest row."""
    attrs = ["srg_flex", "sra_designator_code", "sra_flex_code", "group_code", "study_section_name"]
    newest = latest_per_key(study_sections, ["srg_code"], newest_first("source_date", attrs))
    return newest.select("srg_code", *attrs)


def dim_agencies(admin_agencies: DataFrame, funding_agencies: DataFrame) -> DataFrame:
    """One row per institute code from administering and funding institutes, newest row wins."""
    cols = ["ic_code", "ic_abbreviation", "ic_name", "source_date"]
    both = admin_agencies.select(*cols).unionByName(funding_agencies.select(*cols))
    newest = latest_per_key(both, ["ic_code"], newest_first("source_date", ["ic_abbreviation", "ic_name"]))
    return newest.select("ic_code", "ic_abbreviation", "ic_name")


def fact_funding(projects: DataFrame, ids: DataFrame, project_orgs: DataFrame, admin_agencies: DataFrame) -> DataFrame:
    """Four money measures per project and year with grant, organisation and institute keys."""
    org = project_orgs.groupBy(*PK).agg(F.min("org_key").alias("org_key"))
    ic = admin_agencies.select(*PK, "ic_code")
    joined = projects.join(ids, PK, "left").join(org, PK, "left").join(ic, PK, "left")
    return joined.select(
        funding_key(F.col("project_num"), F.col("fiscal_year")).alias("funding_key"),
        "grant_id", "org_key", "ic_code", *PK,
        "award_amount", "direct_cost_amt", "indirect_cost_amt", "total_cost",
    )


def bridge(silver_table: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """A silver child table with the grant identifier of its project."""
    return silver_table.select(*PK, *columns).join(ids, PK, "left").select("grant_id", *PK, *columns)


BRIDGE_COLUMNS = {
    "bridge_publications": ("silver_publications", ["pmid", "pmc_id"]),
    "bridge_clinical_trials": ("silver_clinical_trials", ["nct_id"]),
    "bridge_spending_categories": ("silver_spending_categories", ["category_name"]),
    "bridge_terms": ("silver_terms", ["term_text"]),
}


def busiest_organization_name(fact: DataFrame, dim_orgs: DataFrame, year: int) -> DataFrame:
    """One row: the organisation name with the most fact rows in ``year`` (ties by name)."""
    names = dim_orgs.select("org_key", "org_name").distinct()
    return (
        fact.filter(F.col("fiscal_year") == year).select("org_key")
        .join(names, "org_key")
        .groupBy("org_name").agg(F.count(F.lit(1)).alias("__rows"))
        .orderBy(F.col("__rows").desc(), "org_name")
        .limit(1)
        .select("org_name")
    )


def grants_for_organization(
    fact: DataFrame, dim_orgs: DataFrame, dims_grants: DataFrame, year: int, org_name: str | DataFrame
) -> DataFrame:
    """Grant and funding rows of one organisation name in one year, through the star schema."""
    names = org_name if isinstance(org_name, DataFrame) else fact.sparkSession.createDataFrame([(org_name,)], "org_name string")
    keys = dim_orgs.join(names, "org_name", "left_semi").select("org_key").distinct()
    rows = fact.filter(F.col("fiscal_year") == year).join(keys, "org_key", "left_semi")
    return rows.join(dims_grants.select("grant_id", "project_title"), "grant_id").select(
        "grant_id", *PK, "project_title", "award_amount", "direct_cost_amt", "indirect_cost_amt", "total_cost", "org_key"
    )


def investigator_funding(personnel: DataFrame, fact: DataFrame, bridge_pubs: DataFrame) -> DataFrame:
    """Per investigator name over all years: distinct publications and total award.

    The join matches on ``project_num`` alone (not the year), so an award repeats once per
    publication row and per matching year. The sum is computed from per-project aggregates
    (award sum x max(1, publication rows)) instead of materialising that product.
    """
    pis = personnel.filter(F.col("role_type") == "PI").select("full_name", "project_num")
    per_project = fact.filter(F.col("project_num").isNotNull()).groupBy("project_num").agg(
        F.sum("award_amount").alias("__awards")
    )
    pub_rows = bridge_pubs.groupBy("project_num").agg(F.count(F.lit(1)).alias("__pub_rows"))
    weight = F.greatest(F.coalesce(F.col("__pub_rows"), F.lit(0)), F.lit(1))
    totals = (
        pis.join(per_project, "project_num")
        .join(pub_rows, "project_num", "left")
        .groupBy("full_name")
        .agg(F.sum(F.col("__awards") * weight).alias("total_funding"))
    )
    pmids = bridge_pubs.filter(F.col("pmid").isNotNull()).select("project_num", "pmid").distinct()
    pub_count = (
        pis.distinct().join(per_project.select("project_num"), "project_num")
        .join(pmids, "project_num")
        .select("full_name", "pmid").distinct()
        .groupBy("full_name").agg(F.count(F.lit(1)).alias("publication_count"))
    )
    counted = pub_count.withColumnRenamed("full_name", "__name")
    joined = totals.join(counted, totals["full_name"].eqNullSafe(counted["__name"]), "left")
    return (
        joined.select(
            "full_name",
            F.coalesce(F.col("publication_count"), F.lit(0)).cast("bigint").alias("publication_count"),
            "total_funding",
        )
        .orderBy(F.col("total_funding").desc_nulls_last(), "full_name")
    )
