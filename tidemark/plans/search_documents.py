"""One nested document per grant for a search index: its texts and everything linked to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.grant_model import PROJECT_KEY

# Each list of a document: the silver table and column that it gathers.
LISTS = {
    "organizations": ("project_organizations", "org_name"),
    "investigators": ("silver_investigators", "full_name"),
    "agencies": ("silver_funding_agencies", "ic_name"),
    "terms": ("silver_terms", "term_text"),
    "spending_categories": ("silver_spending_categories", "category_name"),
    "pmids": ("silver_publications", "pmid"),
    "nct_ids": ("silver_clinical_trials", "nct_id"),
}
TABLES = ["silver_projects", *[table for table, _ in LISTS.values()]]
TEXTS = ["project_title", "abstract_text", "phr_text", "award_amount"]


def grant_documents(silver: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """A row per silver project with a complete key: its identifier, texts and award, and the
    distinct linked values as sorted lists, which are empty where there are none.

    The linked tables are put under each other and grouped once, so seven lists take one
    shuffle of their narrow columns; texts are only moved by the join with the projects.
    """
    linked = []
    for name, (table, column) in LISTS.items():
        value = F.col(column)
        number, text = (value, F.lit(None).cast("string")) if name == "pmids" else (F.lit(None).cast("bigint"), value)
        rows = silver[table].where(value.isNotNull()).dropna(subset=list(PROJECT_KEY))
        linked.append(rows.select(*PROJECT_KEY, F.lit(name).alias("list"), text.alias("text"), number.alias("number")))
    gathered = [
        F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("number" if name == "pmids" else "text")))).alias(name)
        for name in LISTS
    ]
    lists = reduce(DataFrame.union, linked).groupBy(*PROJECT_KEY).agg(*gathered)
    projects = silver["silver_projects"].dropna(subset=list(PROJECT_KEY)).select(*PROJECT_KEY, *TEXTS)
    empty = {name: F.array().cast("array<bigint>" if name == "pmids" else "array<string>") for name in LISTS}
    return (
        projects.join(lists, list(PROJECT_KEY), "left").join(ids, list(PROJECT_KEY), "left")
        .select("grant_id", *PROJECT_KEY, *TEXTS, *[F.coalesce(name, empty[name]).alias(name) for name in LISTS])
    )
