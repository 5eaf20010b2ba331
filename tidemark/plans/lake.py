"""One standing lake: where its tables are, how extracts are loaded into it, what it reports.

A lake holds the raw table, the twelve silver tables, the issued grant identifiers, rejected
lines, the freshness of its layers and a log of its loads. Every load starts from what the one
before it stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ids import append_new_ids
from tidemark.plans import analytics
from tidemark.plans.bronze import BRONZE_COLUMNS, ingest_lines
from tidemark.plans.grant_model import GRANT_TABLES, PROJECT_KEY
from tidemark.plans.refresh import layer_freshness
from tidemark.plans.silver import merge_silver, stored_silver
from tidemark.sources.tables import BRONZE_SCHEMA, Written, create_table_if_missing, read_table, replace_folders, table_exists, write_table

REGISTRY_SCHEMA = (
    "issued_id string, id_number bigint, id_prefix string, project_num string, fiscal_year int, issued_at timestamp"
)
LOG_SCHEMA = "load int, table_name string, inserted bigint, updated bigint, row_count bigint, max_source_date date"


@dataclass(frozen=True)
class Lake:
    """The tables of the lake in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def bronze_path(self) -> str:
        return f"{self.folder}/bronze_projects"

    @property
    def silver_dir(self) -> str:
        return f"{self.folder}/silver"

    @property
    def registry_path(self) -> str:
        return f"{self.folder}/id_registry"

    @property
    def staging_dir(self) -> str:
        return f"{self.folder}/_staging"

    def bronze(self) -> DataFrame:
        return read_table(self.spark, self.bronze_path, BRONZE_SCHEMA)

    def silver(self, name: str) -> DataFrame:
        return stored_silver(self.spark, self.silver_dir, name)

    def registry(self) -> DataFrame:
        return read_table(self.spark, self.registry_path, T.StructType.fromDDL(REGISTRY_SCHEMA))

    def start(self, bronze: DataFrame, registry: DataFrame | None = None) -> None:
        """Copy the first raw rows and identifiers into the lake, unless it has its own."""
        create_table_if_missing(self.spark, bronze.select(*BRONZE_COLUMNS), self.bronze_path, "fiscal_year")
        if registry is not None:
            create_table_if_missing(self.spark, registry, self.registry_path, None)

    def ingest(self, lines: DataFrame, as_of: datetime) -> Written | None:
        """Merge landing lines into the raw table; invalid lines become rejects."""
        return ingest_lines(lines, self.bronze_path, self.staging_dir, as_of, rejects_path=f"{self.folder}/bronze_rejects")

    def refresh(self, as_of: datetime) -> dict[str, Written | None]:
        """Merge the silver tables built from the whole raw table into the stored ones."""
        return merge_silver(self.bronze(), self.silver_dir, self.staging_dir, as_of)

    def note_freshness(self, landing_lines: DataFrame) -> None:
        replace_folders(layer_freshness(landing_lines, self.bronze(), self.silver("silver_projects")), f"{self.folder}/layer_freshness")


def load_extracts(lake: Lake, lines: DataFrame, load: int, as_of: datetime, namespace: str, prefix: str) -> DataFrame:
    """Load landing lines into every layer of the lake and return what that changed.

    One row per table: rows inserted and updated, rows held afterwards and their newest extract
    date. The rows are also added to the lake's ``load_log``, as the load's last step. Loading
    the same lines again inserts and updates nothing. A load that fails leaves every table
    complete, and is finished by running it again.
    """
    spark = lake.spark
    changes = {"bronze_projects": lake.ingest(lines, as_of), **lake.refresh(as_of)}
    keys = lake.silver("silver_projects").select(*PROJECT_KEY).dropna().distinct()
    issued = append_new_ids(lake.registry_path, keys, list(PROJECT_KEY), namespace, prefix, as_of, lake.staging_dir, REGISTRY_SCHEMA)
    counts = {name: (w.inserted, w.updated) if w else (0, 0) for name, w in changes.items()}
    counts["id_registry"] = (issued.count(), 0)
    lake.note_freshness(lines)
    stored = {"bronze_projects": lake.bronze(), "id_registry": lake.registry().withColumn("source_date", F.lit(None).cast("date"))}
    stored |= {name: lake.silver(name) for name in GRANT_TABLES}
    facts = None
    for name, rows in stored.items():
        fact = rows.agg(F.count(F.lit(1)).alias("row_count"), F.max("source_date").alias("max_source_date"))
        inserted, updated = (F.lit(n).cast("bigint") for n in counts[name])
        fact = fact.select(F.lit(load).alias("load"), F.lit(name).alias("table_name"), inserted.alias("inserted"), updated.alias("updated"), "row_count", "max_source_date")
        facts = fact if facts is None else facts.union(fact)
    log = spark.createDataFrame(facts.collect(), LOG_SCHEMA)
    write_table(log.withColumn("as_of", F.lit(as_of).cast("timestamp")).coalesce(1), f"{lake.folder}/load_log", mode="append")
    return log


def reports(lake: Lake) -> dict[str, tuple[DataFrame, list[str], str | None, str | None]]:
    """The funding reports over the stored silver tables: rows, key columns, count and sum."""
    projects = lake.silver("silver_projects")
    return {
        "projects_by_year": (analytics.projects_by_year(projects), ["fiscal_year"], "project_count", None),
        "top_organizations": (
            analytics.top_organizations(lake.silver("project_organizations"), projects),
            ["org_name", "org_state", "org_city"], "project_count", "total_funding",
        ),
        "top_investigators": (
            analytics.top_investigators(lake.silver("silver_investigators"), projects, lake.silver("silver_publications")),
            ["full_name", "is_contact_pi"], "project_count", "total_funding",
        ),
        "top_terms": (analytics.top_terms(lake.silver("silver_terms"), projects), ["term_text"], "project_count", "total_funding"),
        "funding_by_agency": (
            analytics.funding_by_agency(lake.silver("silver_admin_agencies"), projects),
            ["ic_abbreviation", "ic_name"], "project_count", "total_awards",
        ),
        "trial_linked_projects": (
            analytics.trial_linked_projects(projects, lake.silver("silver_clinical_trials")),
            ["project_num", "nct_id"], None, "award_amount",
        ),
    }


def write_reports(lake: Lake) -> DataFrame:
    """Store every report as ``<lake>/reports/<name>`` with its own columns, and return all of
    them in one shape: report, keys (as text), project_count, total_funding."""
    combined = None
    for name, (rows, keys, count, total) in reports(lake).items():
        path = f"{lake.folder}/reports/{name}"
        replace_folders(rows, path)
        measures = [
            (F.col(c) if c else F.lit(None)).cast("bigint").alias(alias)
            for c, alias in ((count, "project_count"), (total, "total_funding"))
        ]
        stored = read_table(lake.spark, path, rows.schema).select(
            F.lit(name).alias("report"), F.array(*[F.col(k).cast("string") for k in keys]).alias("keys"), *measures
        )
        combined = stored if combined is None else combined.unionByName(stored)
    return combined


def has_silver(lake: Lake) -> bool:
    return table_exists(lake.spark, f"{lake.silver_dir}/silver_projects")
