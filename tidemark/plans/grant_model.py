"""Declarative specs of the silver grant tables.

Each ``TableSpec`` says where its rows live in a raw grant record (the record itself, a
nested object, a nested list of objects, or a list of strings), which members become which
typed columns, which column must be present for a row to count, and the merge key. The
parse schema for ``from_json`` is derived from the specs, so every payload is parsed once
for all tables and only the members some table needs are materialised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import types as T

PROJECT_KEY = ("project_num", "fiscal_year")

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    # Dates arrive as text and are normalised after parsing.
    "date": T.StringType(),
}


@dataclass(frozen=True)
class Field:
    member: str
    column: str
    dtype: str = "string"


def fld(member: str, dtype: str = "string", column: str | None = None) -> Field:
    return Field(member, column or member, dtype)


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[Field, ...]
    # Where rows come from: "record", "object" (one nested object), "list" (one row per
    # object in a nested list) or "values" (one row per string in a nested list).
    shape: str = "record"
    nested: str | None = None
    required: str | None = None
    merge_key: tuple[str, ...] = PROJECT_KEY
    partition_by: str | None = "fiscal_year"
    with_org_key: bool = False

    @property
    def columns(self) -> list[str]:
        lead = ["org_key"] if self.with_org_key else []
        return [*lead, *PROJECT_KEY, *[f.column for f in self.fields], "ingestion_datetime", "source_date"]

    def column_types(self) -> dict[str, str]:
        types = {"project_num": "string", "fiscal_year": "int", "org_key": "string"}
        types.update({f.column: f.dtype for f in self.fields})
        types.update({"ingestion_datetime": "timestamp", "source_date": "date"})
        return types


_ORG_FIELDS = tuple(
    fld(m)
    for m in (
        "org_name", "org_city", "org_state", "org_state_name", "org_country", "org_zipcode",
        "org_fips", "dept_type", "org_duns", "org_uei", "org_ipf_code",
    )
)
_AGENCY_FIELDS = (fld("code", column="ic_code"), fld("abbreviation", column="ic_abbreviation"), fld("name", column="ic_name"))

SILVER_PROJECTS = TableSpec(
    "silver_projects",
    (
        fld("appl_id", "bigint"), fld("subproject_id"), fld("project_serial_num"), fld("core_project_num"),
        fld("activity_code"), fld("project_title"),
        fld("project_start_date", "date"), fld("project_end_date", "date"),
        fld("budget_start", "date", "budget_start_date"), fld("budget_end", "date", "budget_end_date"),
        fld("award_notice_date", "date"), fld("award_type"),
        fld("award_amount", "bigint"), fld("direct_cost_amt", "bigint"), fld("indirect_cost_amt", "bigint"),
        fld("total_cost", "bigint"), fld("total_cost_sub_project", "bigint"),
        fld("abstract_text"), fld("phr_text"), fld("project_detail_url"), fld("contact_pi_name"),
        fld("publication_count", "int"), fld("arra_funded"), fld("funding_mechanism"), fld("cfda_code"),
    ),
)

# The organisation hash alone is the merge key, so one project survives per organisation.
SILVER_ORGANIZATIONS = TableSpec(
    "silver_organizations", _ORG_FIELDS, "object", "organization", "org_name",
    merge_key=("org_key",), partition_by=None, with_org_key=True,
)
# Keyed by organisation and project, so every project keeps its organisation.
PROJECT_ORGANIZATIONS = TableSpec(
    "project_organizations", _ORG_FIELDS, "object", "organization", "org_name",
    merge_key=("org_key", *PROJECT_KEY), with_org_key=True,
)
SILVER_INVESTIGATORS = TableSpec(
    "silver_investigators",
    (fld("profile_id", "bigint"), fld("first_name"), fld("middle_name"), fld("last_name"),
     fld("full_name"), fld("is_contact_pi", "boolean")),
    "list", "principal_investigators", "profile_id", merge_key=(*PROJECT_KEY, "profile_id"),
)
SILVER_PROGRAM_OFFICERS = TableSpec(
    "silver_program_officers",
    (fld("first_name"), fld("middle_name"), fld("last_name"), fld("full_name")),
    "list", "program_officers", "full_name", merge_key=(*PROJECT_KEY, "full_name"),
)
SILVER_PUBLICATIONS = TableSpec(
    "silver_publications", (fld("pmid", "bigint"), fld("pmc_id")),
    "list", "publications", "pmid", merge_key=(*PROJECT_KEY, "pmid"),
)
SILVER_CLINICAL_TRIALS = TableSpec(
    "silver_clinical_trials", (fld("nct_id"),),
    "list", "clinical_trials", "nct_id", merge_key=(*PROJECT_KEY, "nct_id"),
)
SILVER_ADMIN_AGENCIES = TableSpec(
    "silver_admin_agencies", _AGENCY_FIELDS, "object", "agency_ic_admin", "ic_code",
)
SILVER_FUNDING_AGENCIES = TableSpec(
    "silver_funding_agencies", _AGENCY_FIELDS, "list", "agency_ic_fundings", "ic_code",
    merge_key=(*PROJECT_KEY, "ic_code"),
)
SILVER_SPENDING_CATEGORIES = TableSpec(
    "silver_spending_categories", (fld("name", column="category_name"),),
    "list", "spending_categories", "category_name", merge_key=(*PROJECT_KEY, "category_name"),
)
SILVER_TERMS = TableSpec(
    "silver_terms", (Field("", "term_text"),), "values", "terms", "term_text",
    merge_key=(*PROJECT_KEY, "term_text"),
)
SILVER_STUDY_SECTIONS = TableSpec(
    "silver_study_sections",
    (fld("srg_code"), fld("srg_flex"), fld("sra_designator_code"), fld("sra_flex_code"),
     fld("group_code"), fld("name", column="study_section_name")),
    "object", "full_study_section", "srg_code",
)

GRANT_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        SILVER_PROJECTS, SILVER_ORGANIZATIONS, PROJECT_ORGANIZATIONS, SILVER_INVESTIGATORS,
        SILVER_PROGRAM_OFFICERS, SILVER_PUBLICATIONS, SILVER_CLINICAL_TRIALS, SILVER_ADMIN_AGENCIES,
        SILVER_FUNDING_AGENCIES, SILVER_SPENDING_CATEGORIES, SILVER_TERMS, SILVER_STUDY_SECTIONS,
    )
}


def lookup(names: Iterable[str] | None) -> list[TableSpec]:
    """Specs by name, in the order given (all tables when ``names`` is None).
    An unknown name raises before anything is built."""
    if names is None:
        return list(GRANT_TABLES.values())
    names = list(names)
    unknown = [n for n in names if n not in GRANT_TABLES]
    if unknown:
        raise KeyError(f"unknown table definitions: {unknown}")
    return [GRANT_TABLES[n] for n in names]


def parse_schema(specs: Sequence[TableSpec], extra_members: Sequence[str] = ()) -> T.StructType:
    """The smallest record schema that serves every spec, plus extra text members.

    List elements stay untyped here: an element of another type would null its whole list.
    ``table_rows`` types them one by one."""
    top: dict[str, T.DataType] = {"project_num": T.StringType(), "fiscal_year": T.IntegerType()}
    nested: dict[str, dict[str, T.DataType]] = {}
    shapes: dict[str, str] = {}
    for spec in specs:
        if spec.shape == "record":
            for f in spec.fields:
                top.setdefault(f.member, _TYPES[f.dtype])
        elif spec.shape == "values":
            shapes[spec.nested] = "values"
        else:
            shapes[spec.nested] = spec.shape
            members = nested.setdefault(spec.nested, {})
            for f in spec.fields:
                members.setdefault(f.member, _TYPES[f.dtype])
    for member in extra_members:
        top.setdefault(member, T.StringType())
    fields = [T.StructField(name, dtype) for name, dtype in top.items()]
    for name, shape in shapes.items():
        if shape == "object":
            fields.append(T.StructField(name, T.StructType([T.StructField(m, t) for m, t in nested[name].items()])))
        else:
            fields.append(T.StructField(name, T.ArrayType(T.VariantType() if shape == "values" else T.StringType())))
    return T.StructType(fields)


def element_schema(spec: TableSpec) -> T.StructType:
    """The members that a spec takes from each object of its list."""
    return T.StructType([T.StructField(f.member, _TYPES[f.dtype]) for f in spec.fields])
