"""Column expressions: JSON typing, date normalisation, derived keys and landing-path parsing."""

from tidemark.functions.dates import iso_date_strict, leading_iso_date
from tidemark.functions.json import (
    is_json_object,
    json_string_member,
    json_text_member,
    json_type_name,
)
from tidemark.functions.keys import funding_key, org_key
from tidemark.functions.paths import (
    file_name,
    file_name_date,
    file_year,
    partition_path_date,
)

__all__ = [
    "file_name",
    "file_name_date",
    "file_year",
    "funding_key",
    "is_json_object",
    "iso_date_strict",
    "json_string_member",
    "json_text_member",
    "json_type_name",
    "leading_iso_date",
    "org_key",
    "partition_path_date",
]
