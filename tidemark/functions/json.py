"""JSON predicates and typed member access, all JVM-side.

Member typing follows ``from_json``: a quoted or fractional number read as an integer is
null, a number, list or object read as text keeps its compact JSON text, and a mistyped
member leaves its siblings intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


# What JSON itself does not allow, but Spark's parser does unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, with only JSON white space around it."""
    return object_string_member(text, "_")[0]


def object_string_member(text: Column, name: str) -> tuple[Column, Column]:
    """``(is_object, value)`` from a single parse: whether ``text`` is exactly one JSON object,
    and its member ``name`` when that is a JSON string (else null). Use both in one
    projection so Catalyst evaluates the shared parse once.

    The text is parsed as the first of two array elements, and the second holds its hash.
    Text that ends early, goes on after the object or closes the array itself can't be
    followed by that element, and the brace test rejects values other than objects."""
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    digest = F.md5(text)
    followed = F.concat(F.lit("["), text, F.lit(f',{{"{name}":"'), digest, F.lit('"}]'))
    parsed = F.from_json(followed, f"array<struct<`{name}`: variant>>", STRICT)
    last = F.variant_get(F.try_element_at(parsed, F.lit(2)).getField(name), "$", "string")
    one_object = trimmed.startswith("{") & trimmed.endswith("}") & (F.size(parsed) == 2) & (last == digest)
    is_object = F.coalesce(one_object, F.lit(False))
    value = F.try_element_at(parsed, F.lit(1)).getField(name)
    member = F.when(is_object & (F.schema_of_variant(value) == "STRING"), F.variant_get(value, "$", "string"))
    return is_object, member


def json_string_member(text: Column, name: str) -> Column:
    """The member ``name`` of a JSON object when its value is a JSON string, else null."""
    return object_string_member(text, name)[1]


def json_text_member(text: Column, name: str) -> Column:
    """The member ``name`` as text: a string's content, any other value's compact JSON."""
    return F.from_json(text, f"`{name}` string").getField(name)


def json_type_name(value: Column) -> Column:
    """JSON type of a variant value: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(value)
    head = F.substring_index(schema, "<", 1)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(head == "OBJECT", F.lit("object"))
        .when(head == "ARRAY", F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
