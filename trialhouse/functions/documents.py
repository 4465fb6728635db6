"""Parse JSON with an unreliable schema using Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of document 5f1c9e"

# Maps Spark variant type names to JSON type names. All other variant types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of rejecting the document.

    Spark only exposes this as a session config, which must still be set when the query runs.
    ``build_session`` enables it at startup; this enables it on any other session and leaves it set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_marked(text: Column) -> Column:
    """Parse JSON text with an end sentinel appended; pass the result to :func:`parse_json_object`.

    Spark's parser stops after the first JSON value and ignores trailing content. Wrapping both in
    an array detects this: the sentinel is the second element only if nothing followed that value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def parse_json_object(wrapped_variant: Column | str, schema: str) -> Column:
    """Cast the document to a struct ``schema``; null unless the text was exactly one JSON object.

    A field that cannot be cast to its declared type becomes null without affecting other fields.
    """
    has_sentinel = try_variant_get(wrapped_variant, "$[1]", "string") == _END_SENTINEL
    return when(has_sentinel, try_variant_get(wrapped_variant, "$[0]", schema))


def variant_string_or_null(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def only_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the variant's JSON type name, or ``absent`` if the value is SQL null."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    type_name = try_element_at(
        type_map, substring_index(schema_of_variant(value), "<", 1)
    )
    return when(value.isNull(), "absent").otherwise(coalesce(type_name, lit("number")))
