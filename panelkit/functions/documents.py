"""Strict parsing of JSON documents whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    md5,
    rlike,
    schema_of_variant,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
)

from panelkit.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse a single JSON object into a variant.

    Return null for any other input, including truncated JSON or trailing content. For duplicate keys,
    the last value is kept.
    """
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content. The input
    # cannot spoof the sentinel, as it would have to contain its own hash.
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))

    def try_parse(acc: Column, is_retry: Column) -> Column:
        json_text = when(is_retry, _deduplicate_json_keys(wrapped)).otherwise(wrapped)
        return coalesce(acc, try_parse_json(json_text))

    def unwrap(values: Column) -> Column:
        has_sentinel = try_variant_get(values, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(values, "$[0]", "variant"))

    # Use a fold so that valid input is parsed once and only failures are retried.
    parsed = aggregate(lit([False, True]), lit(None).cast("variant"), try_parse, unwrap)
    return when(rlike(text, lit(r"\A\s*\{")), parsed)


def _deduplicate_json_keys(json_array: Column) -> Column:
    """Remove duplicate object keys from a two-element JSON array, returning null if it is malformed.

    Variants reject duplicate keys. Spark's JSON parser validates the syntax, then Gson (bundled with
    Spark) reserializes the text.
    """
    is_valid = (
        array_size(from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)) == 2
    )
    return when(
        is_valid,
        try_reflect(lit("com.google.gson.JsonParser"), lit("parseString"), json_array),
    )


def is_integer(value: Column) -> Column:
    """Check whether a variant is a JSON integer, as opposed to a decimal or a numeric string."""
    return schema_of_variant(value) == "BIGINT"


def is_text_or_number(value: Column) -> Column:
    """Check whether a variant is a JSON string or number."""
    return schema_of_variant(value).rlike(r"\A(?:STRING|BIGINT|DECIMAL|DOUBLE)")


def integer_at(document: ColumnOrName, path: str) -> Column:
    """Extract the JSON integer at ``path`` from a variant, or null if it is missing or not an integer."""
    value = try_variant_get(document, path, "variant")
    return when(is_integer(value), value.try_cast("bigint"))
