"""Strict JSON parsing for string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    to_json,
    when,
)

from feedtrace.functions.arrays import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"closed_{uuid.uuid4().hex}"


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields that don't match their declared type become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object; never null.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input. The text is therefore
    wrapped in an array and followed by a sentinel object, which parses as the second element only if the entire text
    is a single value.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":true}}]'))

    def is_single_object(items: Column) -> Column:
        return get(items, 0).isNotNull() & get(items, 1)[_SENTINEL_KEY]

    return bind(
        parse_json(wrapped, f"array<struct<{_SENTINEL_KEY}: boolean>>"),
        is_single_object,
    ).eqNullSafe(True)


def json_members(text: Column) -> Column:
    """Return a JSON object's ``(key, value)`` entries, preserving order and duplicate keys; null for other input.

    Values are left as JSON text, so one with an unexpected structure doesn't affect parsing of the others.
    """
    return when(
        is_json_object(text), map_entries(parse_json(text, "map<string, string>"))
    )


def variant_as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return when(to_json(value).startswith('"'), value.cast("string"))
