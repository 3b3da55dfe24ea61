"""Normalise the free-text column types declared in specs and validate cell values against them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from feedtrace.functions.arrays import make_struct
from feedtrace.functions.text import empty_to_null, is_full_match, strip

# Placeholders for a blank type in published schemas: the first for long specs, the second for wide specs and families.
UNKNOWN_EMPTY_FIELD = "UNKNOWN (empty field)"
UNKNOWN_NOT_TEXT = "UNKNOWN (empty or not string)"

# Keywords by type family. Order matters: a type belongs to the first family with a keyword that it contains.
TYPE_FAMILIES = {
    "VARCHAR": ["VARCHAR"],
    "CHAR": ["CHAR"],
    "TIMESTAMP": ["TIMESTAMP"],
    "DATE": ["DATE"],
    "INT": ["INT"],
    "DECIMAL": ["DECIMAL", "NUMERIC"],
    "FLOAT": ["FLOAT", "DOUBLE"],
}

# A number in decimal or scientific notation.
NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def normalise_type(declared_type: Column, default: str | None = None) -> Column:
    """Strip and upper-case the declared type, returning ``default`` if it is null or blank."""
    return coalesce(empty_to_null(upper(strip(declared_type))), lit(default))


def type_family(normal: Column) -> Column:
    """Return the family of a normalised type, or null if none matches."""
    return coalesce(
        *(
            when(normal.contains(keyword), family)
            for family, keywords in TYPE_FAMILIES.items()
            for keyword in keywords
        )
    )


def cell_validation_rule(normal: Column) -> Column:
    """Return the ``(kind, max_length)`` validation rule for a normalised type; ``kind`` is null if none applies."""
    max_length = regexp_extract(normal, r"\((\d{1,9})\)\z", 1).try_cast("int")
    kind = (
        when(normal.isin("INT", "INTEGER", "BIGINT", "SMALLINT"), "integer")
        .when(normal.rlike(r"\A(?:DECIMAL|NUMERIC|NUMBER)"), "decimal")
        .when(normal == "DATE", "date")
        .when(normal.contains("CHAR") & max_length.isNotNull(), "text")
    )
    return make_struct(kind=kind, max_length=max_length)


def satisfies_rule(cell: Column, rule: Column) -> Column:
    """Return whether an untrimmed cell satisfies a :func:`cell_validation_rule`."""
    kind = rule["kind"]
    return (
        when(kind == "integer", is_full_match(cell, r"[+-]?\d++"))
        .when(kind == "decimal", is_full_match(cell, r"[+-]?\d++(?:\.\d++)?"))
        .when(
            kind == "date",
            is_full_match(cell, r"(?!0000)\d{4}-\d\d-\d\d")
            & cell.try_cast("date").isNotNull(),
        )
        .when(kind == "text", length(cell) <= rule["max_length"])
    )


def _exceeds_before_rounding(number: Column, threshold: int) -> Column:
    """Return whether a numeric string that rounds to ``threshold`` as a double has an exact value greater than it.

    Compares significant digits: a slightly larger magnitude has the threshold's digits as a prefix, and a slightly
    smaller one doesn't.
    """
    digits = btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
    threshold_digits = str(abs(threshold)).strip("0")
    if threshold < 0:
        return ~digits.startswith(threshold_digits)
    return (
        digits.startswith(threshold_digits)
        & (digits != threshold_digits)
        & ~number.startswith("-")
    )


def is_number_above(cell: Column, threshold: int) -> Column:
    """Return whether the cell, ignoring surrounding spaces, is a number greater than ``threshold``."""
    text = trim(cell)
    rounded = text.try_cast("double")
    is_above = when(
        rounded == threshold, _exceeds_before_rounding(text, threshold)
    ).otherwise(rounded > threshold)
    return when(is_full_match(text, NUMBER), is_above).otherwise(False)
