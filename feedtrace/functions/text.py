"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    sha2,
    split,
    to_json,
    transform,
)

# The characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(empty_to_null(text), lit(default))


def anchor_pattern(pattern: str) -> str:
    r"""Anchor a regex to match the entire string. Uses ``\z`` because ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(anchor_pattern(pattern))


def full_match_group(text: Column, pattern: Column, group: int) -> Column:
    """Extract a capture group using a per-row regex; empty unless the pattern matches the entire string."""
    anchored_pattern = concat(lit(r"\A(?:"), pattern, lit(r")\z"))
    return call_function("regexp_extract", text, anchored_pattern, lit(group))


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated list and strip each item, keeping empty items."""
    return transform(split(text, ","), strip)


def stable_uuid(*parts: Column) -> Column:
    """Derive a deterministic UUID-formatted id from ``parts``, so task retries produce the same id."""
    digest = sha2(to_json(array(*parts)), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
