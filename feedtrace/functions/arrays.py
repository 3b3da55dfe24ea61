"""Helpers for arrays, structs and ordered aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    named_struct,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``value`` so that downstream filters reuse its result instead of recomputing it.

    The optimizer inlines a projected expression into each filter that it pushes down, but stops at a generator.
    """
    return explode(array(value))


def select_struct_fields(array_column: str, *field_names: str) -> Column:
    """Select fields from an array of structs in a form that allows Parquet nested column pruning."""
    return arrays_zip(*(col(array_column)[name].alias(name) for name in field_names))


def last_per_key(structs: Column, key: str) -> Column:
    """Deduplicate an array of structs by the ``key`` field, keeping the last occurrence and dropping null keys."""

    def keep_last_occurrences(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, index: ~item["key"].eqNullSafe(get(items, index + 1)["key"]),
        )["item"]

    def deduplicate(items: Column) -> Column:
        sorted_items = sort_array(
            transform(
                items,
                lambda item, index: make_struct(key=item[key], index=index, item=item),
            )
        )
        has_duplicates = size(array_distinct(items[key])) < size(items)
        return when(
            has_duplicates, bind(sorted_items, keep_last_occurrences)
        ).otherwise(items)

    return bind(F.filter(structs, lambda item: item[key].isNotNull()), deduplicate)


def collect_ordered_list(value: Column, *order_by: Column | str) -> Column:
    """Aggregate values into an array sorted by ``order_by``, deduplicating on the sort keys and value together."""
    return sort_array(collect_set(struct(*order_by, value.alias("listed"))))["listed"]


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(value))


def any_of(condition: Column) -> Column:
    """Return whether the condition is true for any row in the group; never null."""
    return coalesce(bool_or(condition), lit(False))
