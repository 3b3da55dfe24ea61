"""Build the account extract: split a feed by record type, pivot it and join the results into one row per account.

``records`` follows the schema of the ``account_records`` table. The latest record is always selected with an aggregate,
so partial aggregation reduces even an account with millions of records to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from feedtrace.functions.stages import STAGING, format_stage_name

UNROUTED = "unrouted"


@dataclass(frozen=True)
class ExtractColumn:
    """An output column read from the ``source`` field of the account's latest record (matching ``code``, if set)."""

    name: str
    source: str
    code: str | None = None


@dataclass(frozen=True)
class ExtractLayout:
    """The output columns for each record type. The first is the base type, which determines the set of accounts."""

    keys: Sequence[str]
    key_column: str
    record_types: Mapping[int, Sequence[ExtractColumn]]
    key_separator: str = "|"

    @property
    def base_type(self) -> int:
        return next(iter(self.record_types))


ACCOUNT_LAYOUT = ExtractLayout(
    keys=["acct_no", "branch"],
    key_column="acct_key",
    record_types={
        9000: [
            ExtractColumn("holder", "holder"),
            ExtractColumn("product", "product"),
            ExtractColumn("status", "status"),
            ExtractColumn("opened", "opened"),
            ExtractColumn("balance", "value"),
        ],
        9004: [ExtractColumn("city", "city"), ExtractColumn("postcode", "postcode")],
        9005: [
            ExtractColumn("tier", "setting", "TIER"),
            ExtractColumn("lang", "setting", "LANG"),
            ExtractColumn("stmt", "setting", "STMT"),
            ExtractColumn("sweep", "setting", "SWEEP"),
        ],
        9019: [
            ExtractColumn("fee", "value", "FEE"),
            ExtractColumn("interest", "value", "INTEREST"),
            ExtractColumn("hold_amount", "value", "HOLD"),
            ExtractColumn("limit_amount", "value", "LIMIT"),
        ],
    },
)


def has_complete_key(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def recency_sort_key() -> Column:
    """Return a sort key that orders records by delivery date (nulls first), then by id."""
    return struct("file_date", "record_id")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return ``columns`` from the latest row for each key, ignoring rows with a null in any key column."""
    latest = (
        df.filter(has_complete_key(keys))
        .groupBy(*keys)
        .agg(max_by(struct(*columns), sort_key).alias("latest"))
    )
    return latest.select(*keys, "latest.*")


def route_records(
    records: DataFrame, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Deduplicate records and add a ``destination``: the staging dataset for a known type, otherwise ``unrouted``."""
    rec_type = col("rec_type")
    destination = when(
        rec_type.isin(*layout.record_types), format_stage_name(STAGING, rec_type)
    ).otherwise(UNROUTED)
    return records.distinct().withColumn("destination", destination)


def summarize_routing(
    routed_records: DataFrame, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Return the record count, account count and date range for each destination."""
    return routed_records.groupBy("destination").agg(
        count("*").alias("record_count"),
        count_distinct(*layout.keys).alias("account_count"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )


def build_intermediate_extract(
    records: DataFrame, rec_type: int, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Return one row per account with the columns of one record type. Nulls in the latest record are preserved."""

    def get_latest_value(column: ExtractColumn) -> Column:
        sort_key = (
            recency_sort_key()
            if column.code is None
            else when(col("code") == column.code, recency_sort_key())
        )
        return max_by(column.source, sort_key).alias(column.name)

    matching_records = records.filter(
        (col("rec_type") == rec_type) & has_complete_key(layout.keys)
    )
    return matching_records.groupBy(*layout.keys).agg(
        *map(get_latest_value, layout.record_types[rec_type])
    )


def assemble_extract(
    intermediates: Mapping[int, DataFrame], layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Left join the base intermediate to the others and add the composite key. Each must have one row per account."""
    dfs = [intermediates[rec_type] for rec_type in layout.record_types]
    joined = reduce(
        lambda left, right: left.join(right, list(layout.keys), "left"), dfs
    )
    composite_key = concat_ws(layout.key_separator, *layout.keys).alias(
        layout.key_column
    )
    return joined.select(
        *layout.keys, composite_key, *joined.columns[len(layout.keys) :]
    )


def identity_check(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Check that each target column is an unchanged copy of the source. Both sides must have one row per key.

    ``mismatches`` counts the matched keys whose values differ, and ``nulled`` the mismatches with a null target value.
    """
    source_row = col("before")
    target_row = col("after")
    joined = source.select(*keys, struct(*columns).alias("before")).join(
        target.select(*keys, struct(*columns).alias("after")), list(keys), "full"
    )
    in_both = source_row.isNotNull() & target_row.isNotNull()

    def build_column_metrics(name: str) -> Column:
        is_mismatch = in_both & ~source_row[name].eqNullSafe(target_row[name])
        return struct(
            lit(name).alias("column_name"),
            count_if(in_both).alias("compared"),
            count_if(is_mismatch).alias("mismatches"),
            count_if(is_mismatch & target_row[name].isNull()).alias("nulled"),
            count_if(target_row.isNull()).alias("source_only"),
            count_if(source_row.isNull()).alias("target_only"),
        )

    return joined.agg(
        array(*map(build_column_metrics, columns)).alias("findings")
    ).select(inline("findings"))


def check_delivery_completeness(
    records: DataFrame, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Return the missing record types for each ``file_date``. A delivery is complete if none are missing."""
    delivered_types = (
        records.dropna(subset="file_date").select("file_date", "rec_type").distinct()
    )
    known_types = collect_set(
        when(col("rec_type").isin(*layout.record_types), col("rec_type"))
    )
    missing_types = array_except(lit(list(layout.record_types)), known_types)
    return delivered_types.groupBy("file_date").agg(
        missing_types.alias("missing_types")
    )


def build_account_states(
    records: DataFrame, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Return the latest state per account and delivery date, as rows that :func:`merge_account_states` can merge."""
    base_records = records.filter(
        col("rec_type") == layout.base_type
    ).withColumnRenamed("value", "balance")
    attribute_cols = ["holder", "product", "status", "balance"]
    return get_latest_rows(
        base_records, [*layout.keys, "file_date"], attribute_cols, col("record_id")
    ).select(
        *layout.keys,
        *attribute_cols,
        col("file_date").alias("first_date"),
        col("file_date").alias("last_date"),
        lit(1).cast("bigint").alias("dates_applied"),
    )


def merge_account_states(
    states: DataFrame, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Merge states from different dates into one row per account. Dates can be merged in any order."""
    history_aggs = {"first_date": F.min, "last_date": F.max, "dates_applied": F.sum}
    attribute_cols = [
        name for name in states.columns if name not in {*layout.keys, *history_aggs}
    ]
    merged = states.groupBy(*layout.keys).agg(
        max_by(struct(*attribute_cols), "last_date").alias("latest"),
        *(agg_func(name).alias(name) for name, agg_func in history_aggs.items()),
    )
    return merged.select(*layout.keys, "latest.*", *history_aggs)
