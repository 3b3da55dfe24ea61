"""Joins and window computations that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from feedtrace.workspace import materialize


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` so that adaptive query execution can split hot keys in ``df`` across tasks.

    Spark splits a skewed join partition only if the join has its own shuffle on both sides and no downstream
    operator relies on its partitioning. An adjacent aggregation on the same keys breaks both conditions. Adding a
    temporary hash of the keys as an extra join key restores them. Spark still broadcasts the lookup table if
    runtime statistics show that it is small.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined_df.drop("key_hash")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Add a per-group running total for each named measure, without processing a whole group in one task.

    Rows are range-partitioned into similarly sized partitions. Each partition's running total is computed
    independently and offset by the group's totals in preceding partitions. The partitioned data is materialized so
    that both passes see the same range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_key = [*group_cols, "range_no"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = partitioned_df.groupBy(*range_key).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = range_totals.select(
        *range_key,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        ),
    )
    running_totals = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(offsets, range_key)
        .withColumns(running_totals)
        .select(*df.columns, *measures)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, group_cols, order_cols, **{output_col: lit(1)})


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    period: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group (null for the first row), computed per period.

    ``period`` must be non-decreasing in ``order_cols``. The window is partitioned by group and period, and only the
    last row of each period is carried over to the next, so just one row per period is sorted across a whole group.
    """
    period_df = df.withColumn("period", period)
    carryover_df = (
        period_df.groupBy(*group_cols, "period")
        .agg(max_by(struct(*order_cols, value_col), struct(*order_cols)).alias("last"))
        .select(
            *group_cols,
            "last.*",
            lead("period")
            .over(Window.partitionBy(*group_cols).orderBy("period"))
            .alias("period"),
        )
        .filter(col("period").isNotNull())
        .withColumn("is_handed_on", lit(True))
    )
    return (
        period_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            lag(value_col).over(
                Window.partitionBy(*group_cols, "period").orderBy(*order_cols)
            ),
        )
        .filter(col("is_handed_on").isNull())
        .select(*df.columns, output_col)
    )
