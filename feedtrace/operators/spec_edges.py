"""Column lineage derived from specs.

An edge links ``in_dataset.in_field`` to ``out_dataset.out_field`` within a ``namespace``. It represents either an
identity mapping or the ``pos``-th field of a composite key. A composite key replaces the identity edges into its column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    replace,
    transform,
    when,
)

from feedtrace.functions.arrays import any_of, make_struct, collect_sorted_set
from feedtrace.functions.stages import (
    BASE_INTERMEDIATE,
    BASE_RECORD_TYPE,
    BASE_STAGING,
    INTERMEDIATE,
    OUTPUT,
    STAGING,
    TRANSPOSE,
    format_stage_name,
    record_type_of,
)
from feedtrace.functions.text import split_comma_list
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_model import (
    trace_column_paths,
    get_composite_keys,
    in_stage,
    get_intermediates,
    is_key_row,
    named_rows,
    summarize_record_type_stages,
)

# Transformation types and their descriptions, as they appear in events.
IDENTITY = "IDENTITY"
IDENTITY_DESCRIPTION = "Transferred without modification"
COMPOSITE_KEY = "COMPOSITE_KEY"
COMPOSITE_KEY_DESCRIPTION = "Composite key derived from "


def _build_hop(
    in_dataset: Column | str | None,
    out_dataset: Column | str,
    matches: Column | bool,
    is_key: Column | bool = False,
) -> Column:
    """Build a dataset-to-dataset hop, flagging whether the column name ``matches`` and ``is_key`` in the target."""
    endpoints = {
        "in_dataset": lit(in_dataset).cast("string"),
        "out_dataset": lit(out_dataset),
    }
    return make_struct(**endpoints, matches=lit(matches), is_key=lit(is_key))


def _explode_hops(columns_df: DataFrame, *hops: Column) -> DataFrame:
    return columns_df.select("*", inline(array(*hops)))


def _add_composite_key_hops(
    hops: DataFrame, keys: DataFrame, in_dataset: Column
) -> DataFrame:
    """Union the identity hops with one hop from ``in_dataset`` per composite key."""
    key_hops = keys.select(
        "namespace", "column_name", in_dataset, "dataset", "join_condition"
    )
    identity_hops = hops.select("namespace", "column_name", "in_dataset", "out_dataset")
    return identity_hops.withColumn("join_condition", lit(None)).union(key_hops)


def _hops_to_edges(hops: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Expand each hop into one composite edge per ``join_condition`` field, or one identity edge if it is null."""
    condition = col("join_condition")
    is_identity = condition.isNull()
    in_fields = when(is_identity, array("column_name")).otherwise(
        split_comma_list(condition)
    )
    key_description = concat(
        lit(COMPOSITE_KEY_DESCRIPTION), replace(condition, lit(","), lit(", "))
    )
    return hops.select("*", posexplode(in_fields).alias("index", "in_field")).select(
        "namespace",
        "out_dataset",
        col("column_name").alias("out_field"),
        (col("index") + 1).alias("pos"),
        "in_dataset",
        "in_field",
        when(is_identity, IDENTITY)
        .otherwise(COMPOSITE_KEY)
        .alias("transformation_type"),
        when(is_identity, IDENTITY_DESCRIPTION)
        .otherwise(key_description)
        .alias("transformation_description"),
        *extra_cols,
    )


def _reaches_output() -> Column:
    """Check whether a column reaches the output: base columns always do, others only if they reach their intermediate."""
    return col("in_output") & (
        col("in_source") | (col("record_type") == BASE_RECORD_TYPE)
    )


def build_column_edges(spec: DataFrame) -> DataFrame:
    """Build all edges by matching column names between stages, treating every intermediate as a source of the output."""
    record_type = col("record_type")
    staging = format_stage_name(STAGING, record_type)
    transpose = format_stage_name(TRANSPOSE, record_type)
    hops = _explode_hops(
        trace_column_paths(spec),
        _build_hop(
            staging,
            transpose,
            col("in_staging") & col("in_transpose"),
            col("is_transpose_key"),
        ),
        _build_hop(
            col("source"),
            format_stage_name(INTERMEDIATE, record_type),
            col("in_source") & col("in_output"),
        ),
        _build_hop(None, OUTPUT, _reaches_output(), col("is_output_key")),
    )
    # An output column may appear under several record types; a key under any of them replaces its identity edges.
    identity_hops = (
        hops.filter("matches OR is_key")
        .groupBy("namespace", "column_name", "in_dataset", "out_dataset")
        .agg(bool_or("is_key").alias("is_key"))
        .filter("NOT is_key")
    )
    keys = get_composite_keys(spec.filter(in_stage(TRANSPOSE) | in_stage(OUTPUT)))
    all_hops = _add_composite_key_hops(
        identity_hops, keys, format_stage_name(STAGING, record_type_of(col("dataset")))
    )
    # Hops into the output have no input dataset yet, so fan them out to one per intermediate.
    output_sources = get_intermediates(named_rows(spec)).withColumn(
        "out_dataset", lit(OUTPUT)
    )
    joined_hops = lookup_join(
        all_hops, output_sources, ["namespace", "out_dataset"], "left"
    )
    return _hops_to_edges(
        joined_hops.withColumn(
            "in_dataset", coalesce("in_dataset", "intermediate")
        ).dropna(subset="in_dataset")
    )


def build_output_edges_by_record_type(spec: DataFrame) -> DataFrame:
    """Build identity edges into the output from each column's own intermediate, rather than from all intermediates."""
    composite_keys = (
        spec.filter(in_stage(OUTPUT) & is_key_row())
        .select("namespace", "column_name")
        .distinct()
    )
    identity_paths = (
        trace_column_paths(spec)
        .filter(_reaches_output())
        .join(composite_keys, ["namespace", "column_name"], "anti")
    )
    return identity_paths.select(
        "namespace",
        col("column_name").alias("field"),
        format_stage_name(INTERMEDIATE, col("record_type")).alias("in_dataset"),
        "first_ordinal",
    )


def build_staging_matched_edges(spec: DataFrame) -> DataFrame:
    """Build edges for output columns found in staging: via the transpose if it has the column, otherwise directly.

    ``is_fallback`` marks the direct edges that bypass an existing transpose.
    """
    record_type = col("record_type")
    in_transpose = col("in_transpose")
    staging = format_stage_name(STAGING, record_type)
    transpose = format_stage_name(TRANSPOSE, record_type)
    hops = _explode_hops(
        trace_column_paths(spec).filter(col("in_staging") & col("in_output")),
        _build_hop(staging, transpose, in_transpose),
        _build_hop(
            when(in_transpose, transpose).otherwise(staging),
            format_stage_name(INTERMEDIATE, record_type),
            True,
        ),
    )
    identity_hops = hops.filter("matches").withColumn(
        "join_condition", lit(None).cast("string")
    )
    is_fallback = col("has_transpose") & ~in_transpose
    return _hops_to_edges(identity_hops, is_fallback.alias("is_fallback"))


def build_base_edges(spec: DataFrame) -> DataFrame:
    """Build edges for the base record type only, using its intermediate as the source of all output keys."""
    columns_df = (
        named_rows(spec)
        .groupBy("namespace", "column_name")
        .agg(
            any_of(col("dataset") == BASE_STAGING).alias("in_staging"),
            any_of(in_stage(OUTPUT) & (col("rec_type") == int(BASE_RECORD_TYPE))).alias(
                "is_base"
            ),
            any_of(in_stage(OUTPUT) & is_key_row()).alias("is_output_key"),
        )
    )
    hops = _explode_hops(
        columns_df,
        _build_hop(BASE_STAGING, BASE_INTERMEDIATE, col("in_staging") & col("is_base")),
        _build_hop(BASE_INTERMEDIATE, OUTPUT, col("is_base"), col("is_output_key")),
    )
    keys = get_composite_keys(spec.filter(in_stage(OUTPUT)))
    return _hops_to_edges(
        _add_composite_key_hops(
            hops.filter("matches AND NOT is_key"), keys, lit(BASE_INTERMEDIATE)
        )
    )


def _get_candidate_sources(spec: DataFrame) -> DataFrame:
    """For each ``out_dataset``, return the ``dataset`` that defines its keys and their source ``candidates``."""
    record_type = col("record_type")
    stages = (
        summarize_record_type_stages(spec)
        .groupBy("namespace")
        .agg(
            collect_sorted_set(
                when(col("has_staging"), format_stage_name(STAGING, record_type))
            ).alias("stagings"),
            collect_sorted_set(
                when(col("has_transpose"), format_stage_name(TRANSPOSE, record_type))
            ).alias("transposes"),
            collect_sorted_set(when(col("has_intermediate"), record_type)).alias(
                "output_types"
            ),
        )
    )
    staging_datasets = col("stagings")
    transpose_datasets = col("transposes")
    output = lit(OUTPUT)

    def build_intermediate_target(output_type: Column) -> Column:
        has_transpose = array_contains(
            transpose_datasets, format_stage_name(TRANSPOSE, output_type)
        )
        candidates = when(has_transpose, transpose_datasets).otherwise(staging_datasets)
        return make_struct(
            out_dataset=format_stage_name(INTERMEDIATE, output_type),
            dataset=output,
            candidates=candidates,
        )

    all_intermediates = transform(
        "output_types", lambda output_type: format_stage_name(INTERMEDIATE, output_type)
    )
    targets = concat(
        transform(
            transpose_datasets,
            lambda name: make_struct(
                out_dataset=name, dataset=name, candidates=staging_datasets
            ),
        ),
        transform("output_types", build_intermediate_target),
        array(
            make_struct(
                out_dataset=output, dataset=output, candidates=all_intermediates
            )
        ),
    )
    return stages.select("namespace", inline(targets))


def build_all_stage_composite_edges(spec: DataFrame) -> DataFrame:
    """Build composite edges at every stage, treating all datasets of the previous stage as candidate sources."""
    hops = lookup_join(
        get_composite_keys(spec),
        _get_candidate_sources(named_rows(spec)),
        ["namespace", "dataset"],
    )
    # Rebalance to avoid skew: the join co-locates a namespace's keys, and the explode multiplies them.
    rebalanced_hops = hops.hint("rebalance", "namespace", "column_name")
    return _hops_to_edges(
        rebalanced_hops.withColumn("in_dataset", explode("candidates"))
    )
