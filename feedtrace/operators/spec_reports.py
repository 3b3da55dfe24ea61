"""Reports that help spec owners find missing or suspect entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from feedtrace.functions.arrays import (
    any_of,
    collect_ordered_list,
    make_struct,
    collect_sorted_set,
)
from feedtrace.functions.data_types import (
    UNKNOWN_EMPTY_FIELD,
    UNKNOWN_NOT_TEXT,
    normalise_type,
    type_family,
)
from feedtrace.functions.stages import (
    INTERMEDIATE,
    OUTPUT,
    STAGES,
    STAGING,
    TRANSPOSE,
    format_stage_name,
    record_type_of,
    stage_of,
)
from feedtrace.functions.text import split_comma_list, strip
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_edges import build_column_edges
from feedtrace.operators.spec_model import (
    DIRECT_MAPPING,
    trace_column_paths,
    has_join_condition,
    in_stage,
    is_direct,
    is_key_row,
    named_rows,
    with_intermediates,
)


def build_intermediate_schemas(spec: DataFrame) -> DataFrame:
    """Build the ordered, typed ``fields`` of each intermediate. Each field takes its type from its own spec row."""
    field = make_struct(
        name=col("column_name"),
        type=normalise_type(col("data_type"), UNKNOWN_EMPTY_FIELD),
    )
    return (
        spec.filter(in_stage(OUTPUT) & col("rec_type").isNotNull())
        .groupBy("namespace", "rec_type")
        .agg(collect_ordered_list(field, "ordinal").alias("fields"))
        .select(
            "namespace",
            "rec_type",
            format_stage_name(INTERMEDIATE, col("rec_type")).alias("dataset"),
            size("fields").cast("bigint").alias("field_count"),
            "fields",
        )
    )


def _get_mapping_rows(spec: DataFrame) -> DataFrame:
    """Return the distinct rows of the specs that define mappings (output and transpose)."""
    mapping_rows = spec.filter(in_stage(OUTPUT) | in_stage(TRANSPOSE))
    return mapping_rows.select(
        "namespace", "dataset", "ordinal", "column_name", "mapping", "join_condition"
    ).distinct()


def classify_mappings(spec: DataFrame) -> DataFrame:
    """Classify each mapped column as direct, composite or unresolved.

    ``has_empty_field`` flags keys like ``a,,b``; ``looks_direct`` flags a mapping that differs from a direct mapping
    only in case or surrounding whitespace.
    """
    key_fields = when(is_key_row(), split_comma_list(col("join_condition"))).otherwise(
        array()
    )
    return _get_mapping_rows(spec).select(
        "namespace",
        "dataset",
        "ordinal",
        "column_name",
        when(is_direct(), "direct")
        .when(is_key_row(), "composite")
        .otherwise("unresolved")
        .alias("mapping_class"),
        key_fields.alias("key_fields"),
        array_contains(key_fields, "").alias("has_empty_field"),
        (
            ~is_direct()
            & lower(strip(col("mapping"))).eqNullSafe(DIRECT_MAPPING.lower())
        ).alias("looks_direct"),
    )


def summarize_type_families(spec: DataFrame) -> DataFrame:
    """Count each namespace's columns by type family and list the distinct type names used."""
    normalised_type = col("normal")
    unknown_family = coalesce(
        concat(lit("UNKNOWN ("), normalised_type, lit(")")), lit(UNKNOWN_NOT_TEXT)
    )
    return (
        spec.select("namespace", "dataset", "ordinal", "data_type")
        .distinct()
        .groupBy("namespace", normalise_type(col("data_type")).alias("normal"))
        .count()
        .groupBy(
            "namespace",
            coalesce(type_family(normalised_type), unknown_family).alias("family"),
        )
        .agg(
            F.sum("count").alias("column_count"),
            collect_sorted_set(normalised_type).alias("types"),
        )
    )


def find_derived_columns(spec: DataFrame) -> DataFrame:
    """Find output columns absent from all staging and transpose specs; ``is_composite`` flags the composite keys."""
    return (
        named_rows(spec)
        .groupBy("namespace", "column_name")
        .agg(
            F.min(when(in_stage(OUTPUT), col("ordinal"))).alias("first_ordinal"),
            any_of(in_stage(OUTPUT) & is_key_row()).alias("is_composite"),
            any_of(in_stage(STAGING) | in_stage(TRANSPOSE)).alias("is_upstream"),
        )
        .filter(col("first_ordinal").isNotNull() & ~col("is_upstream"))
        .drop("is_upstream")
    )


def diff_stage_schemas(spec: DataFrame) -> DataFrame:
    """Compare the columns and types of each transpose and intermediate with those of its upstream dataset."""
    record_type = col("record_type")
    staging_type = col("staging_type")
    transpose_type = col("transpose_type")
    transpose_hop = make_struct(
        exists=col("has_transpose"),
        in_dataset=format_stage_name(STAGING, record_type),
        out_dataset=format_stage_name(TRANSPOSE, record_type),
        is_in=col("in_staging"),
        is_out=col("in_transpose"),
        in_type=staging_type,
        out_type=transpose_type,
    )
    intermediate_hop = make_struct(
        exists=col("has_intermediate"),
        in_dataset=col("source"),
        out_dataset=format_stage_name(INTERMEDIATE, record_type),
        is_in=col("in_source"),
        is_out=col("in_output"),
        in_type=when(col("has_transpose"), transpose_type).otherwise(staging_type),
        out_type=col("output_type"),
    )
    in_source = col("is_in")
    in_target = col("is_out")
    return (
        trace_column_paths(spec)
        .select(
            "namespace", "column_name", inline(array(transpose_hop, intermediate_hop))
        )
        .filter(col("exists") & (in_source | in_target))
        .withColumns(
            {name: normalise_type(col(name)) for name in ["in_type", "out_type"]}
        )
        .select(
            "namespace",
            "in_dataset",
            "out_dataset",
            "column_name",
            when(in_source & in_target, "common")
            .when(in_source, "input_only")
            .otherwise("output_only")
            .alias("status"),
            "in_type",
            "out_type",
            (col("in_type") != col("out_type")).eqNullSafe(True).alias("type_changed"),
        )
    )


def _flag_rows_for_counting(spec: DataFrame) -> DataFrame:
    flags = [is_key_row().alias("is_key"), has_join_condition().alias("has_condition")]
    return named_rows(spec).select(
        "namespace", "dataset", "ordinal", "rec_type", *flags
    )


def _compute_partial_stage_counts(spec: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Compute partial counts of ``flagged_df`` per namespace and stage, with placeholder rows so every stage appears."""
    dataset_counts = (
        with_intermediates(flagged_df)
        .groupBy("namespace", "dataset")
        .agg(
            lit(1).alias("dataset_count"),
            count("*").alias("field_count"),
            count_if("is_key").alias("key_count"),
            count_if("has_condition").alias("condition_count"),
        )
        .withColumn("stage", stage_of(col("dataset")))
        .dropna(subset="stage")
    )
    all_stages = (
        spec.select("namespace")
        .distinct()
        .withColumn("stage", explode(lit(list(STAGES))))
    )
    return dataset_counts.unionByName(all_stages, allowMissingColumns=True)


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0))


def _stage_warning() -> Column:
    lacks_join_conditions = (col("stage") == "output") & (
        _sum_or_zero("condition_count") == 0
    )
    return when(_sum_or_zero("dataset_count") == 0, "empty_stage").when(
        lacks_join_conditions, "no_join_conditions"
    )


def find_stage_warnings(spec: DataFrame) -> DataFrame:
    """Find stages with no datasets and outputs with no join conditions."""
    grouped_counts = _compute_partial_stage_counts(
        spec, _flag_rows_for_counting(spec)
    ).groupBy("namespace", "stage")
    return grouped_counts.agg(_stage_warning().alias("warning")).dropna(
        subset="warning"
    )


def summarize_stages(spec: DataFrame) -> DataFrame:
    """Count datasets, fields, keys and incoming edges for each of a namespace's four stages, with any warning."""
    edges = build_column_edges(spec).select(
        "namespace",
        stage_of(col("out_dataset")).alias("stage"),
        lit(1).alias("edge_count"),
    )
    count_aggs = [
        _sum_or_zero(name).alias(name)
        for name in ["dataset_count", "field_count", "key_count", "edge_count"]
    ]
    partial_counts = _compute_partial_stage_counts(
        spec, _flag_rows_for_counting(spec).distinct()
    ).unionByName(edges, allowMissingColumns=True)
    return partial_counts.groupBy("namespace", "stage").agg(
        *count_aggs, _stage_warning().alias("warning")
    )


def audit_composite_keys(spec: DataFrame) -> DataFrame:
    """Validate each composite key field against the datasets upstream of the key's dataset."""
    named_spec = named_rows(spec)
    join_keys = ["namespace", "dataset", "key_field"]
    key_fields = _get_mapping_rows(named_spec.filter(is_key_row())).select(
        "*",
        posexplode(split_comma_list(col("join_condition"))).alias("index", "key_field"),
    )
    downstream_dataset = when(
        in_stage(STAGING), format_stage_name(TRANSPOSE, record_type_of(col("dataset")))
    ).otherwise(OUTPUT)
    upstream_fields = (
        with_intermediates(named_spec)
        .filter(in_stage(STAGING) | in_stage(INTERMEDIATE))
        .select("namespace", downstream_dataset, "column_name", "dataset")
        .toDF(*join_keys, "candidate")
    )
    matched_fields = lookup_join(
        upstream_fields, key_fields.select(*join_keys).distinct(), join_keys, "semi"
    )
    field_sources = matched_fields.groupBy(*join_keys).agg(
        collect_sorted_set("candidate").alias("declared_in")
    )
    declared_in = coalesce("declared_in", array())
    status = (
        when(col("key_field") == "", "empty")
        .when(size(declared_in) == 0, "undeclared")
        .when(size(declared_in) == 1, "ok")
        .otherwise("ambiguous")
    )
    return lookup_join(key_fields, field_sources, join_keys, "left").select(
        "namespace",
        "dataset",
        "ordinal",
        (col("index") + 1).alias("pos"),
        "column_name",
        "key_field",
        declared_in.alias("declared_in"),
        status.alias("status"),
    )


def compute_lineage_coverage(spec: DataFrame) -> DataFrame:
    """Per record type, count the direct columns that trace back to staging, and the rest by where lineage breaks."""
    in_staging = col("in_staging")
    in_transpose = col("in_transpose")
    in_source = col("in_source")
    return (
        trace_column_paths(spec)
        .filter(col("is_direct") & col("record_type").isNotNull())
        .groupBy("namespace", col("record_type").cast("int").alias("rec_type"))
        .agg(
            count("*").alias("direct_columns"),
            count_if(in_staging & in_source).alias("traced"),
            count_if(in_staging & ~in_source).alias("lost_in_transpose"),
            count_if(~in_staging & in_transpose).alias("transpose_only"),
            count_if(~in_staging & ~in_transpose).alias("unmatched"),
        )
        .withColumn("coverage", col("traced") / col("direct_columns"))
    )
