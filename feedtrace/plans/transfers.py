"""Jobs that copy or map columns from one dataset to another."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit

from feedtrace.functions.stages import INTERMEDIATE, STAGING
from feedtrace.functions.text import column_named
from feedtrace.operators import data_files, table_mapping
from feedtrace.operators.spec_edges import COMPOSITE_KEY, COMPOSITE_KEY_DESCRIPTION
from feedtrace.operators.table_mapping import ColumnMapping
from feedtrace.operators.transfer import compare_columns, transfer_columns
from feedtrace.plans.run_log import (
    Step,
    describe_dataset,
    describe_lineage,
    build_step_events,
)
from feedtrace.sinks.files import (
    validate_output_path,
    write_csv,
    write_events,
    write_json,
    write_parquet,
    write_report,
)
from feedtrace.sources.csv_files import read_csv
from feedtrace.workspace import run_concurrently

log = logging.getLogger(__name__)

_NAMESPACE = "column-transfer"


def transfer_common_columns(
    source: DataFrame,
    target: DataFrame,
    output_dir: str,
    dataset_names: tuple[str, str] = ("input", "output"),
    event_time: datetime | None = None,
) -> DataFrame | None:
    """Write the source columns that also exist in the target to ``data`` as CSV, and return the written rows.

    Only the target's schema is used. If there are no common columns, no data is written and the result is ``None``.
    The comparison is written to ``columns``, and a lineage event linking the two ``dataset_names`` to ``events``.
    """
    spark = source.sparkSession
    comparison = compare_columns(source, target)
    log.info("Columns of %s and %s: %s", *dataset_names, comparison)
    comparison_columns = [
        lit(columns).cast("array<string>").alias(category)
        for category, columns in comparison._asdict().items()
    ]
    inputs, outputs = (
        [describe_dataset(_NAMESPACE, name, df.schema)]
        for name, df in zip(dataset_names, (source, target))
    )
    events = build_step_events(
        spark,
        _NAMESPACE,
        [Step("Transfer-Common-Columns", inputs, outputs)],
        event_time,
    )

    def write_data() -> DataFrame | None:
        if not comparison.common:
            log.warning(
                "%s and %s have no column in common; no data is written.",
                *dataset_names,
            )
            return None
        return write_csv(
            transfer_columns(source, comparison.common), f"{output_dir}/data"
        )

    return run_concurrently(
        spark,
        write_data,
        lambda: write_json(
            spark.range(1, numPartitions=1).select(*comparison_columns),
            f"{output_dir}/columns",
        ),
        lambda: write_events(events, f"{output_dir}/events"),
    )[0]


def transfer_csv_files(
    spark: SparkSession, source_csv: str, target_csv: str, output_dir: str
) -> DataFrame | None:
    """Run :func:`transfer_common_columns` on two CSV files with headers, inferring their schemas."""
    validate_output_path(spark, output_dir, [source_csv, target_csv])
    source = read_csv(spark, source_csv)
    target = read_csv(spark, target_csv)
    return transfer_common_columns(source, target, output_dir, (source_csv, target_csv))


def transfer_file_pairs(files: DataFrame, output_dir: str) -> DataFrame:
    """Transfer the common columns of each namespace's staging and output files, and return a summary per pair.

    Each pair's rows are written as CSV to ``files/namespace=<namespace>``. ``pairs`` stores the summaries, each with the
    same CSV text in ``body``, for consumers that prefer one table to many small files.
    """
    pairs = write_parquet(
        data_files.transfer_pairs(data_files.compare_file_pairs(files)),
        f"{output_dir}/pairs",
    )
    # Strip the trailing newline because the text writer appends its own.
    bodies = pairs.dropna(subset="body").select(
        "namespace", left("body", length("body") - 1)
    )
    writer = bodies.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("namespace").text(f"{output_dir}/files")
    return pairs.drop("body")


def map_direct_columns(files: DataFrame, spec: DataFrame, output_dir: str) -> DataFrame:
    """Write the directly mapped staging values to ``mapped/rec_type=<type>``."""
    return write_parquet(
        data_files.apply_direct_mapping(files, spec),
        f"{output_dir}/mapped",
        ["rec_type"],
    )


def _apply_mapping(
    table: DataFrame, mapping: ColumnMapping, namespace: str, rec_type: int
) -> DataFrame:
    mapped = table_mapping.map_table(table, mapping)
    if not mapped.columns:
        raise ValueError(
            f"The output spec of {namespace} maps no column of this table for record type {rec_type}."
        )
    return mapped


def map_staging_table(
    table: DataFrame, spec: DataFrame, namespace: str, rec_type: int, output_dir: str
) -> DataFrame:
    """Map a large staging table to its intermediate dataset, write it to a directory of that name and return it.

    Schema drift between the table and its staging spec is reported in ``drift``.
    """
    mapped = _apply_mapping(
        table,
        table_mapping.get_column_mappings(spec, namespace).get(rec_type, {}),
        namespace,
        rec_type,
    )
    drift = table_mapping.detect_table_drift(
        table, spec, namespace, STAGING.format(rec_type)
    )
    write_report(
        drift.filter(col("status") != "present"),
        f"{output_dir}/drift",
        "Columns that differ from the spec",
    )
    return write_parquet(mapped, f"{output_dir}/{INTERMEDIATE.format(rec_type)}")


def _describe_column_lineage(
    namespace: str, source: str, name: str, condition: str | None
) -> dict:
    if condition is None:
        return describe_lineage(namespace, name, source, [name])
    description = COMPOSITE_KEY_DESCRIPTION + condition.replace(",", ", ")
    return describe_lineage(
        namespace,
        name,
        source,
        table_mapping.parse_key_fields(condition),
        COMPOSITE_KEY,
        description,
    )


def apply_spec(
    table: DataFrame,
    spec: DataFrame,
    namespace: str,
    output_dir: str,
    table_name: str = "input",
    type_column: str = "rec_type",
    event_time: datetime | None = None,
) -> DataFrame:
    """Split a typed table of mixed record types into the intermediate datasets defined by a namespace's spec.

    Each dataset is written with only its own columns to a directory named after it, and its column lineage to
    ``events``. No shuffle is required. Returns the union of the written rows with a ``dataset`` column. Rows with
    unmapped record types are excluded.
    """
    spark = table.sparkSession
    mappings = table_mapping.get_column_mappings(spec, namespace)
    if not mappings:
        raise ValueError(f"The output spec of {namespace} maps no column.")
    source = describe_dataset(namespace, table_name, table.schema)
    steps = []
    write_tasks = {}
    for rec_type, mapping in mappings.items():
        name = INTERMEDIATE.format(rec_type)
        intermediate = _apply_mapping(
            table.filter(column_named(type_column) == rec_type),
            mapping,
            namespace,
            rec_type,
        )
        lineage = [
            _describe_column_lineage(namespace, table_name, column, mapping[column])
            for column in intermediate.columns
        ]
        steps.append(
            Step(
                f"Build-{name}",
                [source],
                [describe_dataset(namespace, name, intermediate.schema, lineage)],
            )
        )
        write_tasks[name] = partial(write_parquet, intermediate, f"{output_dir}/{name}")
    intermediate_dfs = run_concurrently(spark, *write_tasks.values())
    write_events(
        build_step_events(spark, namespace, steps, event_time), f"{output_dir}/events"
    )

    column_types = {
        field.name: field.dataType for df in intermediate_dfs for field in df.schema
    }
    column_names = [
        name
        for name in dict.fromkeys([*table.columns, *column_types])
        if name in column_types
    ]

    def align_schema(dataset: str, df: DataFrame) -> DataFrame:
        columns = [
            (
                column_named(name)
                if name in df.columns
                else lit(None).cast(column_types[name])
            )
            for name in column_names
        ]
        return df.select(lit(dataset), *columns).toDF("dataset", *column_names)

    return reduce(DataFrame.union, map(align_schema, write_tasks, intermediate_dfs))
