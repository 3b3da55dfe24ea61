"""Load a delivered CSV extract into a typed staging table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from feedtrace.operators.declared_columns import DeclaredColumn, parse_typed_records
from feedtrace.plans.run_log import (
    Step,
    describe_dataset,
    describe_lineage,
    build_step_events,
)
from feedtrace.sinks.files import (
    validate_output_path,
    write_events,
    write_parquet,
    write_report,
)
from feedtrace.sources.csv_records import read_records
from feedtrace.workspace import materialize, run_concurrently, scratch_space

_CAST_TRANSFORMATION = "CAST"


class StagingLoadResult(NamedTuple):
    """The saved ``staging`` table and the ``rejected`` records."""

    staging: DataFrame
    rejected: DataFrame


def _build_load_step(
    namespace: str, path: str, header: Sequence[str], dataset: str, schema: StructType
) -> Step:
    def describe_field_lineage(field: StructField) -> dict:
        cast_args = (
            []
            if field.dataType == StringType()
            else [_CAST_TRANSFORMATION, f"Read as {field.dataType.simpleString()}"]
        )
        return describe_lineage(namespace, field.name, path, [field.name], *cast_args)

    source = describe_dataset(
        namespace,
        path,
        StructType([StructField(name, StringType()) for name in header]),
    )
    return Step(
        f"Load-{dataset}",
        [source],
        [
            describe_dataset(
                namespace, dataset, schema, [*map(describe_field_lineage, schema)]
            )
        ],
    )


def load_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[DeclaredColumn],
    output_dir: str,
    namespace: str = "staging",
    dataset: str = "staging",
    event_time: datetime | None = None,
) -> StagingLoadResult:
    """Load a CSV file of any size into ``staging`` with the declared ``columns``, and write its lineage to ``events``.

    Invalid records are written to ``rejected`` and do not block the rest. Each is stored in full with its ``line``,
    ``problem``, ``bad_column`` and ``bad_cell``, and its valid values as ``row``. This includes lines with an unmatched
    quote, such as a record truncated mid-field.
    """
    validate_output_path(spark, output_dir, [path])
    with scratch_space(spark):
        csv_data = read_records(spark, path, strict=False)
        is_invalid = col("problem").isNotNull()
        typed_records = parse_typed_records(csv_data.records, csv_data.header, columns)
        typed_records = materialize(
            typed_records.withColumn("record", when(is_invalid, col("record")))
        )
        staging, rejected = run_concurrently(
            spark,
            lambda: write_parquet(
                typed_records.filter(~is_invalid).select("row.*"),
                f"{output_dir}/staging",
            ),
            lambda: write_report(
                typed_records.filter(is_invalid),
                f"{output_dir}/rejected",
                "Rejected records",
                write_parquet,
            ),
        )
    step = _build_load_step(namespace, path, csv_data.header, dataset, staging.schema)
    write_events(
        build_step_events(spark, namespace, [step], event_time), f"{output_dir}/events"
    )
    return StagingLoadResult(staging, rejected)
