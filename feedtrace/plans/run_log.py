"""Lineage events that record the inputs and outputs of the library's own jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
)
from pyspark.sql.types import StructType

from feedtrace.functions.arrays import make_struct
from feedtrace.functions.event_json import event_json
from feedtrace.functions.times import utc_now
from feedtrace.operators.events import build_job_events
from feedtrace.operators.spec_edges import IDENTITY, IDENTITY_DESCRIPTION
from feedtrace.schemas import DATASETS
from feedtrace.sinks.files import Write, write_lines


@dataclass(frozen=True)
class Step:
    """A single write within a job, with inputs and outputs built by :func:`describe_dataset`."""

    job_name: str
    inputs: list[dict]
    outputs: list[dict]
    rows_written: int | None = None


def describe_dataset(
    namespace: str,
    name: str,
    schema: StructType,
    column_lineage: list[dict] | None = None,
) -> dict:
    """Build an event's dataset entry, including its column names and Spark types."""
    fields = [
        {"name": field.name, "type": field.dataType.simpleString()} for field in schema
    ]
    return {
        "namespace": namespace,
        "name": name,
        "fields": fields,
        "column_lineage": column_lineage,
    }


def describe_lineage(
    namespace: str,
    field: str,
    dataset: str,
    sources: Sequence[str],
    kind: str = IDENTITY,
    description: str = IDENTITY_DESCRIPTION,
) -> dict:
    """Build the column lineage entry that derives ``field`` from the ``sources`` columns of ``dataset``."""
    return {
        "field": field,
        "input_fields": [
            {"namespace": namespace, "name": dataset, "field": source}
            for source in sources
        ],
        "transformation_type": kind,
        "transformation_description": description,
    }


def _steps_to_dataframe(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    schema = f"array<struct<job_name: string, inputs: {DATASETS}, outputs: {DATASETS}, rows_written: bigint>>"
    steps_array = from_json(lit(json.dumps([asdict(step) for step in steps])), schema)
    return spark.range(1, numPartitions=1).select(inline(steps_array))


def build_step_events(
    spark: SparkSession,
    namespace: str,
    steps: Sequence[Step],
    event_time: datetime | None,
) -> DataFrame:
    """Build one lineage event per step."""
    jobs = _steps_to_dataframe(spark, steps).withColumns(
        {
            "namespace": lit(namespace),
            "producer": lit("feedtrace"),
            "output_dataset": get("outputs.name", 0),
        }
    )
    return build_job_events(jobs, col("inputs"), col("outputs"), event_time)


def iter_scanned_sources(df: DataFrame) -> Iterator[tuple[str, StructType]]:
    """Yield the name and schema of each source in the physical plan of ``df``, after column pruning.

    File sources are named by path. Other sources are named ``unlocated:`` followed by the plan node name.
    """
    to_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in to_list(df._jdf.queryExecution().sparkPlan().collectLeaves()):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            names, schema = (
                map(str, to_list(leaf.relation().location().rootPaths())),
                leaf.requiredSchema(),
            )
        else:
            names, schema = [f"unlocated:{leaf.nodeName().strip()}"], leaf.schema()
        yield from (
            (name, StructType.fromJson(json.loads(schema.json()))) for name in names
        )


class RunLog:
    """Records the files and columns each write actually uses, as child runs of a single parent job run."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        job_name: str,
        event_time: datetime | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.job_name = job_name
        self.event_time = event_time or utc_now()
        self.parent_run_id = str(uuid.uuid4())
        self.steps: list[Step] = []

    def recording(self, write: Write) -> Write:
        """Wrap a sink such as ``write_json`` so that each call is logged."""

        def write_and_record(df: DataFrame, path: str) -> DataFrame:
            observation = Observation()
            written_df = write(df.observe(observation, count("*").alias("count")), path)
            inputs, outputs = (
                [
                    describe_dataset(self.namespace, *scan)
                    for scan in iter_scanned_sources(frame)
                ]
                for frame in (df, written_df)
            )
            self.steps.append(
                Step(
                    f"{self.job_name}.{len(self.steps) + 1}",
                    inputs,
                    outputs,
                    observation.get["count"],
                )
            )
            return written_df

        return write_and_record

    def save(self, path: str) -> DataFrame:
        """Save one JSON event per recorded write, and return one row per column that each write read or produced."""
        events = build_step_events(
            self.spark, self.namespace, self.steps, self.event_time
        )
        parent_facet = make_struct(
            run=make_struct(runId=lit(self.parent_run_id)),
            job=make_struct(namespace=lit(self.namespace), name=lit(self.job_name)),
        )
        write_lines(
            events.select(event_json(run_facets=make_struct(parent=parent_facet))), path
        )
        datasets_by_access = create_map(
            lit("read"), col("inputs"), lit("write"), col("outputs")
        )
        return (
            _steps_to_dataframe(self.spark, self.steps)
            .select(
                "job_name",
                "rows_written",
                explode(datasets_by_access).alias("access", "datasets"),
            )
            .withColumn("dataset", explode("datasets"))
            .select("*", posexplode("dataset.fields").alias("index", "field"))
            .select(
                lit(self.parent_run_id).alias("parent_run_id"),
                "job_name",
                "access",
                col("dataset.name").alias("dataset"),
                (col("index") + 1).alias("ordinal"),
                col("field.name").alias("column_name"),
                col("field.type").alias("column_type"),
                "rows_written",
            )
        )
