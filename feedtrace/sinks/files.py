"""File sinks. Each writer overwrites its output folder and returns a DataFrame that reads the written data."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    collect_list,
    concat,
    lit,
    sort_array,
    to_json,
)

from feedtrace.filesystem import HadoopPath
from feedtrace.functions.event_json import event_json
from feedtrace.functions.text import column_named
from feedtrace.sources.csv_files import CSV_DIALECT
from feedtrace.sources.events import read_events

log = logging.getLogger(__name__)

Write = Callable[[DataFrame, str], DataFrame]


def validate_output_path(
    spark: SparkSession, output_path: str, source_paths: Iterable[str]
) -> None:
    """Raise ValueError if the output would overwrite a source or be read as part of one on the next run."""
    target = HadoopPath(spark, output_path)
    for path in source_paths:
        source = HadoopPath(spark, path)
        if target.holds(source) or source.holds(target):
            raise ValueError(f"The output {output_path} overlaps the source {path}.")


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet, optionally partitioned by the ``partition_by`` columns."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    written_rows = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return (
        written_rows.select(*map(column_named, rows.columns))
        if partition_by
        else written_rows
    )


def write_bucketed(rows: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Write a table bucketed and sorted by ``keys``. The returned tables can be joined on ``keys`` without a shuffle.

    The bucket count equals the shuffle partition count, so rows just aggregated by the keys are already partitioned
    correctly and produce one file per bucket. Spark only supports bucketed writes to catalog tables, so an external
    table is created and immediately dropped, leaving plain Parquet files for other readers.
    """
    spark = rows.sparkSession
    table_name = f"feedtrace_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    ).sortBy(*keys)
    writer.saveAsTable(
        table_name, "parquet", "overwrite", path=HadoopPath(spark, folder).uri()
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as JSON Lines."""
    rows.write.mode("overwrite").json(folder)
    return rows.sparkSession.read.schema(rows.schema).json(folder)


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as CSV with a header. Strings round-trip unchanged, except that empty strings become null."""
    options = {**CSV_DIALECT, "lineSep": "\n"}
    rows.write.mode("overwrite").options(**options, quoteAll=True).csv(folder)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**options, multiLine=True)
        .csv(folder)
    )


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write a single string column as text, one value per line."""
    lines.write.mode("overwrite").text(folder)
    return lines.sparkSession.read.text(folder).toDF(*lines.columns)


def write_events(events: DataFrame, folder: str) -> DataFrame:
    """Write lineage events in the interchange format, one per line. Return them with the raw line as ``event_json``."""
    write_lines(events.select(event_json()), folder)
    return read_events(events.sparkSession, folder)


def write_bundles(labelled_events: DataFrame, folder: str) -> DataFrame:
    """Write one line per ``namespace``: a JSON object that maps each event's ``label`` to its ``event_json``."""
    json_entry = concat(
        btrim(to_json(array("label")), lit("[]")), lit(":"), "event_json"
    )
    body = concat(
        lit("{"), array_join(sort_array(collect_list(json_entry)), ","), lit("}")
    )
    return write_lines(
        labelled_events.groupBy("namespace").agg(body.alias("body")).select("body"),
        folder,
    )


def write_report(
    findings: DataFrame, folder: str, subject: str, write: Write = write_json
) -> DataFrame:
    """Write findings for review (as JSON by default) and log a warning if there are any."""
    observation = Observation()
    written_rows = write(
        findings.observe(observation, F.count("*").alias("count")), folder
    )
    if count := observation.get["count"]:
        log.warning("%s: %d, listed in %s", subject, count, folder)
    return written_rows
