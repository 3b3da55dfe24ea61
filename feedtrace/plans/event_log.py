"""Jobs that publish, load, catalog, export and deliver lineage events.

The load jobs persist a table in ``output_dir`` across runs. Each can safely be interrupted and rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, json_tuple, struct
from pyspark.sql.types import StructType

from feedtrace.functions.event_json import event_json, parse_event
from feedtrace.operators.bundles import explode_bundles, latest_copies
from feedtrace.operators.edge_validity import compute_edge_validity
from feedtrace.operators.event_log import (
    DATASET_KEY,
    START,
    summarize_job_runs,
    latest_versions,
    extract_schema_versions,
)
from feedtrace.operators.events import (
    SUMMARY_COLUMNS,
    serialize_events,
    with_event_summary,
)
from feedtrace.sinks.files import write_lines, write_parquet, write_report
from feedtrace.sinks.lineage_server import RECEIPT_SCHEMA, LineageServer, post_events
from feedtrace.sinks.stored_table import UpsertTable
from feedtrace.workspace import Snapshot, scratch_space


def publish_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Write single-output events to ``events`` as JSON Lines and to ``outlines`` as a queryable table.

    Returns the events with their summary columns and serialized ``event_json``. The JSON is only parsed again if the
    caller selects columns that the table does not store.
    """
    summaries = with_event_summary(events).select(
        "event_id",
        "job_name",
        "producer",
        *SUMMARY_COLUMNS,
        event_json().alias("event_json"),
    )
    stored = write_parquet(summaries, f"{output_dir}/outlines")
    write_lines(stored.select("event_json"), f"{output_dir}/events")
    columns = [
        name if name in stored.columns else f"event.{name}" for name in events.columns
    ]
    return stored.withColumn("event", parse_event("event_json")).select(
        *columns, *SUMMARY_COLUMNS, "event_json"
    )


def load_bundles(bundles: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the events from new bundles into the ``events`` table by event ID, and return the table.

    Events are stored in full, so the table can feed the catalog and the graph queries. Unreadable bundles and invalid
    events are reported in ``rejected``, partitioned by load.
    """
    schema = explode_bundles(bundles).drop("problem").schema
    table = UpsertTable(
        bundles.sparkSession,
        f"{output_dir}/events",
        schema,
        ["event_id"],
        lookup=["event_id"],
    )
    load_id = table.next_load()
    new_bundles = bundles.join(
        table.read_sources(bundles.select("bundle_id").schema), "bundle_id", "anti"
    )
    with Snapshot(explode_bundles(new_bundles)) as events:
        rejected_events = events.dropna(subset="problem").select(
            "bundle_id", "label", "event_id", "problem"
        )
        write_report(
            rejected_events,
            f"{output_dir}/rejected/load={load_id}",
            "Unreadable bundles and invalid events",
        )
        valid_events = events.filter(col("problem").isNull()).drop("problem")
        table.upsert(
            valid_events,
            latest_copies,
            load_id,
            sources=new_bundles.select("bundle_id"),
        )
    return table.read()


def save_run_history(events: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate events into one row per job run, write the result to ``runs`` and return it."""
    return write_parquet(summarize_job_runs(events), f"{output_dir}/runs")


def save_edge_validity(events: DataFrame, output_dir: str) -> DataFrame:
    """Compute the validity intervals of each column edge, write them to ``edge_validity`` and return them."""
    with scratch_space(events.sparkSession):
        return write_parquet(
            compute_edge_validity(events), f"{output_dir}/edge_validity"
        )


def upsert_catalog(events: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each dataset's latest schema into ``catalog`` and return the table. Events may arrive out of order."""
    versions = extract_schema_versions(events)
    table = UpsertTable(
        events.sparkSession,
        f"{output_dir}/catalog",
        versions.schema,
        DATASET_KEY,
        lookup=DATASET_KEY,
    )
    table.upsert(versions, latest_versions, table.next_load())
    return table.read().select(
        *DATASET_KEY, "event_id", "event_time", "job_name", "first_seen", "fields"
    )


def export_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated events to ``events`` as JSON Lines, and return each line with its event ID and time."""
    lines = write_lines(
        serialize_events(events).select("event_json"), f"{output_dir}/events"
    )
    json_fields = json_tuple("event_json", "id", "eventTime").alias(
        "event_id", "event_time_text"
    )
    return lines.select(json_fields, "event_json")


def deliver_events(
    events: DataFrame, server: LineageServer, output_dir: str, connections: int = 8
) -> DataFrame:
    """Post the events that the server hasn't accepted yet, and return the ``receipts`` from all runs.

    Events from the same job run are sent over one connection in event-time order, with start events first on ties.
    Failures from this delivery are reported in ``failures`` and retried by the next one.
    """
    receipts = UpsertTable(
        events.sparkSession,
        f"{output_dir}/receipts",
        StructType.fromDDL(RECEIPT_SCHEMA),
        ["event_id"],
    )
    load_id = receipts.next_load()
    pending = serialize_events(events).join(
        receipts.read().filter("accepted"), "event_id", "anti"
    )
    sort_key = struct("event_time", ~col("event_type").eqNullSafe(START))
    queued = pending.withColumns(
        {"queue": coalesce("run_id", "event_id"), "place": sort_key}
    )
    with scratch_space(events.sparkSession):
        receipts.write(post_events(queued, server, connections), load_id)
    write_report(
        receipts.read_latest().filter("not accepted"),
        f"{output_dir}/failures",
        "Events not accepted",
    )
    return receipts.read()
