"""Batch jobs for the account feed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from feedtrace.functions.stages import INTERMEDIATE, OUTPUT
from feedtrace.operators import extract
from feedtrace.operators.extract import ACCOUNT_LAYOUT, ExtractColumn, ExtractLayout
from feedtrace.operators.spec_edges import COMPOSITE_KEY, COMPOSITE_KEY_DESCRIPTION
from feedtrace.plans.run_log import (
    Step,
    describe_dataset,
    describe_lineage,
    build_step_events,
)
from feedtrace.sinks.files import (
    write_bucketed,
    write_events,
    write_parquet,
    write_report,
)
from feedtrace.sinks.stored_table import UpsertTable
from feedtrace.workspace import Snapshot, run_concurrently

_NAMESPACE = "account-extract"
_FEED = "account-feed"

_describe_account_lineage = partial(describe_lineage, _NAMESPACE)


def route_feed(
    records: DataFrame, output_dir: str, layout: ExtractLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Partition the feed into ``staging/destination=<dataset>`` in a single pass and return a routing summary."""
    routed = write_parquet(
        extract.route_records(records, layout), f"{output_dir}/staging", ["destination"]
    )
    return extract.summarize_routing(routed, layout)


def _describe_feed_lineage(column: ExtractColumn) -> dict:
    if column.code is None:
        return _describe_account_lineage(column.name, _FEED, [column.source])
    return _describe_account_lineage(
        column.name,
        _FEED,
        [column.source, "code"],
        "TRANSPOSE",
        f"Latest record with code {column.code}",
    )


def _build_extract_steps(
    records: DataFrame, intermediates: dict[int, DataFrame], layout: ExtractLayout
) -> list[Step]:
    """Build one step, with column-level lineage, for each dataset in the extract."""
    feed = describe_dataset(_NAMESPACE, _FEED, records.schema)
    base_name = INTERMEDIATE.format(layout.base_type)
    key_description = COMPOSITE_KEY_DESCRIPTION + ", ".join(layout.keys)
    output_lineage = [
        _describe_account_lineage(key, base_name, [key]) for key in layout.keys
    ]
    output_lineage.append(
        _describe_account_lineage(
            layout.key_column, base_name, layout.keys, COMPOSITE_KEY, key_description
        )
    )
    steps = []
    for rec_type, columns in layout.record_types.items():
        name = INTERMEDIATE.format(rec_type)
        lineage = [
            *(_describe_account_lineage(key, _FEED, [key]) for key in layout.keys),
            *map(_describe_feed_lineage, columns),
        ]
        intermediate = describe_dataset(
            _NAMESPACE, name, intermediates[rec_type].schema, lineage
        )
        steps.append(Step(f"Build-{name}", [feed], [intermediate]))
        output_lineage += [
            _describe_account_lineage(column.name, name, [column.name])
            for column in columns
        ]
    inputs = [
        describe_dataset(_NAMESPACE, INTERMEDIATE.format(record_type), df.schema)
        for record_type, df in intermediates.items()
    ]
    output = describe_dataset(
        _NAMESPACE,
        OUTPUT,
        extract.assemble_extract(intermediates, layout).schema,
        output_lineage,
    )
    return [*steps, Step(f"Build-{OUTPUT}", inputs, [output])]


def build_extract(
    records: DataFrame,
    output_dir: str,
    layout: ExtractLayout = ACCOUNT_LAYOUT,
    event_time: datetime | None = None,
) -> DataFrame:
    """Write each intermediate and the output extract to a directory named after it, and return the output.

    Records with an incomplete key are written to ``unkeyed_records``, and each dataset's lineage to ``events``. The
    intermediates are bucketed by key, so the feed is shuffled once and assembling the output needs no shuffle.
    """
    spark = records.sparkSession

    def write_intermediate(rec_type: int) -> DataFrame:
        intermediate = extract.build_intermediate_extract(records, rec_type, layout)
        return write_bucketed(
            intermediate, f"{output_dir}/{INTERMEDIATE.format(rec_type)}", layout.keys
        )

    unkeyed_records = records.filter(~extract.has_complete_key(layout.keys)).distinct()
    *intermediate_dfs, _ = run_concurrently(
        spark,
        *(partial(write_intermediate, rec_type) for rec_type in layout.record_types),
        lambda: write_report(
            unkeyed_records,
            f"{output_dir}/unkeyed_records",
            "Records without a full key",
        ),
    )
    intermediates = dict(zip(layout.record_types, intermediate_dfs))
    output = write_parquet(
        extract.assemble_extract(intermediates, layout), f"{output_dir}/{OUTPUT}"
    )
    events = build_step_events(
        spark,
        _NAMESPACE,
        _build_extract_steps(records, intermediates, layout),
        event_time,
    )
    write_events(events, f"{output_dir}/events")
    return output


def upsert_accounts(
    records: DataFrame, output_dir: str, dates_per_load: int = 1
) -> DataFrame:
    """Upsert new, complete deliveries into the ``accounts`` table, oldest first, and return the table.

    Each load commits up to ``dates_per_load`` dates and marks them as applied in the same commit, so an interrupted
    run resumes after its last completed load. More dates per load speed up long backfills. Incomplete dates are
    reported in ``incomplete_dates`` and are picked up by the first run that finds them complete.

    The feed is scanned twice regardless of the number of dates, and each load reads only the table files that contain
    its accounts.
    """
    spark = records.sparkSession
    keys = ACCOUNT_LAYOUT.keys
    table = UpsertTable(
        spark,
        f"{output_dir}/accounts",
        extract.build_account_states(records).schema,
        keys,
        lookup=keys,
    )
    is_complete = size("missing_types") == 0
    with Snapshot(extract.check_delivery_completeness(records)) as dates:
        write_report(
            dates.filter(~is_complete),
            f"{output_dir}/incomplete_dates",
            "Incomplete deliveries",
        )
        complete_dates = dates.filter(is_complete).select("file_date")
        # Safe to collect: one value per calendar day, regardless of the record count.
        pending_dates = sorted(
            row.file_date
            for row in complete_dates.subtract(
                table.read_sources(complete_dates.schema)
            ).collect()
        )
        states = extract.build_account_states(
            records.filter(col("file_date").isin(pending_dates))
        )
        with Snapshot(
            states.hint("rebalance", "last_date"), partition_by=["last_date"]
        ) as staged:
            for start in range(0, len(pending_dates), dates_per_load):
                batch_dates = pending_dates[start : start + dates_per_load]
                updates, applied_dates = staged.filter(
                    col("last_date").isin(batch_dates)
                ), complete_dates.filter(col("file_date").isin(batch_dates))
                table.upsert(
                    updates,
                    extract.merge_account_states,
                    table.next_load(),
                    sources=applied_dates,
                )
    return table.read()
