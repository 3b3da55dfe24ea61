"""Lineage, arrival checks and broker metrics for file-based data feeds."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedtrace.functions.stages import OUTPUT
from feedtrace.functions.times import utc_now
from feedtrace.operators.arrivals import classify_files, dated_check_result, feed_files
from feedtrace.operators.declared_columns import parse_declared_columns
from feedtrace.operators.delivery_timeline import Schedule
from feedtrace.operators.reconcile import diff_tables
from feedtrace.plans import (
    accounts,
    arrivals,
    data_lineage,
    event_log,
    scrapes,
    spec_lineage,
    staging,
    transfers,
)
from feedtrace.queries.catalog import QUERIES
from feedtrace.schemas import TABLES
from feedtrace.session import build_session
from feedtrace.sinks.files import validate_output_path, write_parquet, write_report
from feedtrace.sinks.lineage_server import LineageServer
from feedtrace.sinks.stored_table import find_superseded_parts
from feedtrace.sources.csv_files import read_csv, read_text_files
from feedtrace.sources.events import read_bundle_files, read_events
from feedtrace.sources.listings import (
    list_landing_folders,
    read_feed_configs,
    read_inventory,
)
from feedtrace.sources.schema_docs import read_schema_docs
from feedtrace.sources.specs import long_spec_rows, read_spec_folder
from feedtrace.sources.streams import stream_table
from feedtrace.streaming import metrics, topics
from feedtrace.streaming.deliveries import DeliveryWatch
from feedtrace.workspace import materialize, scratch_space

# Shared CLI options. Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "name": {"help": "the query", "choices": list(QUERIES), "metavar": "NAME"},
    "tables": {"help": "folder of <table>.parquet inputs"},
    "output": {"help": "folder for the results"},
    "specs": {"help": "folder of <namespace>/<dataset>.csv mapping specs"},
    "describe": {
        "help": "add the specs' details to the schemas",
        "action": "store_true",
    },
    "files": {"help": "folder of <namespace>/<dataset>.csv data files"},
    "documents": {
        "help": "JSON schema documents in merge order; a third one gives bare lists",
        "nargs": "+",
    },
    "namespace": {"help": "namespace of the datasets"},
    "rec_type": {"help": "record type of the data", "type": int},
    "source_csv": {"help": "CSV file with a header"},
    "target_csv": {"help": "existing output as a CSV file with a header"},
    "config": {"help": "JSON file with a feed's arrival rules, or a folder of them"},
    "store": {"help": "what precedes a bucket name, such as s3:// or /mnt/landing"},
    "inventory": {
        "help": "Parquet inventory report of the store, to be read instead of listing it"
    },
    "notices": {"help": "Parquet folder of arrival notices"},
    "first_due": {
        "help": "yyyy-MM-dd, the first date for which a delivery is owed",
        "type": date.fromisoformat,
    },
    "hours": {
        "help": "hours after its date begins at which a delivery is overdue",
        "type": float,
    },
    "until": {
        "help": "UTC time at which to stop, instead of running on",
        "type": datetime.fromisoformat,
    },
    "schema": {"help": "declared columns, such as 'id bigint, opened date'"},
    "date_formats": {
        "help": "formats of dates that aren't ISO, such as opened=yyyyMMdd",
        "nargs": "+",
    },
    "pages": {"help": "Parquet table of scraped pages: instance, job, ts, page"},
    "original": {"help": "Parquet table with one row per key"},
    "copy": {"help": "Parquet table that should equal the original"},
    "keys": {"help": "key columns", "nargs": "+"},
    "columns": {
        "help": "columns to compare, by default all others that both tables have",
        "nargs": "+",
    },
    "today": {
        "help": "yyyy-MM-dd, by default the current UTC date",
        "type": date.fromisoformat,
    },
    "records": {"help": "Parquet table of records with a rec_type column"},
    "samples": {"help": "Parquet folder of metric samples"},
    "events": {"help": "file or folder with one JSON lineage event per line"},
    "bundles": {
        "help": "file or folder of JSON objects that map labels to lineage events"
    },
    "server": {"help": "URL of a lineage server"},
    "source": {"help": "Parquet folder of topic messages, or kafka://host:port"},
    "table": {"help": "folder of a table that a job keeps up to date"},
    "topic": {"help": "topic to consume"},
    "every": {
        "help": "keep running with this pause, such as '60 seconds', instead of stopping when caught up"
    },
    "batch_size": {
        "help": "most bytes of files, or messages from Kafka, in one micro-batch",
        "type": int,
    },
}
_INPUT_PATHS = [
    *(
        "tables",
        "specs",
        "files",
        "source_csv",
        "target_csv",
        "config",
        "inventory",
        "notices",
    ),
    *("records", "samples", "pages", "original", "copy", "events", "bundles"),
]


def _show_receipt_counts(receipts: DataFrame) -> None:
    receipts.groupBy("accepted", "status_code").count().show()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query on a folder of tables; show its first rows, or write the full result as Parquet."""
    result = QUERIES[name](spark, tables)
    if output:
        write_parquet(result, f"{output}/{name}")
    else:
        result.show(truncate=60)


def publish_lineage(
    spark: SparkSession,
    specs: str,
    output: str,
    describe: bool = False,
    server: str | None = None,
) -> None:
    """Convert long-layout mapping specs to lineage events and bundles, and post the events if a server is given."""
    if server:
        files = read_spec_folder(spark, specs)
        _show_receipt_counts(
            spec_lineage.publish_and_deliver(
                files, LineageServer(server), output, describe=describe
            )
        )
    else:
        spec_lineage.publish_spec_folder(spark, specs, output, describe=describe)


def publish_wide_lineage(spark: SparkSession, specs: str, output: str) -> None:
    """Convert wide-layout mapping specs to dataset lineage, plus column lineage for the base record type."""
    files = materialize(read_spec_folder(spark, specs, "wide"))
    spec_lineage.publish_wide_dataset_lineage(files, f"{output}/datasets")
    spec_lineage.publish_wide_base_lineage(files, f"{output}/columns")


def publish_inferred_lineage(spark: SparkSession, files: str, output: str) -> None:
    """Infer the schemas of staging and output data files and link them with lineage events."""
    data_lineage.publish_inferred_schemas(read_text_files(spark, files, "csv"), output)


def publish_documents(
    spark: SparkSession,
    namespace: str,
    documents: list[str],
    target_csv: str,
    output: str,
) -> None:
    """Convert JSON schema documents and the target CSV file to lineage events and bundles."""
    target = spark.read.text(target_csv, wholetext=True).toDF("body")
    files = target.withColumns({"namespace": lit(namespace), "dataset": lit(OUTPUT)})
    published = data_lineage.publish_document_lineage(
        read_schema_docs(spark, namespace, documents), files, output
    )
    data_lineage.bundle_document_lineage(published, output)


def flatten_documents(spark: SparkSession, documents: list[str], output: str) -> None:
    """Flatten nested JSON schema documents to one row per column, and log the job's inputs and outputs."""
    data_lineage.trace_flat_schema_export(
        read_schema_docs(spark, "", documents).withColumn("slot", lit(1)), output
    )


def transfer_columns(
    spark: SparkSession, source_csv: str, target_csv: str, output: str
) -> None:
    """Copy the columns that a CSV file shares with an existing output."""
    transfers.transfer_csv_files(spark, source_csv, target_csv, output)


def transfer_pairs(spark: SparkSession, files: str, output: str) -> None:
    """Run transfer-columns on the staging and output files of every namespace."""
    transfers.transfer_file_pairs(read_text_files(spark, files, "csv"), output)


def map_staging(
    spark: SparkSession,
    specs: str,
    namespace: str,
    rec_type: int,
    source_csv: str,
    output: str,
) -> None:
    """Apply a spec's direct mappings and composite keys to staging data of any size, and report its drift."""
    spec = materialize(long_spec_rows(read_spec_folder(spark, specs)))
    transfers.map_staging_table(
        read_csv(spark, source_csv, infer_types=False),
        spec,
        namespace,
        rec_type,
        output,
    )


def apply_spec(
    spark: SparkSession, specs: str, namespace: str, records: str, output: str
) -> None:
    """Split a typed table of mixed record types into a spec's intermediate datasets, and record their lineage."""
    spec = long_spec_rows(read_spec_folder(spark, specs))
    transfers.apply_spec(
        spark.read.parquet(records), spec, namespace, output, table_name=records
    )


def load_csv(
    spark: SparkSession,
    source_csv: str,
    schema: str,
    namespace: str,
    output: str,
    date_formats: list[str] | None = None,
) -> None:
    """Load a CSV extract of any size into a typed staging table, and quarantine invalid records."""
    formats = dict(item.split("=", 1) for item in date_formats or [])
    staging.load_csv(
        spark, source_csv, parse_declared_columns(schema, formats), output, namespace
    )


def compare_tables(
    spark: SparkSession,
    original: str,
    copy: str,
    keys: list[str],
    output: str,
    columns: list[str] | None = None,
) -> None:
    """Report cell-level differences between a table and its copy."""
    source = spark.read.parquet(original)
    target = spark.read.parquet(copy)
    columns = columns or [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    write_report(
        diff_tables(source, target, keys, columns),
        f"{output}/differences",
        "Differing cells",
        write_parquet,
    )


def _load_landed_files(
    configs: DataFrame, store: str | None, inventory: str | None
) -> DataFrame:
    if (store is None) == (inventory is None):
        raise SystemExit("Give either --store or --inventory.")
    return (
        read_inventory(configs.sparkSession, inventory)
        if inventory
        else list_landing_folders(configs, store)
    )


def check_arrivals(
    spark: SparkSession,
    config: str,
    output: str,
    store: str | None = None,
    inventory: str | None = None,
    today: date | None = None,
) -> None:
    """Validate landed files by name and date, and release the complete dates, oldest first."""
    today = today or utc_now().date()
    configs = read_feed_configs(spark, config)
    listing = _load_landed_files(configs, store, inventory)
    arrivals.release_complete_dates(configs, listing, today, output)
    dated_check_result(
        configs, classify_files(feed_files(configs, listing), today)
    ).drop("errors").show()


def gate_arrivals(
    spark: SparkSession,
    config: str,
    store: str | None = None,
    inventory: str | None = None,
) -> None:
    """Fail unless a single feed's landing folder has the expected file count and all file names are valid."""
    configs = read_feed_configs(spark, config)
    feeds = configs.take(2)
    if len(feeds) != 1:
        raise SystemExit(f"{config} must describe exactly one feed.")
    try:
        print(
            arrivals.require_complete_folder(
                configs, _load_landed_files(configs, store, inventory), feeds[0].feed_id
            )
        )
    except arrivals.ArrivalError as error:
        raise SystemExit(str(error)) from error


def watch_deliveries(
    spark: SparkSession,
    config: str,
    notices: str,
    first_due: date,
    hours: float,
    output: str,
    until: datetime | None = None,
) -> None:
    """Stream arrival notices from a folder and report deliveries as they become complete or overdue."""
    configs = materialize(read_feed_configs(spark, config))
    stream = stream_table(spark, notices, "landed_files")
    monitor = DeliveryWatch(
        configs, stream, Schedule(first_due, timedelta(hours=hours)), output, until
    )
    monitor.keep_running(pause=timedelta(minutes=1)).groupBy("status").count().show()


def _read_account_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLES["account_records"]).parquet(path)


def build_extract(spark: SparkSession, records: str, output: str) -> None:
    """Build the intermediate extracts and the output extract from an account feed."""
    accounts.build_extract(_read_account_records(spark, records), output)


def upsert_accounts(spark: SparkSession, records: str, output: str) -> None:
    """Upsert new, complete daily deliveries into the current accounts table."""
    accounts.upsert_accounts(_read_account_records(spark, records), output)


def load_bundles(spark: SparkSession, bundles: str, output: str) -> None:
    """Validate saved event bundles and merge new events into a table."""
    event_log.load_bundles(read_bundle_files(spark, bundles), output)


def upsert_catalog(spark: SparkSession, events: str, output: str) -> None:
    """Upsert the latest dataset schemas from saved events into the catalog."""
    event_log.upsert_catalog(read_events(spark, events), output)


def deliver_events(spark: SparkSession, events: str, server: str, output: str) -> None:
    """Post saved events to a lineage server; a rerun posts only those that weren't accepted."""
    _show_receipt_counts(
        event_log.deliver_events(
            read_events(spark, events), LineageServer(server), output
        )
    )


def replay_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Ingest every message of a topic exactly once."""
    topics.replay_topic(
        spark, source, topic, output, every, batch_size=batch_size
    ).result()


def ingest_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Parse text pages scraped from metric exporters into a samples table for the panel queries."""
    scrapes.ingest_pages(spark.read.parquet(pages), output)


def traffic_panel(
    spark: SparkSession,
    samples: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream metric samples from a folder and update the traffic panels."""
    metrics.maintain_traffic_panel(
        stream_table(spark, samples, "metric_samples", batch_size), output, every
    ).result()


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the folders of table parts superseded by merges. Nothing is deleted."""
    for folder in find_superseded_parts(spark, table):
        print(folder)


COMMANDS: list[Callable[..., None]] = [
    query,
    publish_lineage,
    publish_wide_lineage,
    publish_inferred_lineage,
    publish_documents,
    flatten_documents,
    transfer_columns,
    transfer_pairs,
    map_staging,
    apply_spec,
    load_csv,
    compare_tables,
    check_arrivals,
    gate_arrivals,
    watch_deliveries,
    build_extract,
    upsert_accounts,
    load_bundles,
    upsert_catalog,
    deliver_events,
    replay_topic,
    ingest_pages,
    traffic_panel,
    list_superseded,
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedtrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_list = "queries:\n" + "\n".join(
        f"  {name:30}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=query_list if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("feedtrace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.get("output"):
        input_paths = [options[name] for name in _INPUT_PATHS if options.get(name)]
        validate_output_path(
            spark, options["output"], input_paths + options.get("documents", [])
        )
    with scratch_space(spark):
        command(spark, **options)
