"""Input table schemas. Timestamps are in UTC, stored without a time zone."""

SCHEMA_FIELDS = "array<struct<name: string, type: string, description: string>>"
INPUT_FIELDS = "array<struct<namespace: string, name: string, field: string>>"
COLUMN_LINEAGE = (
    f"array<struct<field: string, input_fields: {INPUT_FIELDS},"
    " transformation_type: string, transformation_description: string>>"
)
DATASETS = f"array<struct<namespace: string, name: string, fields: {SCHEMA_FIELDS}, column_lineage: {COLUMN_LINEAGE}>>"

TABLES = {
    # Raw mapping specs: one CSV file per namespace and dataset, in long or wide format.
    "spec_files": "file_id bigint, namespace string, dataset string, layout string, body string",
    # Mapping specs as a table: one row per declared column.
    "spec_rows": (
        "namespace string, dataset string, ordinal int, column_name string, data_type string, rec_type int,"
        " mapping string, join_condition string, details string"
    ),
    # JSON documents that list the columns of each record type; slot is their merge order.
    "schema_docs": "doc_id bigint, namespace string, slot int, body string",
    # Data described by the specs: one CSV file per namespace and dataset.
    "data_files": "file_id bigint, namespace string, dataset string, body string",
    # Run events, each with the job's input and output datasets.
    "lineage_events": (
        "event_id string, event_type string, event_time timestamp_ntz, producer string, job_namespace string,"
        f" job_name string, run_id string, inputs {DATASETS}, outputs {DATASETS}"
    ),
    # Saved runs: JSON objects that map a label to an event.
    "event_bundles": "bundle_id bigint, saved_at timestamp_ntz, body string",
    # File landing rules for each feed. A pattern captures the record type (group 1) and the date (group 2).
    "landing_configs": (
        "feed_id bigint, bucket string, prefix string, file_count int,"
        " naming_conventions array<struct<name: string, pattern: string>>"
    ),
    # File arrival notifications from the object store.
    "landed_files": "notice_id bigint, bucket string, file_key string, size_bytes bigint, landed_at timestamp_ntz",
    # Scraped broker metrics.
    "metric_samples": (
        "sample_id bigint, ts timestamp_ntz, received_at timestamp_ntz, metric string, cluster string,"
        " instance string, job string, name string, topic string, value double"
    ),
    # A broker's message log.
    "topic_messages": (
        "topic string, partition_no int, offset_no bigint, sent_at timestamp_ntz, msg_key string, payload string"
    ),
    # A staged account feed with mixed record types.
    "account_records": (
        "record_id bigint, file_date date, rec_type int, acct_no bigint, branch string, holder string,"
        " product string, status string, opened string, city string, postcode string, code string,"
        " setting string, value decimal(18,2)"
    ),
    # An account extract delivered by another system.
    "delivered_extract": (
        "row_id bigint, acct_no bigint, branch string, status string, product string, holder string,"
        " value decimal(18,2), segment string, risk_grade string"
    ),
}
