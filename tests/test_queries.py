"""Compare each exact-result query with an independent reference implementation in DuckDB SQL or plain Python."""

from __future__ import annotations

import pytest

from feedtrace.queries import (
    accounts,
    accounts_sql,
    arrivals,
    arrivals_sql,
    events,
    events_sql,
    files,
    metrics,
    metrics_sql,
    specs,
    specs_sql,
    topics,
    topics_sql,
)
from tests import brute_force
from tests.support import assert_rows_equal, selected_queries, query_duckdb

SQL_REFERENCES = {
    specs.column_edges: specs_sql.COLUMN_EDGES,
    specs.lineage_facets: specs_sql.LINEAGE_FACETS,
    specs.all_stage_composite_lineage: specs_sql.ALL_STAGE_COMPOSITE_LINEAGE,
    specs.staging_matched_lineage: specs_sql.STAGING_MATCHED_LINEAGE,
    specs.output_edges_by_rec_type: specs_sql.OUTPUT_EDGES_BY_REC_TYPE,
    specs.intermediate_schemas: specs_sql.INTERMEDIATE_SCHEMAS,
    specs.mapping_classes: specs_sql.MAPPING_CLASSES,
    specs.type_families: specs_sql.TYPE_FAMILIES,
    specs.derived_columns: specs_sql.DERIVED_COLUMNS,
    specs.stage_schema_diff: specs_sql.STAGE_SCHEMA_DIFF,
    specs.spec_stage_summary: specs_sql.SPEC_STAGE_SUMMARY,
    specs.composite_key_audit: specs_sql.COMPOSITE_KEY_AUDIT,
    specs.lineage_coverage: specs_sql.LINEAGE_COVERAGE,
    specs.near_miss_columns: specs_sql.NEAR_MISS_COLUMNS,
    accounts.account_extract_build: accounts_sql.ACCOUNT_EXTRACT,
    accounts.apply_spec_to_table: accounts_sql.MAPPED_RECORDS,
    accounts.route_by_record_type: accounts_sql.ROUTING_SUMMARY,
    accounts.dated_account_upsert: accounts_sql.CURRENT_ACCOUNTS,
    accounts.transpose_amounts: accounts_sql.TRANSPOSED_AMOUNTS,
    accounts.untranspose_extract: accounts_sql.UNTRANSPOSED_EXTRACT,
    accounts.identity_check: accounts_sql.IDENTITY_CHECK,
    accounts.extract_differences: accounts_sql.EXTRACT_DIFFERENCES,
    accounts.common_column_transfer: accounts_sql.COMMON_COLUMN_TRANSFER,
    arrivals.list_feed_files: arrivals_sql.FEED_FILES,
    arrivals.classify_landed_files: arrivals_sql.CLASSIFIED_FILES,
    arrivals.precheck_by_date: arrivals_sql.DELIVERIES,
    arrivals.precheck_outcome: arrivals_sql.DATED_OUTCOME,
    arrivals.precheck_strict: arrivals_sql.STRICT_CHECK,
    arrivals.yesterday_check: arrivals_sql.YESTERDAY_CHECK,
    arrivals.missing_deliveries: arrivals_sql.MISSING_DELIVERIES,
    arrivals.stream_precheck: arrivals_sql.DELIVERY_COUNTS,
    arrivals.stream_delivery_watch: arrivals_sql.DELIVERY_REPORTS,
    metrics.instant_vector: metrics_sql.INSTANT_VECTOR,
    metrics.select_series: metrics_sql.SERIES_SPANS,
    metrics.broker_health_dashboard: metrics_sql.BROKER_HEALTH,
    metrics.topic_traffic_dashboard: metrics_sql.TOPIC_TRAFFIC,
    metrics.topic_count: metrics_sql.TOPIC_COUNT,
    metrics.series_per_topic: metrics_sql.SERIES_PER_TOPIC,
    metrics.topic_message_total: metrics_sql.TOPIC_MESSAGE_TOTAL,
    metrics.topics_by_messages: metrics_sql.TOPICS_BY_MESSAGES,
    metrics.produce_requests_per_broker: metrics_sql.PRODUCE_REQUESTS,
    metrics.topic_rates: metrics_sql.TOPIC_RATES,
    metrics.broker_outages: metrics_sql.OUTAGES,
    metrics.stream_traffic_panel: metrics_sql.TRAFFIC_PANEL,
    metrics.stream_closed_traffic_panel: metrics_sql.CLOSED_TRAFFIC_PANEL,
    metrics.stream_instant_vector: metrics_sql.LATEST_SAMPLES,
    metrics.stream_late_samples: metrics_sql.LATE_SAMPLES,
    topics.topic_replay: topics_sql.REPLAYED_MESSAGES,
    events.events_to_edges: events_sql.COLUMN_EDGE_HISTORY,
    events.column_lineage_history: events_sql.EDGE_VALIDITY,
    events.dataset_edges: events_sql.DATASET_EDGE_HISTORY,
    events.dataset_catalog_upsert: events_sql.DATASET_CATALOG,
    events.dangling_inputs: events_sql.DANGLING_INPUTS,
    events.schema_change_history: events_sql.SCHEMA_CHANGES,
    events.identity_type_conflicts: events_sql.IDENTITY_TYPE_CONFLICTS,
    events.column_origins: events_sql.COLUMN_ORIGINS,
    events.inherit_descriptions: events_sql.INHERITED_DESCRIPTIONS,
    events.unused_columns: events_sql.UNUSED_COLUMNS,
    events.dataset_impact: events_sql.DATASET_IMPACT,
    events.stale_datasets: events_sql.STALE_DATASETS,
    events.job_run_history: events_sql.JOB_RUNS,
    events.dataset_build_order: events_sql.BUILD_ORDER,
    events.lineage_components: events_sql.COMPONENTS,
    events.lineage_cycles: events_sql.CYCLES,
}

PYTHON_REFERENCES = {
    specs.spec_file_validation: brute_force.spec_file_validation,
    specs.read_long_specs: brute_force.read_long_specs,
    specs.described_schema_publish: brute_force.described_schema_publish,
    specs.many_to_one_lineage: brute_force.many_to_one_lineage,
    specs.wide_spec_typed_schemas: brute_force.wide_spec_typed_schemas,
    specs.wide_spec_column_lineage: brute_force.wide_spec_column_lineage,
    files.inferred_schema_lineage: brute_force.inferred_schema_lineage,
    files.json_schema_lineage: brute_force.json_schema_lineage,
    files.schema_docs_merge: brute_force.schema_docs_merge,
    files.schema_flatten_export: brute_force.schema_flatten_export,
    files.apply_direct_mapping: brute_force.apply_direct_mapping,
    files.apply_composite_keys: brute_force.apply_composite_keys,
    files.schema_drift: brute_force.schema_drift,
    files.declared_type_check: brute_force.declared_type_check,
    files.file_pair_transfer: brute_force.file_pair_transfer,
    files.union_staging_files: brute_force.union_staging_files,
    files.file_preview: brute_force.file_preview,
    events.load_event_bundles: brute_force.load_event_bundles,
    topics.stream_ingest_samples: brute_force.stream_ingest_samples,
    topics.stream_lineage_edges: brute_force.stream_lineage_edges,
}


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    with selected_queries(request, spark, tables_dir) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(results, tables_dir, query):
    expected = query_duckdb(tables_dir, SQL_REFERENCES[query])
    assert expected
    assert_rows_equal(results[query].result(), expected)


@pytest.mark.parametrize("query", PYTHON_REFERENCES)
def test_query_matches_brute_force(results, tables_dir, query):
    expected = list(PYTHON_REFERENCES[query](tables_dir))
    assert expected
    assert_rows_equal(results[query].result(), expected)
