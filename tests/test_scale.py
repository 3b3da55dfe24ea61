"""Test query plan properties that matter on a cluster: column pruning, predicate pushdown and skew handling."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, row_number

from feedtrace.operators import spec_edges
from feedtrace.operators.events import build_events, declared_fields, build_stage_jobs
from feedtrace.operators.skew import lookup_join, with_row_number, with_lag
from feedtrace.queries import accounts, arrivals, events, files, metrics, specs
from feedtrace.session import temporary_settings
from feedtrace.sources.tables import read_table
from feedtrace.workspace import materialize, get_shared_folder, stored_result
from tests.support import assert_rows_equal, collect_rows

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where a third of the rows share one key and most of those share one value."""
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        yield spark.range(0, 60_000, 1, 8).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 997) key", "id % 7 div 5 value"
        )


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    key_counts = skewed.groupBy("key").count()
    result = (
        lookup_join(skewed, key_counts, ["key"])
        .groupBy("key", "value")
        .agg(F.sum("count"), F.sum("id"))
    )
    result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_with_row_number_matches_window_function(skewed):
    expected = skewed.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_rows_equal(
        with_row_number(skewed, ["key"], ["value", "id"], "position"),
        collect_rows(expected),
    )


def test_with_lag_matches_window_function(skewed):
    expected = skewed.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        with_lag(skewed, ["key"], ["id"], expr("id div 500"), "value", "before"),
        collect_rows(expected),
    )


@pytest.mark.parametrize(
    "query",
    [
        specs.lineage_facets,
        specs.near_miss_columns,
        specs.spec_stage_summary,
        files.declared_type_check,
        files.union_staging_files,
        arrivals.precheck_outcome,
        arrivals.missing_deliveries,
        metrics.instant_vector,
        metrics.broker_health_dashboard,
        events.dataset_edges,
        events.schema_change_history,
    ],
)
def test_plans_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, awkward_dir, query
):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|Python|InArrow",
            get_executed_plan(query(spark, awkward_dir)),
        )


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (metrics.topic_message_total, "EqualTo(topic,ledger-postings)", "received_at"),
        (accounts.transpose_amounts, "EqualTo(rec_type,9019)", "holder"),
        (specs.intermediate_schemas, "EqualTo(dataset,output-extract)", "details"),
        (specs.spec_file_validation, "EqualTo(layout,long)", "namespace"),
        (events.dataset_edges, "EqualTo(event_type,COMPLETE)", "fields"),
        (events.events_to_edges, "EqualTo(event_type,COMPLETE)", "inputs"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, query, pushed, unread
):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        ((filters, schema),) = re.findall(
            r"PushedFilters: (.*), ReadSchema: (.*)",
            get_executed_plan(query(spark, awkward_dir)),
        )
    assert pushed in filters
    assert unread not in schema


def test_lineage_plans_avoid_fixed_partition_counts(spark, data_dir):
    spec, spec_files = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("spec_rows", "spec_files")
    )
    events_df = build_events(
        build_stage_jobs(spec),
        declared_fields(spec),
        spec_edges.build_column_edges(spec),
        None,
    )
    for df in (events_df, spec_edges.build_all_stage_composite_edges(spec), spec_files):
        assert "REPARTITION_BY_NUM" not in get_executed_plan(df)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_stored_result_cleans_up_intermediate_data_on_success_and_failure(spark):
    @stored_result
    def double_ids(df):
        return materialize(df).selectExpr("2 * id AS id")

    @stored_result
    def quadruple_ids(df, column):
        return double_ids(double_ids(df)).select(column)

    workspace_dir = Path(get_shared_folder(spark), "feedtrace")
    existing_paths = set(workspace_dir.glob("*"))
    result = quadruple_ids(spark.range(2), "id")
    with pytest.raises(AnalysisException):
        quadruple_ids(spark.range(2), "absent")
    assert len(set(workspace_dir.glob("*")) - existing_paths) == 1
    assert_rows_equal(result, [(0,), (4,)])


def test_published_events_are_summarized_without_parsing_json(spark, awkward_dir):
    assert "from_json" not in get_executed_plan(
        specs.spec_lineage_events(spark, awkward_dir)
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
