"""Test the output of the spec lineage jobs against a hand-computed example and brute-force results."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from feedtrace.operators import spec_edges
from feedtrace.operators.event_log import find_dangling_inputs, explode_column_edges
from feedtrace.operators.events import with_event_summary
from feedtrace.plans import spec_lineage
from feedtrace.queries import specs, specs_sql
from feedtrace.sources.specs import long_spec_rows, read_spec_folder
from feedtrace.sources.tables import read_table
from tests import brute_force
from tests.brute_force import INTERMEDIATE, OUTPUT, STAGING, get_nested
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    query_duckdb,
    read_table_rows,
    write_files,
    write_rows,
)

TRANSPOSE = "9005-transpose"
OTHER_STAGING = "Account-9005-Staging"
OTHER_INTERMEDIATE = "intermediate-9005-extract"

SPECS = {
    f"a+b c%/{STAGING}.csv": "Column Name,Data Type\nACCT,bigint\nUNUSED,\n",
    f"a+b c%/{OTHER_STAGING}.csv": "Column_name\nACCT\nCODE\nTIER\n",
    f"a+b c%/{TRANSPOSE}.csv": 'Column Name,Mapping,Join Condition\nTIER,Direct Mapping,\nACCT,Key,"ACCT,CODE"\n',
    f"a+b c%/{OUTPUT}.csv": (
        "\ufeffColumn Name,Data Type,Rec_type,Mapping,Join Condition\r\n"
        "TIER,char(2),9005,Direct Mapping,\r\n"
        "ACCT, int ,9000,Direct Mapping,IGNORED\r\n"
        "CODE,,9005,Direct Mapping,\r\n"
        'KEY,text,9000,,"ACCT, TIER"\r\n'
    ),
    f"broken/{STAGING}.csv": "Column Name\nACCT\n",
    f"broken/{OUTPUT}.csv": "",
}


@pytest.fixture
def spec_folder(tmp_path: Path) -> str:
    return write_files(tmp_path / "specs", SPECS)


def read_saved_edges(output_dir: Path) -> list[tuple]:
    """Read the column edges from all saved events as edge table rows, without the position column."""
    edges = []
    for event in read_json_lines(output_dir / "events"):
        inputs = [dataset["name"] for dataset in event["inputs"]]
        for (
            (_, in_dataset, in_field),
            target,
            entry,
        ) in brute_force.extract_document_edges(event):
            assert in_dataset in inputs
            transformation = (
                entry["transformationType"],
                entry["transformationDescription"],
            )
            edges.append((*target, in_dataset, in_field, *transformation))
    return edges


def get_schema_fields(dataset: dict) -> list[tuple]:
    return [
        (field.get("name"), field["type"])
        for field in get_nested(dataset, "facets", "schema", "fields") or []
    ]


def test_column_edges_match_hand_computed_example(spark, spec_folder):
    edges = spec_edges.build_column_edges(
        long_spec_rows(read_spec_folder(spark, spec_folder))
    )
    identity_desc = "Transferred without modification"
    transpose_desc = "Composite key derived from ACCT, CODE"
    output_desc = "Composite key derived from ACCT,  TIER"
    output_edges = [
        ("TIER", 1, "TIER", identity_desc),
        ("ACCT", 1, "ACCT", identity_desc),
    ]
    output_edges += [("KEY", 1, "ACCT", output_desc), ("KEY", 2, "TIER", output_desc)]
    assert_rows_equal(
        edges.select(
            "in_dataset",
            "out_dataset",
            "out_field",
            "pos",
            "in_field",
            "transformation_description",
        ),
        [
            (OTHER_STAGING, TRANSPOSE, "TIER", 1, "TIER", identity_desc),
            (OTHER_STAGING, TRANSPOSE, "ACCT", 1, "ACCT", transpose_desc),
            (OTHER_STAGING, TRANSPOSE, "ACCT", 2, "CODE", transpose_desc),
            (TRANSPOSE, OTHER_INTERMEDIATE, "TIER", 1, "TIER", identity_desc),
            (STAGING, INTERMEDIATE, "ACCT", 1, "ACCT", identity_desc),
            *(
                (source, OUTPUT, *edge)
                for source in (INTERMEDIATE, OTHER_INTERMEDIATE)
                for edge in output_edges
            ),
        ],
    )


def test_publish_spec_folder_writes_events_and_overwrites_on_rerun(
    spark, spec_folder, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    spec_lineage.publish_spec_folder(spark, spec_folder, str(output_dir))
    events = spec_lineage.publish_spec_folder(
        spark, spec_folder, str(output_dir), datetime(2025, 3, 30, 2, 30)
    )
    assert_rows_equal(
        with_event_summary(events).select(
            "job_name", "input_datasets", "output_dataset", "field_count", "edge_count"
        ),
        [
            ("Account-Staging-Process", [], STAGING, 2, 0),
            (OTHER_STAGING, [], OTHER_STAGING, 3, 0),
            ("Transform-Staging-to-Transpose-9005", [OTHER_STAGING], TRANSPOSE, 2, 3),
            ("Transform-Input-to-Intermediate", [STAGING], INTERMEDIATE, 2, 1),
            (
                "Transform-Transpose-to-Intermediate-9005",
                [TRANSPOSE],
                OTHER_INTERMEDIATE,
                2,
                1,
            ),
            (
                "Transform-Intermediate-to-Output",
                [INTERMEDIATE, OTHER_INTERMEDIATE],
                OUTPUT,
                4,
                8,
            ),
        ],
    )
    saved = {
        event["outputs"][0]["name"]: event
        for event in read_json_lines(output_dir / "events")
    }
    assert {
        (event["job"]["namespace"], event["eventTime"]) for event in saved.values()
    } == {("a+b c%", "2025-03-30T02:30:00.000000Z")}
    assert get_schema_fields(saved[INTERMEDIATE]["outputs"][0]) == [
        ("ACCT", "INT"),
        ("KEY", "TEXT"),
    ]
    assert get_schema_fields(saved[INTERMEDIATE]["inputs"][0]) == [
        ("ACCT", "BIGINT"),
        ("UNUSED", "UNKNOWN (empty field)"),
    ]
    (rejected,) = read_json_lines(output_dir / "rejected_files")
    assert (rejected["namespace"], rejected["dataset"], rejected["reason"]) == (
        "broken",
        OUTPUT,
        "no_header",
    )
    assert "namespaces are dropped: 1" in caplog.text

    assert explode_column_edges(events).count() == 13
    dangling = find_dangling_inputs(events).select("dataset", "field")
    assert_rows_equal(dangling, [(INTERMEDIATE, "TIER"), (OTHER_INTERMEDIATE, "ACCT")])


def test_publish_spec_folder_includes_descriptions_when_enabled(spark, tmp_path):
    csv_text = "Column Name,Rec_type,Details\nA,9000,first\nB,9000,\nA,9004,last\n"
    input_dir = write_files(tmp_path / "specs", {f"team/{OUTPUT}.csv": csv_text})
    events = with_event_summary(
        spec_lineage.publish_spec_folder(
            spark, input_dir, str(tmp_path / "out"), describe=True
        )
    )
    assert_rows_equal(
        events.selectExpr("output_dataset", "outputs[0].fields.description"),
        [
            (OUTPUT, ["last", "No description available", "last"]),
            (INTERMEDIATE, ["last", "No description available"]),
            ("intermediate-9004-extract", ["last"]),
        ],
    )


def test_rejects_output_dir_overlapping_spec_folder(spark, spec_folder):
    for output_dir in [
        spec_folder,
        f"{spec_folder}/out",
        str(Path(spec_folder).parent),
    ]:
        with pytest.raises(ValueError, match="overlaps"):
            spec_lineage.publish_spec_folder(spark, spec_folder, output_dir)


def expected_job(dataset: str, datasets: set[str]) -> tuple[str, list[str]]:
    rec_type = next((part for part in dataset.split("-") if part.isdigit()), None)
    staging = [f"Account-{rec_type}-Staging"]
    if dataset == OUTPUT:
        return "Transform-Intermediate-to-Output", sorted(
            name for name in datasets if name.startswith("intermediate")
        )
    if dataset.endswith("Staging"):
        return "Account-Staging-Process" if rec_type == "9000" else dataset, []
    if dataset.endswith("transpose"):
        return f"Transform-Staging-to-Transpose-{rec_type}", staging
    if f"{rec_type}-transpose" in datasets:
        return f"Transform-Transpose-to-Intermediate-{rec_type}", [
            f"{rec_type}-transpose"
        ]
    return (
        f"Transform-{'Input' if rec_type == '9000' else rec_type}-to-Intermediate",
        staging,
    )


def test_events_contain_fields_and_edges_of_valid_specs(spark, tables_dir, tmp_path):
    rejected_ids = brute_force.get_rejected_file_ids(tables_dir)
    dropped_namespaces = {
        file["namespace"]
        for file in read_table_rows(tables_dir, "spec_files")
        if file["file_id"] in rejected_ids
    }
    columns = create_arrow_table("spec_rows", []).column_names
    spec_rows = [
        dict(zip(columns, row))
        for row in brute_force.read_long_specs(tables_dir)
        if row[0] not in dropped_namespaces
    ]
    write_rows(tmp_path / "spec_rows.parquet", "spec_rows", spec_rows)
    fields = defaultdict(lambda: defaultdict(list))
    edges = defaultdict(list)
    for row in spec_rows:
        field = row["column_name"], brute_force.normalize_type(
            row["data_type"], "UNKNOWN (empty field)"
        )
        fields[row["namespace"]][row["dataset"]].append(field)
        if row["dataset"] == OUTPUT and row["rec_type"] is not None:
            fields[row["namespace"]][f"intermediate-{row['rec_type']}-extract"].append(
                field
            )
    for edge in query_duckdb(
        str(tmp_path), f"{specs_sql.COLUMN_EDGES} ORDER BY out_field, pos, in_dataset"
    ):
        edges[edge["namespace"], edge["out_dataset"]].append(
            (edge["out_field"], edge["in_dataset"], edge["in_field"])
        )

    rows = collect_rows(specs.spec_lineage_events(spark, tables_dir))
    events = [json.loads(row["event_json"]) for row in rows]
    assert sorted((row["namespace"], row["output_dataset"]) for row in rows) == sorted(
        (namespace, dataset)
        for namespace, datasets in fields.items()
        for dataset in datasets
    )
    assert len({event["id"] for event in events}) == len(rows) > 0
    assert len({(event["eventType"], event["eventTime"]) for event in events}) == 1
    for row, event in zip(rows, events):
        namespace, dataset = row["namespace"], row["output_dataset"]
        actual_edges = [
            (target[2], *source[1:])
            for source, target, _ in brute_force.extract_document_edges(event)
        ]
        assert (row["job_name"], row["input_datasets"]) == expected_job(
            dataset, set(fields[namespace])
        )
        assert (get_schema_fields(event["outputs"][0]), actual_edges) == (
            fields[namespace][dataset],
            edges[namespace, dataset],
        )
        assert (row["field_count"], row["edge_count"]) == (
            len(fields[namespace][dataset]),
            len(actual_edges),
        )


def test_wide_dataset_lineage_matches_brute_force(spark, tables_dir):
    events = specs.wide_spec_dataset_lineage(spark, tables_dir)
    assert_rows_equal(
        events.drop("job_name"), brute_force.wide_spec_datasets(tables_dir)
    )
    assert events.select("namespace", "job_name").distinct().count() == events.count()


@pytest.mark.parametrize(
    ("publish", "table"),
    [
        (spec_lineage.publish_composite_lineage, "spec_rows"),
        (spec_lineage.publish_staging_matched_lineage, "spec_rows"),
        (spec_lineage.publish_base_lineage, "spec_files"),
        (spec_lineage.publish_wide_base_lineage, "spec_files"),
    ],
)
def test_saved_event_edges_match_returned_edges(
    spark, awkward_dir, tmp_path, publish, table
):
    edges = publish(read_table(spark, awkward_dir, table), str(tmp_path))
    assert_rows_equal(edges.drop("pos", "is_fallback"), read_saved_edges(tmp_path))


@pytest.mark.parametrize("ordinals", [range(1, 4501), [0, 1, 2001]])
def test_emits_one_event_per_dataset_regardless_of_column_count(
    spark, tmp_path, ordinals
):
    rows = [
        {
            "namespace": "wide",
            "dataset": dataset,
            "ordinal": ordinal,
            "column_name": f"C{ordinal}",
            "rec_type": 9000,
        }
        for dataset in (STAGING, OUTPUT)
        for ordinal in ordinals
    ]
    edges = spec_lineage.publish_staging_matched_lineage(
        create_df(spark, "spec_rows", rows), str(tmp_path)
    )
    (event,) = read_json_lines(tmp_path / "events")
    assert event["job"]["name"] == f"Trace-{INTERMEDIATE}"
    assert len(list(brute_force.extract_document_edges(event))) == len(ordinals)
    assert_rows_equal(edges.drop("pos", "is_fallback"), read_saved_edges(tmp_path))


def test_emits_three_events_per_spec_pair_with_header_only_files(spark, tmp_path):
    contents = dict.fromkeys(
        [f"bare/{STAGING}.csv", f"bare/{OUTPUT}.csv", f"half/{OUTPUT}.csv"],
        "Column Name",
    )
    spec_files = read_spec_folder(spark, write_files(tmp_path / "specs", contents))
    assert spec_lineage.publish_base_lineage(
        spec_files, str(tmp_path / "out")
    ).isEmpty()
    events = read_json_lines(tmp_path / "out/events")
    assert sorted(
        (event["job"]["namespace"], event["outputs"][0]["name"]) for event in events
    ) == [("bare", name) for name in (STAGING, INTERMEDIATE, OUTPUT)]


def test_composite_lineage_warns_about_stages_without_lineage(
    spark, awkward_dir, tmp_path
):
    spec_lineage.publish_composite_lineage(
        read_table(spark, awkward_dir, "spec_rows"), str(tmp_path)
    )
    summary = query_duckdb(awkward_dir, specs_sql.SPEC_STAGE_SUMMARY)
    expected = {
        (row["namespace"], row["stage"], row["warning"])
        for row in summary
        if row["warning"]
    }
    assert {
        tuple(warning.values()) for warning in read_json_lines(tmp_path / "warnings")
    } == expected


@pytest.mark.parametrize(
    "publish",
    [spec_lineage.publish_described_schemas, spec_lineage.publish_wide_schemas],
)
def test_published_schemas_list_returned_fields_in_order(
    spark, awkward_dir, tmp_path, publish
):
    fields = publish(read_table(spark, awkward_dir, "spec_files"), str(tmp_path))
    saved_fields = [
        (
            dataset["namespace"],
            dataset["name"],
            ordinal,
            field.get("name"),
            field["type"],
            field.get("description"),
        )
        for event in read_json_lines(tmp_path / "events")
        for dataset in event["outputs"]
        for ordinal, field in enumerate(dataset["facets"]["schema"]["fields"], start=1)
    ]
    assert_rows_equal(fields.drop("rec_type"), saved_fields)


def test_rejected_files_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    spec_lineage.load_long_specs(
        read_table(spark, awkward_dir, "spec_files"), str(tmp_path)
    )
    statuses = {
        file_id: status
        for file_id, status, *_ in brute_force.spec_file_validation(awkward_dir)
    }
    expected = {
        file_id: statuses[file_id]
        for file_id in brute_force.get_rejected_file_ids(awkward_dir)
    }
    assert {
        file["file_id"]: file["reason"]
        for file in read_json_lines(tmp_path / "rejected_files")
    } == expected
