"""Tests for the output of jobs that process data files and schema documents."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

import pytest

from feedtrace.plans import data_lineage, run_log, transfers
from feedtrace.queries import files as file_queries
from feedtrace.sources.tables import read_table
from tests import brute_force
from tests.brute_force import OUTPUT, STAGING
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    read_json_lines,
    read_table_rows,
    write_files,
)


def get_field_types(dataset: dict) -> list[tuple]:
    return [
        (field.get("name"), field.get("type"))
        for field in dataset["facets"]["schema"]["fields"]
    ]


def run_transfer(spark, folder: Path, source_csv: str, target_csv: str):
    input_dir = write_files(
        folder / "in", {"source.csv": source_csv, "target.csv": target_csv}
    )
    return transfers.transfer_csv_files(
        spark, f"{input_dir}/source.csv", f"{input_dir}/target.csv", str(folder / "out")
    )


def test_transfer_selects_common_columns_and_applies_value_filter(spark, tmp_path):
    source_csv = (
        'a.b,own,value,q`r\n"x\ny",1,11, pad \nlow,2,9,\nedge,3,10,\nnone,4,,\n'
    )
    result_df = run_transfer(
        spark, tmp_path, source_csv, "q`r,value,OWN,a.b\nz,0.5,1,z\n"
    )
    assert_rows_equal(result_df, [{"a.b": "x\ny", "value": 11, "q`r": " pad "}])
    assert read_json_lines(tmp_path / "out/columns") == [
        {
            "common": ["a.b", "value", "q`r"],
            "input_only": ["own"],
            "output_only": ["OWN"],
        }
    ]
    (event,) = read_json_lines(tmp_path / "out/events")
    assert get_field_types(event["inputs"][0]) == [
        ("a.b", "string"),
        ("own", "int"),
        ("value", "int"),
        ("q`r", "string"),
    ]
    assert get_field_types(event["outputs"][0])[1] == ("value", "double")
    assert (tmp_path / "in/source.csv").read_text() == source_csv


def test_filter_applies_only_if_value_is_common_column(spark, tmp_path):
    assert_rows_equal(
        run_transfer(spark, tmp_path, "id,value\n1,5\n2,50\n", "id\n"), [(1,), (2,)]
    )
    assert_rows_equal(
        run_transfer(spark, tmp_path, "id,value\n1,n/a\n2,50\n3,9\n", "value\n"),
        [("50",)],
    )


def test_transfer_writes_no_data_without_common_columns(spark, tmp_path):
    assert run_transfer(spark, tmp_path, "a\n1\n", "b\n2\n") is None
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "columns",
        "events",
    ]


def test_transfer_rejects_output_path_overlapping_input(spark, tmp_path):
    write_files(tmp_path, {"source.csv": "a\n1\n", "out/data/old.csv": "a\n2\n"})
    with pytest.raises(ValueError, match="overlaps"):
        transfers.transfer_csv_files(
            spark,
            f"{tmp_path}/source.csv",
            f"{tmp_path}/out/data",
            f"file:{tmp_path}/out/",
        )
    assert (tmp_path / "out/data/old.csv").exists()


def test_transfer_query_writes_each_pair_as_csv_with_own_header(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_queries, "new_folder", lambda *_: str(tmp_path))
    file_queries.file_pair_transfer(spark, awkward_dir)
    file_contents = [
        (
            unquote(path.parent.name.removeprefix("namespace=")),
            path.read_bytes().decode(),
        )
        for path in tmp_path.glob("files/*/part-*")
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "pairs"))
        .select("namespace", "body")
        .dropna(),
        file_contents,
    )
    actual = [
        (namespace, brute_force.parse_csv(text)) for namespace, text in file_contents
    ]
    common_columns = {
        namespace: columns
        for namespace, columns, *_ in brute_force.file_pair_transfer(awkward_dir)
        if columns
    }
    expected = [
        (
            file.namespace,
            [
                common_columns[file.namespace],
                *brute_force.get_transferred_rows(file, common_columns[file.namespace]),
            ],
        )
        for file in brute_force.load_csv_files(awkward_dir, "data_files")
        if file.dataset == STAGING and file.namespace in common_columns
    ]
    assert sorted(actual) == sorted(expected)


def test_mapped_cells_are_partitioned_by_record_type(spark, awkward_dir, tmp_path):
    files_df, spec_df = (
        read_table(spark, awkward_dir, name) for name in ["data_files", "spec_rows"]
    )
    transfers.map_direct_columns(files_df, spec_df, str(tmp_path))
    assert {path.name for path in tmp_path.glob("mapped/*/")} == {
        f"rec_type={rec_type}" for rec_type in (9000, 9004, 9005)
    }


def test_applies_mapping_spec_to_typed_table(spark, tmp_path):
    rows = [
        (STAGING, "a.b", None, None, None),
        (STAGING, "gone", None, None, None),
        (OUTPUT, "key", 9000, None, "id, a.b"),
        (OUTPUT, "id", 9000, "Direct Mapping", "ignored"),
        (OUTPUT, "gone", 9000, "Direct Mapping", None),
        (OUTPUT, "a.b", 9004, "Direct Mapping", None),
        (OUTPUT, "broken", 9000, "Key", "id,ID"),
    ]
    column_names = ["dataset", "column_name", "rec_type", "mapping", "join_condition"]
    spec_rows = [
        {"namespace": "n", "ordinal": index, **dict(zip(column_names, row))}
        for index, row in enumerate(rows)
    ]
    spec_df = create_df(spark, "spec_rows", spec_rows * 2)
    staging_df = spark.createDataFrame([(1, "x"), (2, None)], "id int, `a.b` string")
    mapped_df = transfers.map_staging_table(
        staging_df, spec_df, "n", 9000, str(tmp_path)
    )
    assert_rows_equal(
        mapped_df,
        [
            {"key": "1|x", "id": 1, "broken": None},
            {"key": "2|", "id": 2, "broken": None},
        ],
    )
    schema_drift = {
        row["column_name"]: row["status"] for row in read_json_lines(tmp_path / "drift")
    }
    assert schema_drift == {"gone": "missing", "id": "undeclared"}
    with pytest.raises(ValueError, match="maps no column"):
        transfers.map_staging_table(staging_df, spec_df, "other", 9000, str(tmp_path))


def test_inferred_schemas_are_saved_as_one_bundle_per_namespace(
    spark, awkward_dir, tmp_path
):
    columns_df = data_lineage.publish_inferred_schemas(
        read_table(spark, awkward_dir, "data_files"), str(tmp_path)
    )
    saved_columns = []
    for bundle in read_json_lines(tmp_path / "bundles"):
        assert list(bundle) == ["input_lineage", "output_lineage"]
        assert bundle["input_lineage"]["inputs"] == []
        assert bundle["output_lineage"]["inputs"] == bundle["input_lineage"]["outputs"]
        for (dataset,) in (event["outputs"] for event in bundle.values()):
            indexed_fields = enumerate(get_field_types(dataset), start=1)
            saved_columns += [
                (dataset["namespace"], dataset["name"], ordinal, *field)
                for ordinal, field in indexed_fields
            ]
    assert_rows_equal(columns_df, saved_columns)


def test_document_lineage_includes_types_and_reports_malformed_documents(
    spark, awkward_dir, tmp_path
):
    docs_df, files_df = (
        read_table(spark, awkward_dir, name) for name in ["schema_docs", "data_files"]
    )
    data_lineage.publish_document_lineage(docs_df, files_df, str(tmp_path))
    key_occurrences = brute_force.collect_key_occurrences(awkward_dir)
    parsed_files = brute_force.load_csv_files(awkward_dir, "data_files")
    output_files = {
        file.namespace: file for file in parsed_files if file.dataset == OUTPUT
    }
    for event in read_json_lines(tmp_path / "events"):
        (dataset,) = event["outputs"]
        if event["producer"] == "json-source":
            _, columns = key_occurrences[dataset["namespace"]][dataset["name"]][-1]
            expected = [column[1:] for column in columns]
        else:
            file = output_files[dataset["namespace"]]
            expected = [
                (name, brute_force.infer_type([r[i] for r in file.rows]))
                for i, name in enumerate(file.header)
            ]
        assert (event["eventType"], get_field_types(dataset)) == ("COMPLETE", expected)
    malformed_docs = [
        doc
        for doc in read_table_rows(awkward_dir, "schema_docs")
        if brute_force.parse_json_object(doc["body"]) is None
    ]
    assert {
        doc["doc_id"] for doc in read_json_lines(tmp_path / "unreadable_documents")
    } == {d["doc_id"] for d in malformed_docs}


def test_schema_export_rerun_overwrites_both_outputs(spark, awkward_dir, tmp_path):
    docs_df = read_table(spark, awkward_dir, "schema_docs")
    data_lineage.export_flat_schemas(docs_df, str(tmp_path))
    exported_df = data_lineage.export_flat_schemas(
        docs_df.filter("slot = 2"), str(tmp_path)
    )
    assert (
        0
        < exported_df.count()
        < len(list(brute_force.schema_flatten_export(awkward_dir)))
    )
    assert (
        len(read_json_lines(tmp_path / "intermediate"))
        == len(read_json_lines(tmp_path / "final"))
        == exported_df.count()
    )


def test_run_log_inputs_include_only_scanned_columns(spark, awkward_dir, tmp_path):
    docs_df = read_table(spark, awkward_dir, "schema_docs")
    accessed_columns = collect_rows(
        data_lineage.trace_flat_schema_export(docs_df, str(tmp_path))
    )
    events = read_json_lines(tmp_path / "run_log")
    flat_columns = ["doc_id", "dataset_name", "ordinal", "column_name", "column_type"]
    logged_datasets = [
        (Path(dataset["name"]).name, [name for name, _ in get_field_types(dataset)])
        for event in events
        for dataset in event["inputs"] + event["outputs"]
    ]
    assert logged_datasets == [
        ("schema_docs.parquet", ["doc_id", "slot", "body"]),
        ("intermediate", flat_columns),
        ("intermediate", flat_columns),
        ("final", flat_columns),
    ]
    assert [row["column_name"] for row in accessed_columns] == [
        name for _, names in logged_datasets for name in names
    ]
    assert {row["rows_written"] for row in accessed_columns} == {
        len(list(brute_force.schema_flatten_export(awkward_dir)))
    }
    parent_run_ids = {
        event["run"]["facets"]["parent"]["run"]["runId"] for event in events
    }
    assert parent_run_ids == {row["parent_run_id"] for row in accessed_columns}
    assert len({event["run"]["runId"] for event in events} | parent_run_ids) == 3


def test_run_log_reports_non_file_sources(spark):
    assert [
        (name, schema.names)
        for name, schema in run_log.iter_scanned_sources(spark.range(3))
    ] == [("unlocated:Range", ["id"])]
