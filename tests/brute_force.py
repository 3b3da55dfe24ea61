"""Pure-Python reference implementations of the queries that read CSV or JSON, using standard library parsers.

Each takes the tables directory and yields the expected rows as tuples.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from tests.support import read_table_rows

STAGING = "Account-9000-Staging"
INTERMEDIATE = "intermediate-9000-extract"
OUTPUT = "output-extract"
OPTIONAL_HEADERS = ["Data Type", "Rec_type", "Mapping", "Join Condition", "Details"]
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_csv(body: str | None) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO((body or "").removeprefix("\ufeff"), newline="")
        )
        if row
    ]


@dataclass
class CsvFile:
    file_id: int
    namespace: str
    dataset: str
    header: list[str]
    rows: list[list[str | None]]

    def named_rows(self) -> list[tuple[int, dict]]:
        return [
            (row_number, dict(zip(self.header, row)))
            for row_number, row in enumerate(self.rows, start=1)
        ]

    def row(self, index: int) -> list[str | None]:
        return self.rows[index] if index < len(self.rows) else [None] * len(self.header)

    def name_header(self) -> str | None:
        return next(
            (
                column
                for column in ["Column Name", "Column_name"]
                if column in self.header
            ),
            None,
        )


def load_csv_files(
    tables_dir: str, table: str, layout: str | None = None
) -> list[CsvFile]:
    files = []
    for file in read_table_rows(tables_dir, table):
        if file.get("layout") == layout:
            header, *rows = parse_csv(file["body"]) or [[]]
            padded_rows = [
                [cell or None for cell in (row + [""] * len(header))[: len(header)]]
                for row in rows
            ]
            files.append(
                CsvFile(
                    file["file_id"],
                    file["namespace"],
                    file["dataset"],
                    header,
                    padded_rows,
                )
            )
    return files


def pair_staging_and_output_files(
    files: list[CsvFile],
) -> Iterator[tuple[CsvFile, CsvFile]]:
    outputs = {
        file.namespace: file for file in files if file.dataset == OUTPUT and file.header
    }
    for file in files:
        if file.dataset == STAGING and file.header and file.namespace in outputs:
            yield file, outputs[file.namespace]


def normalize_type(text: str | None, default: str | None = None) -> str | None:
    return (text or "").strip().upper() or default


def parse_key_fields(mapping: str | None, condition: str | None) -> list[str]:
    return (
        [item.strip() for item in condition.split(",")]
        if condition and mapping != "Direct Mapping"
        else []
    )


def spec_file_validation(tables_dir: str) -> Iterator[tuple]:
    for file in load_csv_files(tables_dir, "spec_files", "long"):
        invalid_row_numbers = [
            n
            for n, row in file.named_rows()
            if not re.fullmatch(" *[0-9]{1,9} *", row.get("Rec_type", "0") or "")
        ]
        failure_conditions = {
            "no_header": not file.header,
            "no_name_header": not file.name_header(),
            "bad_rec_type": invalid_row_numbers,
            "no_rows": not file.rows,
        }
        status = next(
            (name for name, failed in failure_conditions.items() if failed), "ok"
        )
        missing_headers = [
            column for column in OPTIONAL_HEADERS if column not in file.header
        ]
        yield file.file_id, status, len(file.rows), len(invalid_row_numbers), min(
            invalid_row_numbers, default=None
        ), missing_headers


def get_rejected_file_ids(tables_dir: str) -> set[int]:
    return {
        file_id
        for file_id, status, *_ in spec_file_validation(tables_dir)
        if status not in ("ok", "no_rows")
    }


def read_long_specs(tables_dir: str) -> Iterator[tuple]:
    rejected_ids = get_rejected_file_ids(tables_dir)
    for file in load_csv_files(tables_dir, "spec_files", "long"):
        for row_number, row in (
            file.named_rows() if file.file_id not in rejected_ids else []
        ):
            data_type, rec_type, *rest = map(row.get, OPTIONAL_HEADERS)
            name = row[file.name_header()]
            yield file.namespace, file.dataset, row_number, name, data_type, rec_type and int(
                rec_type
            ), *rest


def described_schema_publish(tables_dir: str) -> Iterator[tuple]:
    for file in load_csv_files(tables_dir, "spec_files", "long"):
        if name_header := file.name_header():
            details = {
                row[name_header]: row.get("Details") or "No description available"
                for _, row in file.named_rows()
            }
            for row_number, row in file.named_rows():
                data_type = normalize_type(
                    row.get("Data Type"), "UNKNOWN (empty field)"
                )
                yield file.namespace, file.dataset, row_number, row[
                    name_header
                ], data_type, details[row[name_header]]


def many_to_one_lineage(tables_dir: str) -> Iterator[tuple]:
    for staging, output in pair_staging_and_output_files(
        [f for f in load_csv_files(tables_dir, "spec_files", "long") if f.name_header()]
    ):
        staging_columns = {
            row[staging.name_header()] for _, row in staging.named_rows()
        }
        rows = [
            (name, row)
            for _, row in output.named_rows()
            if (name := row[output.name_header()])
        ]
        base_columns = {
            name
            for name, row in rows
            if (row.get("Rec_type") or "").strip(" ").lstrip("0") == "9000"
        }
        composite_keys = {
            name: key
            for name, row in rows
            if (key := parse_key_fields(row.get("Mapping"), row.get("Join Condition")))
        }
        yield from (
            (output.namespace, INTERMEDIATE, name, 1, STAGING, name, "IDENTITY")
            for name in base_columns & staging_columns
        )
        yield from (
            (output.namespace, OUTPUT, name, 1, INTERMEDIATE, name, "IDENTITY")
            for name in base_columns - set(composite_keys)
        )
        for name, fields in composite_keys.items():
            for pos, field in enumerate(fields, start=1):
                yield output.namespace, OUTPUT, name, pos, INTERMEDIATE, field, "COMPOSITE_KEY"


def parse_wide_record_types(file: CsvFile) -> list[str | None]:
    matches = [
        file.dataset == OUTPUT and re.fullmatch(" *([0-9]{4}) *", cell or "")
        for cell in file.row(0)
    ]
    return [match[1] if match else None for match in matches]


def wide_spec_typed_schemas(tables_dir: str) -> Iterator[tuple]:
    for file in load_csv_files(tables_dir, "spec_files", "wide"):
        columns = zip(
            file.header,
            parse_wide_record_types(file),
            file.row(1 if file.dataset == OUTPUT else 0),
        )
        for ordinal, (name, record_type, declared_type) in enumerate(columns, start=1):
            data_type = normalize_type(declared_type, "UNKNOWN (empty or not string)")
            yield file.namespace, file.dataset, ordinal, name or None, record_type and int(
                record_type
            ), data_type


def wide_spec_column_lineage(tables_dir: str) -> Iterator[tuple]:
    identity = ("IDENTITY", "Transferred without modification")
    for staging, output in pair_staging_and_output_files(
        load_csv_files(tables_dir, "spec_files", "wide")
    ):
        for name in {
            name
            for name, record_type in zip(output.header, parse_wide_record_types(output))
            if name and record_type == "9000"
        }:
            yield output.namespace, OUTPUT, name, INTERMEDIATE, *identity
            if name in staging.header:
                yield output.namespace, INTERMEDIATE, name, STAGING, *identity


def wide_spec_datasets(tables_dir: str) -> Iterator[tuple]:
    """Yield the dataset lineage of the wide spec files, without job names."""
    files = {
        (f.namespace, f.dataset): f
        for f in load_csv_files(tables_dir, "spec_files", "wide")
        if f.header
    }
    for (namespace, dataset), file in files.items():
        record_types = parse_wide_record_types(file)
        inputs = (
            [f"Account-{dataset[:4]}-Staging"] if dataset.endswith("-transpose") else []
        )
        for record_type in sorted(set(record_types) - {None}):
            inputs.append(f"intermediate-{record_type}-extract")
            source = (
                f"{record_type}-transpose"
                if (namespace, f"{record_type}-transpose") in files
                else f"Account-{record_type}-Staging"
            )
            yield namespace, inputs[-1], [source], [
                name
                for name, column_record_type in zip(file.header, record_types)
                if column_record_type == record_type
            ]
        yield namespace, dataset, inputs, file.header


def infer_type(cells: list[str | None]) -> str:
    if not cells:
        return "object"
    if all(cell and re.fullmatch("[+-]?[0-9]{1,18}", cell) for cell in cells):
        return "int64"
    if all(re.fullmatch(NUMBER, cell) for cell in cells if cell):
        return "float64"
    return (
        "bool"
        if all(cell and cell.lower() in ("true", "false") for cell in cells)
        else "object"
    )


def inferred_schema_lineage(tables_dir: str) -> Iterator[tuple]:
    for pair in pair_staging_and_output_files(load_csv_files(tables_dir, "data_files")):
        for file in pair:
            for index, name in enumerate(file.header):
                yield file.namespace, file.dataset, index + 1, name or None, infer_type(
                    [r[index] for r in file.rows]
                )


def group_specs_by_dataset(tables_dir: str) -> dict[tuple[str, str], list[dict]]:
    specs = defaultdict(list)
    for row in sorted(
        read_table_rows(tables_dir, "spec_rows"), key=lambda row: row["ordinal"]
    ):
        specs[row["namespace"], row["dataset"]].append(row)
    return specs


def staging_files_with_output_rows(
    tables_dir: str,
) -> Iterator[tuple[CsvFile, int, list[dict]]]:
    specs = group_specs_by_dataset(tables_dir)
    for file in load_csv_files(tables_dir, "data_files"):
        if file.dataset.endswith("-Staging"):
            record_type = int(file.dataset.split("-")[1])
            yield file, record_type, [
                r
                for r in specs[file.namespace, OUTPUT]
                if r["rec_type"] == record_type and r["column_name"]
            ]


def apply_direct_mapping(tables_dir: str) -> Iterator[tuple]:
    for file, record_type, spec in staging_files_with_output_rows(tables_dir):
        for name in {
            row["column_name"] for row in spec if row["mapping"] == "Direct Mapping"
        } & set(file.header):
            yield from (
                (file.namespace, record_type, row_number, name, row[name])
                for row_number, row in file.named_rows()
            )


def apply_composite_keys(tables_dir: str) -> Iterator[tuple]:
    for file, record_type, spec in staging_files_with_output_rows(tables_dir):
        composite_keys = {
            row["column_name"]: key
            for row in spec
            if (key := parse_key_fields(row["mapping"], row["join_condition"]))
        }
        for name, fields in composite_keys.items():
            has_all_fields = all(field and field in file.header for field in fields)
            key_values = [
                "|".join(row[f] or "" for f in fields) if has_all_fields else None
                for _, row in file.named_rows()
            ]
            key_counts = Counter(key_values)
            for row_number, value in enumerate(key_values, start=1):
                yield file.namespace, record_type, name, row_number, value, (
                    key_counts[value] if has_all_fields else None
                )


def schema_drift(tables_dir: str) -> Iterator[tuple]:
    specs = group_specs_by_dataset(tables_dir)
    for file in load_csv_files(tables_dir, "data_files"):
        declared_ordinals = {
            row["column_name"]: row["ordinal"]
            for row in reversed(specs[file.namespace, file.dataset])
        }
        for name in (
            {*declared_ordinals, *file.header} - {"", None}
            if declared_ordinals and file.header
            else []
        ):
            position = file.header.index(name) + 1 if name in file.header else None
            status = (
                "missing"
                if not position
                else "present" if name in declared_ordinals else "undeclared"
            )
            yield file.namespace, file.dataset, name, declared_ordinals.get(
                name
            ), position, status


def is_iso_date(cell: str) -> bool:
    try:
        return date.fromisoformat(cell).isoformat() == cell
    except ValueError:
        return False


def get_type_rule(declared_type: str) -> Any:
    if declared_type in ("INT", "INTEGER", "BIGINT", "SMALLINT"):
        return re.compile("[+-]?[0-9]+").fullmatch
    if declared_type.startswith(("DECIMAL", "NUMERIC", "NUMBER")):
        return re.compile(r"[+-]?[0-9]+(\.[0-9]+)?").fullmatch
    if declared_type == "DATE":
        return is_iso_date
    if "CHAR" in declared_type and (
        length_match := re.search(r"\(([0-9]{1,9})\)\Z", declared_type)
    ):
        return lambda cell: len(cell) <= int(length_match[1])
    return None


def declared_type_check(tables_dir: str) -> Iterator[tuple]:
    specs = group_specs_by_dataset(tables_dir)
    for file in load_csv_files(tables_dir, "data_files"):
        types = {
            row["column_name"]: normalize_type(row["data_type"], "")
            for row in specs[file.namespace, file.dataset]
        }
        rows = file.named_rows()
        for name in set(file.header) - {""}:
            if is_valid := get_type_rule(types.get(name, "")):
                cells = {row_number: row[name] for row_number, row in rows if row[name]}
                invalid_row_numbers = [
                    row_number
                    for row_number, cell in cells.items()
                    if not is_valid(cell)
                ]
                yield file.namespace, file.dataset, name, types[name], len(cells), len(
                    invalid_row_numbers
                ), min(invalid_row_numbers, default=None)


def get_transferred_rows(source: CsvFile, common_columns: list[str]) -> list[list[str]]:
    def passes_value_filter(row: dict) -> bool:
        cell = (row["value"] or "").strip(" ")
        return bool(re.fullmatch(NUMBER, cell)) and Decimal(cell) > 10

    rows = [
        row
        for _, row in source.named_rows()
        if common_columns
        and ("value" not in common_columns or passes_value_filter(row))
    ]
    return [[row[name] or "" for name in common_columns] for row in rows]


def file_pair_transfer(tables_dir: str) -> Iterator[tuple]:
    for source, target in pair_staging_and_output_files(
        load_csv_files(tables_dir, "data_files")
    ):
        source_columns, target_columns = (
            [name for name in dict.fromkeys(file.header) if name]
            for file in (source, target)
        )
        common_columns = [name for name in source_columns if name in target_columns]
        unmatched_columns = (
            [name for name in names if name not in common_columns]
            for names in (source_columns, target_columns)
        )
        row_counts = len(source.rows), len(get_transferred_rows(source, common_columns))
        yield source.namespace, common_columns, *unmatched_columns, "value" in common_columns, *row_counts


def union_staging_files(tables_dir: str) -> Iterator[tuple]:
    files = [
        file
        for file in load_csv_files(tables_dir, "data_files")
        if file.dataset.endswith("-Staging")
    ]
    for file in files:
        columns = sorted(
            {
                name
                for other in files
                if other.namespace == file.namespace
                for name in other.header
                if name
            }
        )
        for row_number, row in file.named_rows():
            yield file.namespace, file.dataset, row_number, len(columns), [
                row.get(name) for name in columns
            ]


def file_preview(tables_dir: str) -> Iterator[tuple]:
    for file in load_csv_files(tables_dir, "data_files"):
        yield from (
            (file.file_id, row_number, file.header, row)
            for row_number, row in enumerate(file.rows[:5], start=1)
        )


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested(value: Any, *keys: str) -> Any:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_document_columns(doc: dict) -> dict[str, list[tuple]]:
    """Map each key in a schema document to its columns, as ``(ordinal, name, type)`` tuples."""
    members = parse_json_object(doc["body"]) or {}
    columns_by_key = {
        key: value if doc["slot"] == 3 else get_nested(value, "columns")
        for key, value in members.items()
    }
    return {
        key: [
            (ordinal, get_nested(column, "name"), get_nested(column, "type"))
            for ordinal, column in enumerate(columns or [], 1)
        ]
        for key, columns in columns_by_key.items()
    }


def schema_flatten_export(tables_dir: str) -> Iterator[tuple]:
    for doc in read_table_rows(tables_dir, "schema_docs"):
        for key, columns in (
            parse_document_columns(doc).items() if doc["slot"] != 3 else []
        ):
            yield from ((doc["doc_id"], key, *column) for column in columns)


def collect_key_occurrences(tables_dir: str) -> dict[str, dict[str, list[tuple]]]:
    """Return ``(slot, columns)`` for each document containing a key, grouped by namespace and key."""
    occurrences = defaultdict(lambda: defaultdict(list))
    for doc in sorted(
        read_table_rows(tables_dir, "schema_docs"), key=lambda doc: doc["slot"]
    ):
        for key, columns in parse_document_columns(doc).items():
            occurrences[doc["namespace"]][key].append((doc["slot"], columns))
    return occurrences


def schema_docs_merge(tables_dir: str) -> Iterator[tuple]:
    for namespace, occurrences_by_key in collect_key_occurrences(tables_dir).items():
        for key, (*overridden, (slot, columns)) in occurrences_by_key.items():
            yield from (
                (namespace, key, *column, slot, len(overridden)) for column in columns
            )


def json_schema_lineage(tables_dir: str) -> Iterator[tuple]:
    headers = {
        file.namespace: file.header
        for file in load_csv_files(tables_dir, "data_files")
        if file.dataset == OUTPUT
    }
    for namespace, occurrences_by_key in collect_key_occurrences(tables_dir).items():
        for key, occurrences in occurrences_by_key.items():
            yield namespace, f"Extract-{key}", "json-source", key, [], [
                name for _, name, _ in occurrences[-1][1]
            ]
        if headers.get(namespace):
            yield namespace, "Transform-to-Output", "transform-to-output", OUTPUT, list(
                occurrences_by_key
            ), headers[namespace]


def parse_instant(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text[:-1])
    except ValueError:
        return None


def load_event_bundles(tables_dir: str) -> Iterator[tuple]:
    records_by_event_id = defaultdict(list)
    for bundle in read_table_rows(tables_dir, "event_bundles"):
        for label, event in (parse_json_object(bundle["body"]) or {}).items():
            event_type = get_nested(event, "eventType")
            event_time = parse_instant(get_nested(event, "eventTime"))
            job = get_nested(event, "job", "namespace"), get_nested(
                event, "job", "name"
            )
            if get_nested(event, "id") and event_type and event_time and all(job):
                dataset_counts = len(event.get("inputs") or []), len(
                    event.get("outputs") or []
                )
                details = (
                    event_type,
                    event_time,
                    event.get("producer"),
                    *job,
                    get_nested(event, "run", "runId"),
                    *dataset_counts,
                )
                records_by_event_id[event["id"]].append(
                    (bundle["saved_at"], bundle["bundle_id"], label, *details)
                )
    for event_id, records in records_by_event_id.items():
        yield event_id, *max(records)[1:], len(records)


def read_topic_payloads(
    tables_dir: str, topic: str
) -> dict[tuple[int, int], dict | None]:
    messages = [
        message
        for message in read_table_rows(tables_dir, "topic_messages")
        if message["topic"] == topic
    ]
    return {
        (message["partition_no"], message["offset_no"]): parse_json_object(
            message["payload"]
        )
        for message in messages
    }


def stream_ingest_samples(tables_dir: str) -> Iterator[tuple]:
    for partition_offset, sample in read_topic_payloads(
        tables_dir, "broker-samples"
    ).items():
        metric, millis, value = (
            get_nested(sample, name) for name in ["metric", "ts", "value"]
        )
        has_valid_types = (
            type(metric) is str and type(millis) is int and type(value) in (int, float)
        )
        if has_valid_types and metric and 0 <= millis <= 4102444800000:
            labels = [
                get_nested(sample, "labels", name)
                for name in ["cluster", "instance", "job", "name", "topic"]
            ]
            ts = datetime(1970, 1, 1) + timedelta(milliseconds=millis)
            yield *partition_offset, ts, metric, *(
                label if type(label) is str else "" for label in labels
            ), float(value)


def extract_document_edges(event: dict) -> Iterator[tuple]:
    """Yield the input column, output column and lineage entry for each edge in a JSON event."""
    for output in event.get("outputs") or []:
        for field, entry in (
            get_nested(output, "facets", "columnLineage", "fields") or {}
        ).items():
            for source in get_nested(entry, "inputFields") or []:
                input_column = tuple(
                    get_nested(source, name) for name in ["namespace", "name", "field"]
                )
                yield input_column, (
                    output.get("namespace"),
                    output.get("name"),
                    field,
                ), entry


def stream_lineage_edges(tables_dir: str) -> set[tuple]:
    events = read_topic_payloads(tables_dir, "lineage-events").values()
    return {
        (
            event["id"],
            *source,
            *target,
            (
                "UNKNOWN"
                if (transformation_type := entry.get("transformationType")) is None
                else transformation_type
            ),
        )
        for event in events
        if get_nested(event, "eventType") == "COMPLETE" and event.get("id")
        for source, target, entry in extract_document_edges(event)
        if None not in source + target
    }


def build_event_document(event: dict) -> dict:
    """Convert a ``lineage_events`` row to its JSON representation, omitting writer-specific fields."""

    def build_dataset_document(dataset: dict) -> dict:
        facets = {}
        if dataset["fields"] is not None:
            facets["schema"] = {"fields": dataset["fields"]}
        if dataset["column_lineage"] is not None:
            fields = {
                entry["field"]: {
                    "inputFields": entry["input_fields"],
                    "transformationDescription": entry["transformation_description"],
                    "transformationType": entry["transformation_type"],
                }
                for entry in dataset["column_lineage"]
                if get_nested(entry, "field") is not None
            }
            facets["columnLineage"] = {"fields": fields}
        return {
            "namespace": dataset["namespace"],
            "name": dataset["name"],
            "facets": facets,
        }

    return {
        "eventType": event["event_type"],
        "eventTime": event["event_time"].isoformat(timespec="microseconds") + "Z",
        "producer": event["producer"],
        "id": event["event_id"],
        "job": {"namespace": event["job_namespace"], "name": event["job_name"]},
        "run": {"runId": event["run_id"]},
        **{
            direction: [
                item and build_dataset_document(item) for item in event[direction] or []
            ]
            for direction in ["inputs", "outputs"]
        },
    }
