"""Convert lineage events between the ``lineage_events`` columns and the JSON format used by lineage servers."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_entries,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from feedtrace.functions.arrays import bind, last_per_key, make_struct
from feedtrace.functions.json_text import parse_json
from feedtrace.functions.times import iso_instant, parse_iso_instant
from feedtrace.schemas import INPUT_FIELDS, SCHEMA_FIELDS

FACET_SCHEMA_URL = "urn:feedtrace:facet:{}"

_LINEAGE_ENTRY_SCHEMA = f"struct<inputFields: {INPUT_FIELDS}, transformationDescription: string, transformationType: string>"
_FACETS_SCHEMA = f"struct<schema: struct<fields: {SCHEMA_FIELDS}>, columnLineage: struct<fields: map<string, {_LINEAGE_ENTRY_SCHEMA}>>>"
_DATASETS_SCHEMA = (
    f"array<struct<namespace: string, name: string, facets: {_FACETS_SCHEMA}>>"
)
_EVENT_SCHEMA = (
    "eventType string, eventTime string, producer string, id string, job struct<namespace: string, name: string>,"
    f" run struct<runId: string>, inputs {_DATASETS_SCHEMA}, outputs {_DATASETS_SCHEMA}"
)


def _build_facet(facet_name: str, source: Column, fields: Column) -> Column:
    facet = make_struct(
        _producer=col("producer"),
        _schemaURL=lit(FACET_SCHEMA_URL.format(facet_name)),
        fields=fields,
    )
    return when(source.isNotNull(), facet)


def _serialise_lineage_entry(entry: Column) -> Column:
    details = make_struct(
        inputFields=entry["input_fields"],
        transformationDescription=entry["transformation_description"],
        transformationType=entry["transformation_type"],
    )
    return struct(entry["field"], details)


def _serialise_dataset(dataset: Column) -> Column:
    fields = dataset["fields"]
    lineage = dataset["column_lineage"]
    lineage_by_field = map_from_entries(
        transform(last_per_key(lineage, "field"), _serialise_lineage_entry)
    )
    facets = make_struct(
        schema=_build_facet("schema", fields, fields),
        columnLineage=_build_facet("columnLineage", lineage, lineage_by_field),
    )
    return when(
        dataset.isNotNull(),
        make_struct(
            namespace=dataset["namespace"], name=dataset["name"], facets=facets
        ),
    )


@cache
def _serialise_datasets(side: str) -> Column:
    return coalesce(transform(side, _serialise_dataset), array())


def event_json(run_facets: Column | None = None) -> Column:
    """Serialise the current row's event as one line of JSON, attaching ``run_facets`` to its run if given.

    Column lineage becomes an object keyed by field, so entries with a null field are dropped and only the last
    entry for each field is kept.
    """
    return to_json(
        make_struct(
            eventType=col("event_type"),
            eventTime=iso_instant(col("event_time")),
            producer=col("producer"),
            id=col("event_id"),
            job=make_struct(namespace=col("job_namespace"), name=col("job_name")),
            run=make_struct(runId=col("run_id"), facets=lit(run_facets)),
            inputs=_serialise_datasets("inputs"),
            outputs=_serialise_datasets("outputs"),
        )
    )


def _parse_lineage_entry(member: Column) -> Column:
    details = member["value"]
    return make_struct(
        field=member["key"],
        input_fields=details["inputFields"],
        transformation_type=details["transformationType"],
        transformation_description=details["transformationDescription"],
    )


def _parse_dataset(document: Column) -> Column:
    facets = document["facets"]
    dataset = make_struct(
        namespace=document["namespace"],
        name=document["name"],
        fields=facets["schema"]["fields"],
        column_lineage=transform(
            map_entries(facets["columnLineage"]["fields"]), _parse_lineage_entry
        ),
    )
    return when(document.isNotNull(), dataset)


@cache
def parse_event(column: str) -> Column:
    """Parse a JSON column into a ``lineage_events`` struct. Missing fields and invalid timestamps become null."""

    def to_event_struct(event: Column) -> Column:
        return make_struct(
            event_id=event["id"],
            event_type=event["eventType"],
            event_time=parse_iso_instant(event["eventTime"]),
            producer=event["producer"],
            job_namespace=event["job"]["namespace"],
            job_name=event["job"]["name"],
            run_id=event["run"]["runId"],
            inputs=transform(event["inputs"], _parse_dataset),
            outputs=transform(event["outputs"], _parse_dataset),
        )

    return bind(parse_json(col(column), _EVENT_SCHEMA), to_event_struct)
