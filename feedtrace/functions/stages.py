"""Dataset names for each pipeline stage of a record type: staging, transpose (optional), intermediate, output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, when

# The record type that the other record types are joined to.
BASE_RECORD_TYPE = "9000"

# Dataset name templates; {} is the placeholder for the record type.
STAGING = "Account-{}-Staging"
TRANSPOSE = "{}-transpose"
INTERMEDIATE = "intermediate-{}-extract"
OUTPUT = "output-extract"

BASE_STAGING = STAGING.format(BASE_RECORD_TYPE)
BASE_INTERMEDIATE = INTERMEDIATE.format(BASE_RECORD_TYPE)
STAGES = {
    "staging": STAGING,
    "transpose": TRANSPOSE,
    "intermediate": INTERMEDIATE,
    "output": OUTPUT,
}


def format_stage_name(template: str, record_type: Column) -> Column:
    """Substitute the record type into a template such as :data:`STAGING`; null if the record type is null."""
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), record_type.cast("string"), lit(suffix))


def is_stage(dataset: Column, template: str) -> Column:
    return dataset.like(template.format("%"))


def stage_of(dataset: Column) -> Column:
    """Return the :data:`STAGES` key whose template matches the dataset name, or null if none does."""
    return coalesce(
        *(
            when(is_stage(dataset, template), stage)
            for stage, template in STAGES.items()
        )
    )


def record_type_of(dataset: Column) -> Column:
    """Extract the record type from a dataset name as a string; null for the output dataset."""

    def extract_record_type(template: str) -> Column:
        prefix_length, suffix_length = map(len, template.split("{}"))
        record_type = dataset.substr(
            lit(prefix_length + 1), length(dataset) - (prefix_length + suffix_length)
        )
        return when(is_stage(dataset, template), record_type)

    return coalesce(*map(extract_record_type, [STAGING, TRANSPOSE, INTERMEDIATE]))
