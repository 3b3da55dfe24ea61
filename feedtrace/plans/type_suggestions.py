"""Job that trains a model to predict type families from column names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from feedtrace.operators.type_suggestions import (
    accuracy,
    label_columns,
    predict,
    train_type_model,
)
from feedtrace.sinks.files import write_json, write_parquet
from feedtrace.workspace import Snapshot

log = logging.getLogger(__name__)


def suggest_types(spec: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``suggestions`` for untyped and held-out columns. The holdout score is written to ``accuracy``."""
    with Snapshot(label_columns(spec)) as columns:
        predictions = predict(
            columns.filter("not is_training").drop("is_training"),
            train_type_model(columns.filter("is_training")),
        )
        suggestions = write_parquet(predictions, f"{output_dir}/suggestions")
    metrics = write_json(accuracy(suggestions), f"{output_dir}/accuracy").first()
    log.info("Accuracy on %d held-out columns: %s", metrics.held_out, metrics.accuracy)
    return suggestions
