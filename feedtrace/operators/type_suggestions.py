"""Suggest type families from column names, for columns with no declared type.

The model is a back-off lookup table. It maps each column name feature to the most frequent family among training
columns with that feature, and predicts from a name's most specific feature that was seen in training. The table
grows with the vocabulary, so it is kept as a DataFrame and applied with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    right,
    struct,
    substring_index,
    upper,
    when,
)

from feedtrace.functions.data_types import normalise_type, type_family
from feedtrace.operators.skew import lookup_join
from feedtrace.operators.spec_model import named_rows

OTHER_FAMILY = "OTHER"

# Every fifth column of a spec is held out from training to evaluate the model.
HOLDOUT_MODULUS = 5


def _extract_name_features(column_name: Column) -> Column:
    """Explode a column name into one row per feature, most specific first.

    The features are the last underscore-delimited token as written, the last run of letters, its three- and
    two-letter suffixes (for names without separators) and an empty fallback feature shared by all names.
    """
    last_letters = regexp_extract(
        upper(column_name), r"(?<![A-Z])([A-Z]++)[^A-Z]*+\z", 1
    )
    suffixes = [right(last_letters, lit(length)) for length in (3, 2)]
    return posexplode(
        array(substring_index(column_name, "_", -1), last_letters, *suffixes, lit(""))
    ).alias("rank", "clue")


def label_columns(spec: DataFrame) -> DataFrame:
    """Label the distinct named spec rows with ``declared_family`` (null if the type is blank) and ``is_training``."""
    normalised_type = col("normal")
    return (
        named_rows(spec)
        .select(
            "namespace",
            "dataset",
            "ordinal",
            "column_name",
            normalise_type(col("data_type")).alias("normal"),
        )
        .distinct()
        .withColumns(
            {
                "declared_family": when(
                    normalised_type.isNotNull(),
                    coalesce(type_family(normalised_type), lit(OTHER_FAMILY)),
                ),
                "is_training": normalised_type.isNotNull()
                & (col("ordinal") % HOLDOUT_MODULUS != 0),
            }
        )
        .drop("normal")
    )


def train_type_model(training_df: DataFrame) -> DataFrame:
    """Compute the most frequent ``family`` for each ``rank`` and ``clue`` (feature), breaking ties alphabetically."""
    return (
        training_df.groupBy("column_name", "declared_family")
        .count()
        .select("declared_family", "count", _extract_name_features(col("column_name")))
        .groupBy("rank", "clue", "declared_family")
        .agg(F.sum("count").alias("count"))
        .groupBy("rank", "clue")
        .agg(
            min_by("declared_family", struct(-col("count"), "declared_family")).alias(
                "family"
            )
        )
    )


def predict(columns_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_family``. It depends only on ``column_name``, so each distinct name is looked up once."""
    features = (
        columns_df.select("column_name")
        .distinct()
        .select("column_name", _extract_name_features(col("column_name")))
    )
    matched_features = lookup_join(features, model, ["rank", "clue"])
    predictions = matched_features.groupBy("column_name").agg(
        min_by("family", "rank").alias("predicted_family")
    )
    return lookup_join(columns_df, predictions, ["column_name"], "left").select(
        *columns_df.columns, "predicted_family"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of ``held_out`` columns and the fraction predicted correctly."""
    is_correct = col("declared_family").eqNullSafe(col("predicted_family"))
    holdout_df = predictions.dropna(subset="declared_family")
    return holdout_df.agg(
        count("*").alias("held_out"), avg(is_correct.cast("int")).alias("accuracy")
    )
