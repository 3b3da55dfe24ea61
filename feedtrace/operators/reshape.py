"""Pivot rows into columns by code, and unpivot columns back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when


def transpose(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    column_codes: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with the maximum ``value_col`` per code. ``column_codes`` maps column names to codes.

    ``record_count`` counts the key's rows, and ``other_records`` those matching none of the codes. The codes are known
    up front, so this is a single aggregation, without the extra pass that ``pivot`` makes to discover them.
    """
    is_known_code = col(code_col).isin(*column_codes.values()).eqNullSafe(True)
    return df.groupBy(*keys).agg(
        *(
            F.max(when(col(code_col) == code, col(value_col))).alias(name)
            for name, code in column_codes.items()
        ),
        count("*").alias("record_count"),
        count_if(~is_known_code).alias("other_records"),
    )


def untranspose(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, with the keys, ``column_name`` and ``cell`` as a string."""
    string_cols = [col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(keys), string_cols, "column_name", "cell").dropna(
        subset="cell"
    )
