"""Compute a cell-level diff of two large tables without a full join.

Keys are hashed and grouped into ranges by hash prefix. A range's digest is the XOR of its row hashes from both tables,
so equal rows cancel out in any order. Digests are partially aggregated within each task, and only they are shuffled.
Mismatched ranges are subdivided, as in a Merkle tree, and only the rows in mismatched leaf ranges are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from feedtrace.functions.arrays import make_struct
from feedtrace.functions.text import column_named
from feedtrace.workspace import Snapshot

# Maximum number of mismatched ranges (eight bytes each) to broadcast. Above this, the previous level is joined.
_MOST_RANGES = 2**20
# Stop subdividing once ranges average at most this many rows, as another scan isn't worth the cost.
_ROWS_PER_LEAF = 16


def _hash_values(values: Sequence[Column], seed: int) -> Column:
    """Hash the values as JSON, because Spark's hash functions skip nulls and ignore array boundaries."""
    options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return xxhash64(lit(seed), to_json(struct(*values), options))


def suspect_rows(rows: DataFrame, level_bits: int) -> DataFrame:
    """Filter the ``key, cells, is_source`` rows to the hash ranges in which source and target differ."""
    key_hash, candidates = xxhash64("key"), rows
    digests = [
        bit_xor(_hash_values([col("key"), col("cells")], seed)) for seed in range(2)
    ]
    has_mismatch = (
        (digests[0] != 0)
        | (digests[1] != 0)
        | (2 * count_if("is_source") != count("*"))
    )
    for bits in range(level_bits, 65, level_bits):
        hash_prefix = shiftright(key_hash, 64 - bits)
        range_stats = candidates.groupBy(hash_prefix.alias("range")).agg(
            count("*").alias("size"), has_mismatch.alias("differs")
        )
        ranges = Snapshot(range_stats.filter("differs"), size=zeroifnull(F.sum("size")))
        if ranges.count > _MOST_RANGES:
            break
        candidates = rows.join(
            broadcast(ranges.rows.select("range")), hash_prefix == col("range"), "semi"
        )
        if ranges.totals["size"] <= _ROWS_PER_LEAF * ranges.count:
            break
    return candidates


def diff_tables(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    level_bits: int = 16,
) -> DataFrame:
    """Return one row per differing cell: its ``keys``, ``column_name``, ``difference`` type and both values as strings.

    Each table must have one row per key, and is scanned once per level of ``level_bits``. A key in both tables yields
    its ``changed`` cells; a key in only one yields all its cells, as ``source_only`` or ``target_only``. Comparisons
    are null-safe, including on keys. Columns of different types are coerced to the wider type. A difference is missed
    only if 128-bit digests collide.
    """

    def pack_rows(df: DataFrame, is_source: bool) -> DataFrame:
        key, cells = (struct(*map(column_named, names)) for names in (keys, columns))
        return df.select(
            key.alias("key"), cells.alias("cells"), lit(is_source).alias("is_source")
        )

    candidates = suspect_rows(
        pack_rows(source, True).union(pack_rows(target, False)), level_bits
    )
    pairs = candidates.groupBy("key").agg(
        expr("first(cells) FILTER (WHERE is_source) AS before"),
        expr("first(cells) FILTER (WHERE NOT is_source) AS after"),
    )
    before, after = col("before"), col("after")

    def diff_column(name: str) -> Column:
        unmatched_status = when(after.isNull(), "source_only").when(
            before.isNull(), "target_only"
        )
        return make_struct(
            column_name=lit(name),
            difference=unmatched_status.when(
                ~before[name].eqNullSafe(after[name]), "changed"
            ),
            source_value=before[name].cast("string"),
            target_value=after[name].cast("string"),
        )

    diffs = pairs.select(
        "key", explode(array(*map(diff_column, columns))).alias("finding")
    )
    return diffs.filter("finding.difference IS NOT NULL").select("key.*", "finding.*")
