"""Per-file key summaries for data skipping, so that a load only opens files that may contain its keys.

Files are sorted by key hash. A summary has one row per block of 1,024 hashes in a file, with the block's min/max hash
and a 4 KiB Bloom filter. A lookup key is joined to the blocks whose range contains its hash (about one per load) and
then tested against their Bloom filters. The false positive rate is six in a million, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    collect_set,
    dense_rank,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
)

from feedtrace.operators.skew import lookup_join

_SUMMARY_SCHEMA = "file string, low bigint, high bigint, bitmap binary"
_KEYS_PER_RUN = 1024
# Spark's bitmap size in bits, and the number of Bloom filter bits set per key.
_BITMAP_BITS, _BITS_PER_KEY = 32768, 8
_BIT_POSITION_EXPRS = [
    f"pmod(xxhash64({seed}, hash), {_BITMAP_BITS})" for seed in range(_BITS_PER_KEY)
]


def key_hash(*key: Column | str) -> Column:
    """Return the hash used to sort files. It distributes keys of any type uniformly across equal-width ranges."""
    return xxhash64(*key)


def write_key_summary(
    rows: DataFrame, file: Column, key: Sequence[Column], folder: str
) -> None:
    """Write hash ranges and Bloom filters on ``key`` for each ``file``, overwriting any summary in ``folder``."""
    hashes = rows.select(file.alias("file"), key_hash(*key).alias("hash"))
    block_id = floor(
        (dense_rank().over(Window.partitionBy("file").orderBy("hash")) - 1)
        / _KEYS_PER_RUN
    )
    bit_positions = hashes.withColumn("run", block_id).withColumn(
        "position", explode(array(*map(expr, _BIT_POSITION_EXPRS)))
    )
    blocks = bit_positions.groupBy("file", "run").agg(
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
        bitmap_construct_agg("position").alias("bitmap"),
    )
    blocks.drop("run").write.parquet(folder, mode="overwrite")


def files_holding(keys: DataFrame, summaries: Sequence[str]) -> list[str]:
    """Return the files that may contain any of ``keys``, based on the summary folders in ``summaries``.

    Binning replaces a range join with an equi-join. Each hash range gets a power-of-two bin size that matches its
    width, so it spans one or two bins. Each key is looked up once per bin size in use, of which there are at most 64.
    """
    if not summaries:
        return []
    blocks = keys.sparkSession.read.schema(_SUMMARY_SCHEMA).parquet(*summaries)
    blocks = blocks.withColumn(
        "grid", expr("int(least(ceil(log2(double(high) - low + 1)), 63))")
    )
    binned_blocks = blocks.withColumn(
        "cell", explode(expr("sequence(low >> grid, high >> grid)"))
    )
    bin_exponents = lit(blocks.agg(collect_set("grid")).first()[0]).cast("array<int>")
    lookup_hashes = (
        keys.select(key_hash("*").alias("hash"))
        .distinct()
        .withColumn("grid", explode(bin_exponents))
    )
    candidates = lookup_join(
        lookup_hashes.withColumn("cell", expr("hash >> grid")),
        binned_blocks,
        ["grid", "cell"],
    )
    bit_exprs = (
        f"getbit(int(conv(hex(substring(bitmap, int({pos} DIV 8) + 1, 1)), 16, 10)), {pos} % 8)"
        for pos in _BIT_POSITION_EXPRS
    )
    might_contain = reduce(
        and_,
        (expr(bit_expr) == 1 for bit_expr in bit_exprs),
        expr("hash BETWEEN low AND high"),
    )
    return [
        row.file
        for row in candidates.filter(might_contain).select("file").distinct().collect()
    ]
