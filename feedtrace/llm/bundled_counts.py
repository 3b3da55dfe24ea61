"""Count aggregation for high-cardinality short texts, most of which occur only once.

One row per text would needlessly fill the executors' hash tables. Instead, each task hash-partitions its texts into a
fixed number of buckets and emits one row (a bundle) per bucket. Bundles are then aggregated by bucket. While buckets
are too large for one task, they are sharded, partially aggregated and repartitioned. This keeps bundle and task sizes
bounded at any scale, at the cost of one extra shuffle per 512-fold increase in data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from feedtrace.llm import batches as arrays

# In addition to ``lang``, a bundle holds its texts as one newline-delimited string, and their counts.
BUNDLE_SCHEMA = "bucket long, text string, counts array<long>"

_FAN_OUT = 512
# Approximate number of corpus bytes whose texts a task aggregates at once.
_BYTES_PER_BUCKET = 2**21
# Duplicate data sends identical bundles to the same task, so partially aggregate after buffering this many texts.
_COMBINE_THRESHOLD = 2**20


def build_bundles(
    texts: pa.Array, counts: np.ndarray, hashes: np.ndarray, within: int = 0
) -> dict:
    """Return bundle columns that hash-partition newline-free texts into sub-buckets of the bucket ``within``."""
    buckets = (hashes % _FAN_OUT).astype(np.int16)
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(arrays.run_starts(buckets[order]), len(order))
    return {
        "bucket": within * _FAN_OUT + buckets[order[offsets[:-1]]].astype(np.int64),
        "text": pc.binary_join(arrays.to_list_array(texts.take(order), offsets), "\n"),
        "counts": arrays.to_list_array(counts[order], offsets),
    }


def _aggregate_counts(bundles: Iterator[pa.RecordBatch]) -> pa.Table:
    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "text"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    tables = []
    for batch in bundles:
        texts = pc.split_pattern(batch["text"], "\n")
        langs = batch["lang"].take(pc.list_parent_indices(texts))
        tables.append(
            pa.table(
                {
                    "lang": langs,
                    "text": texts.flatten(),
                    "count": batch["counts"].flatten(),
                }
            )
        )
        if sum(map(len, tables[1:])) > _COMBINE_THRESHOLD:
            tables = [sum_counts(tables)]
    return sum_counts(tables)


def _split_bundles(bundles: DataFrame, n_shards: int) -> DataFrame:
    def rebucket_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = _aggregate_counts(batches)
        for lang in totals["lang"].unique():
            lang_totals = totals.filter(pc.equal(totals["lang"], lang))
            texts = lang_totals["text"].combine_chunks()
            hashes = arrays.mix64(
                arrays.hash_words(texts.view(pa.binary())) + np.uint64(n_shards)
            )
            batch = pa.record_batch(
                build_bundles(
                    texts,
                    lang_totals["count"].to_numpy(),
                    hashes,
                    within=key[0].as_py(),
                )
            )
            yield batch.add_column(0, "lang", pa.repeat(lang, len(batch)))

    sharded = bundles.withColumn("share", pmod(xxhash64("text"), lit(n_shards)))
    return sharded.groupBy("bucket", "share").applyInArrow(
        rebucket_shard, f"lang string, {BUNDLE_SCHEMA}"
    )


def sum_bundles(bundles: DataFrame, corpus_bytes: int, min_count: int) -> DataFrame:
    """Sum counts by ``lang`` and ``text``, keeping rows whose total ``count`` is at least ``min_count``.

    ``corpus_bytes`` only affects performance.
    """

    def aggregate_and_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _aggregate_counts(batches)
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    n_shards = corpus_bytes // _BYTES_PER_BUCKET
    while n_shards := n_shards // _FAN_OUT:
        bundles = _split_bundles(bundles, n_shards + 1)
    return bundles.groupBy("bucket").applyInArrow(
        aggregate_and_filter, "lang string, text string, count long"
    )
