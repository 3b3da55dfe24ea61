"""Incrementally loaded Parquet tables for long-running, restartable jobs.

Each load is written to ``<folder>/load=N``, partitioned by bucket, and committed by a marker in ``<folder>/_loads``.
Loads are therefore atomic and idempotent: neither an interrupted load nor a rerun of a committed one changes the table.
Streaming jobs use their batch ids as load ids.

An index lists the parts in each bucket. When a bucket has too many parts or becomes idle, the load also compacts them
into ``<folder>/_merged/load=N``, so read and write costs don't grow with the number of loads. A table supports one
writer at a time, and rows are never deleted. :func:`find_superseded_parts` lists the parts replaced by compaction.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    max_by,
    pmod,
    struct,
    substring_index,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedtrace.filesystem import HadoopPath
from feedtrace.functions.times import floor_div
from feedtrace.sinks import key_filters
from feedtrace.workspace import Snapshot

_BUCKET_COLUMN = "period_bucket"
# Commit markers are grouped into subfolders so that finding the latest takes only two small directory listings.
_MARKERS_PER_FOLDER = 1000
# The index rotates through this many files. The commit marker identifies the fully written one.
_INDEX_FILES = 8


class _Part(NamedTuple):
    """A set of rows in one bucket. ``load`` is the load that wrote it, and ``loads`` counts the loads it combines."""

    load: int
    loads: int

    @property
    def folder(self) -> str:
        return f"load={self.load}" if self.loads == 1 else f"_merged/load={self.load}"


class _Extent(NamedTuple):
    """The buckets and the minimum and maximum period of a set of rows."""

    buckets: list[int]
    low: int | None
    high: int | None


_PartsByBucket = dict[int, list[_Part]]
# Maps a part's folder to the paths that need to be scanned.
_FilePruner = Callable[[str], list[str]]


def _whole(folder: str) -> list[str]:
    return [folder]


class _Index(NamedTuple):
    """Table state as of the ``latest`` load: that load's ``extent``, and each bucket's ``parts``, oldest first."""

    latest: int
    file_no: int
    extent: _Extent
    parts: _PartsByBucket


def _read_index_file(spark: SparkSession, folder: str, file_no: int) -> _Index:
    data = json.loads(HadoopPath(spark, f"{folder}/_index/{file_no}.json").read_text())
    parts = {
        int(bucket): [_Part(*part) for part in entries]
        for bucket, entries in data["parts"].items()
    }
    return _Index(data["latest"], file_no, _Extent(*data["extent"]), parts)


def _read_index(spark: SparkSession, folder: str) -> _Index:
    for group in sorted(
        map(int, HadoopPath(spark, f"{folder}/_loads").child_names()), reverse=True
    ):
        if markers := HadoopPath(spark, f"{folder}/_loads/{group}").child_names():
            _, file_no = max(tuple(map(int, marker.split("-"))) for marker in markers)
            return _read_index_file(spark, folder, file_no)
    return _Index(-1, -1, _Extent([], None, None), {})


def _commit_index(spark: SparkSession, folder: str, index: _Index) -> None:
    HadoopPath(spark, f"{folder}/_index/{index.file_no}.json").write_text(
        json.dumps(index._asdict())
    )
    HadoopPath(
        spark,
        f"{folder}/_loads/{index.latest // _MARKERS_PER_FOLDER}/{index.latest}-{index.file_no}",
    ).touch()


def find_superseded_parts(
    spark: SparkSession, folder: str, versions: int = _INDEX_FILES - 1
) -> Iterator[str]:
    """Yield the part folders not referenced by the table's latest ``versions``, so the caller can remove them.

    This function deletes nothing. It skips uncommitted loads and yields nothing if the folder contains no table.
    Once the parts are removed, the table must be read through :class:`StoredTable` and not as plain Parquet.
    """
    if not 0 < versions < _INDEX_FILES:
        raise ValueError(f"From 1 to {_INDEX_FILES - 1} versions can be kept.")
    current = _read_index(spark, folder)
    index_files = HadoopPath(spark, f"{folder}/_index").child_names()
    previous = [(current.file_no - age) % _INDEX_FILES for age in range(1, versions)]
    live = set()
    for index in [
        current,
        *(
            _read_index_file(spark, folder, n)
            for n in previous
            if f"{n}.json" in index_files
        ),
    ]:
        live |= {
            f"{part.folder}/{_BUCKET_COLUMN}={bucket}"
            for bucket, parts in index.parts.items()
            for part in parts
        }
        live |= {
            f"{_Part(index.latest, 1).folder}/{_BUCKET_COLUMN}={bucket}"
            for bucket in index.extent.buckets
        }
    for prefix in ("", "_merged/"):
        for load_dir in HadoopPath(spark, f"{folder}/{prefix}").child_names():
            if (
                load_dir.startswith("load=")
                and int(load_dir.removeprefix("load=")) <= current.latest
            ):
                names = HadoopPath(spark, f"{folder}/{prefix}{load_dir}").child_names()
                part_dirs = (
                    f"{prefix}{load_dir}/{name}"
                    for name in names
                    if name.startswith(f"{_BUCKET_COLUMN}=")
                )
                yield from (
                    f"{folder}/{part_dir}"
                    for part_dir in part_dirs
                    if part_dir not in live
                )


def hash_period(column: str, buckets: int = 16) -> Column:
    """Return a hash-based ``period`` for rows without a time column."""
    return pmod(xxhash64(column), lit(buckets))


class StoredTable:
    """An append-only table with one row per key. New keys are inserted; existing rows are never updated.

    An instance sees the loads committed before it was created, plus its own writes.

    ``period`` is an optional integer expression, such as a time, that is constant for each key. Each bucket covers
    ``bucket_size`` periods. New rows are compared only with the buckets they fall into, so a late-arriving row adds
    one bucket to the scan rather than all subsequent history.

    If the period can't be derived from the key, pass some of the key columns as ``lookup`` instead. Files are then
    sorted and summarised by those columns (see :mod:`feedtrace.sinks.key_filters`), so a load can skip files that
    don't contain its keys.
    """

    # Maximum parts per bucket. A bucket that is idle for this many loads is compacted into a single part.
    max_parts = 16
    # Maximum rows per file for tables with lookup columns. This bounds the rows read per part to find one key.
    rows_per_file = 250_000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        period: Column | None = None,
        bucket_size: int = 1,
        lookup: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._period = zeroifnull(lit(period).cast("long"))
        self._bucket_size, self._bucket = bucket_size, floor_div(
            self._period, bucket_size
        )
        self._lookup = {name: col(name).cast(schema[name].dataType) for name in lookup}
        self._index = _read_index(spark, folder)

    def _scan(
        self, parts: _PartsByBucket, prune_files: _FilePruner = _whole
    ) -> DataFrame:
        """Read the given parts, including the ``load`` column."""
        paths_by_base: dict[str, list[str]] = {}
        for bucket, bucket_parts in parts.items():
            for part in bucket_parts:
                base_path = dirname(f"{self.folder}/{part.folder}")
                for path in prune_files(f"{part.folder}/{_BUCKET_COLUMN}={bucket}"):
                    paths_by_base.setdefault(base_path, []).append(
                        f"{self.folder}/{path}"
                    )
        schema = (
            StructType(list(self.schema))
            .add("load", "long")
            .add(_BUCKET_COLUMN, "long")
        )
        df = self._no_rows(schema)
        for base_path, paths in paths_by_base.items():
            df = df.union(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return df.drop(_BUCKET_COLUMN)

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        return self.spark.range(0).select(*columns).limit(0)

    def _current(
        self, parts: _PartsByBucket, prune_files: _FilePruner = _whole
    ) -> DataFrame:
        return self._scan(parts, prune_files).drop("load")

    def _extent_totals(self) -> list[Column]:
        aggregates = collect_set(self._bucket), F.min(self._period), F.max(self._period)
        return [
            aggregate.alias(name)
            for aggregate, name in zip(aggregates, _Extent._fields)
        ]

    def _files_with(self, keys_df: DataFrame, parts: _PartsByBucket) -> _FilePruner:
        """Build a pruner for files that may contain the given keys. Parts without a key summary are read in full."""
        loads = {
            part.folder for bucket_parts in parts.values() for part in bucket_parts
        }
        summarised = {
            load
            for load in loads
            if HadoopPath(self.spark, f"{self.folder}/_keys/{load}").child_names()
        }
        summary_paths = [f"{self.folder}/_keys/{load}" for load in summarised]
        files_by_folder = defaultdict(list)
        for file in key_filters.files_holding(
            keys_df.select(*self._lookup.values()), summary_paths
        ):
            files_by_folder[dirname(file)].append(file)
        return lambda folder: (
            files_by_folder[folder] if dirname(folder) in summarised else [folder]
        )

    def _read_extent(
        self, extent: _Extent, keys_df: DataFrame | None = None
    ) -> DataFrame:
        parts = {bucket: self._index.parts.get(bucket, []) for bucket in extent.buckets}
        df = self._current(
            parts, _whole if keys_df is None else self._files_with(keys_df, parts)
        )
        return df.filter(self._period.between(extent.low, extent.high))

    def next_load(self) -> int:
        return self._index.latest + 1

    def read(self) -> DataFrame:
        return self._current(self._index.parts)

    def read_periods(self, periods: range) -> DataFrame:
        """Read the rows whose period is in the given range."""
        low, high = periods.start, periods.stop - 1
        buckets = range(low // self._bucket_size, high // self._bucket_size + 1)
        return self._read_extent(
            _Extent(
                [bucket for bucket in self._index.parts if bucket in buckets], low, high
            )
        )

    def read_latest(self) -> DataFrame:
        """Read the rows of the latest load."""
        return self._current(
            {
                bucket: [_Part(self._index.latest, 1)]
                for bucket in self._index.extent.buckets
            }
        )

    def read_latest_groups(self, columns: Sequence[str]) -> DataFrame:
        """Read all rows of the groups affected by the latest load. A group must not span multiple periods."""
        latest, _, extent, parts = self._index
        if all(parts[bucket] == [_Part(latest, 1)] for bucket in extent.buckets):
            return self.read_latest()
        return self._read_extent(extent).join(
            self.read_latest().select(*columns).distinct(), list(columns), "semi"
        )

    def read_matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the stored rows that match ``df`` on ``join_keys`` and period. ``df`` is evaluated twice."""
        if not self._index.parts:
            return self.read()
        extent = _Extent(*df.agg(*self._extent_totals()).first())
        can_prune = self._lookup and self._lookup.keys() <= set(join_keys)
        return self._read_extent(extent, df if can_prune else None).join(
            df, list(join_keys), "semi"
        )

    def read_sources(self, schema: StructType) -> DataFrame:
        """Read the ``sources`` recorded by committed loads."""
        if not self.next_load():
            return self._no_rows(schema)
        reader = self.spark.read.schema(StructType(list(schema)).add("load", "long"))
        return (
            reader.parquet(f"{self.folder}/_sources")
            .filter(col("load") < self.next_load())
            .drop("load")
        )

    def _save(self, df: DataFrame, load_dir: str) -> _Extent:
        """Write ``df`` to ``load_dir`` partitioned by bucket, plus a key summary if the table has lookup columns."""
        df = df.withColumn(_BUCKET_COLUMN, self._bucket)
        sort_columns = [_BUCKET_COLUMN]
        observation = Observation()
        options = {"partitionOverwriteMode": "static"}
        if self._lookup:
            sort_columns.append(key_filters.key_hash(*self._lookup.values()))
            df, options["maxRecordsPerFile"] = (
                df.repartitionByRange(*sort_columns),
                self.rows_per_file,
            )
        writer = (
            df.observe(observation, *self._extent_totals())
            .sortWithinPartitions(*sort_columns)
            .write
        )
        writer.options(**options).parquet(
            f"{self.folder}/{load_dir}", mode="overwrite", partitionBy=_BUCKET_COLUMN
        )
        extent = _Extent(**observation.get)
        if self._lookup and extent.buckets:
            saved_df = self.spark.read.schema(self.schema).parquet(
                f"{self.folder}/{load_dir}"
            )
            file = concat(
                lit(f"{load_dir}/"), substring_index("_metadata.file_path", "/", -2)
            )
            key_filters.write_key_summary(
                saved_df,
                file,
                list(self._lookup.values()),
                f"{self.folder}/_keys/{load_dir}",
            )
        return extent

    def _due_for_merging(self, parts: list[_Part], load_id: int) -> list[_Part]:
        """Select the most recent parts of a bucket that load ``load_id`` should compact.

        In an active bucket, an older part is included only once the newer parts together cover at least as many loads,
        so each row is rewritten a logarithmic number of times.
        """
        if len(parts) <= self.max_parts:
            return (
                parts
                if len(parts) > 1 and load_id - parts[-1].load >= self.max_parts
                else []
            )
        start = len(parts) - 2
        while start and parts[start - 1].loads <= sum(
            part.loads for part in parts[start:]
        ):
            start -= 1
        return parts[start:]

    def _compact(self, parts: _PartsByBucket, load_id: int) -> _PartsByBucket:
        """Compact eligible parts and return the updated parts for each bucket."""
        eligible = {
            bucket: run
            for bucket, current in parts.items()
            if (run := self._due_for_merging(current, load_id))
        }
        merged = {
            bucket: _Part(load_id, sum(part.loads for part in run))
            for bucket, run in eligible.items()
        }
        if eligible:
            df = (
                self._current(eligible)
                .withColumn(_BUCKET_COLUMN, self._bucket)
                .hint("rebalance", _BUCKET_COLUMN)
            )
            self._save(df, max(merged.values()).folder)
        return parts | {
            bucket: [*parts[bucket][: -len(run)], merged[bucket]]
            for bucket, run in eligible.items()
        }

    def write(
        self, df: DataFrame, load_id: int, sources: DataFrame | None = None
    ) -> None:
        """Write ``df`` as a new load, unless ``load_id`` is already committed. Keys in ``df`` must be unique.

        ``sources`` identifies the load's inputs, such as dates, and is committed atomically with the rows.
        """
        if load_id < self.next_load():
            return
        if sources is not None:
            sources.write.mode("overwrite").parquet(
                f"{self.folder}/_sources/load={load_id}"
            )
        extent, parts = (
            self._save(df.select(*self.schema.names), _Part(load_id, 1).folder),
            self._index.parts,
        )
        parts = parts | {
            bucket: [*parts.get(bucket, []), _Part(load_id, 1)]
            for bucket in extent.buckets
        }
        index = _Index(
            load_id,
            (self._index.file_no + 1) % _INDEX_FILES,
            extent,
            self._compact(parts, load_id),
        )
        _commit_index(self.spark, self.folder, index)
        self._index = index

    def insert_new(self, df: DataFrame, load_id: int) -> None:
        """Insert the rows whose keys aren't in the table yet. Rows that share a key must be exact duplicates."""
        if not self._index.parts:
            self.write(df.distinct(), load_id)
            return
        with Snapshot(df.distinct()) as incoming_df:
            self.write(
                incoming_df.join(
                    self.read_matching(incoming_df, self.keys), self.keys, "anti"
                ),
                load_id,
            )


class UpsertTable(StoredTable):
    """A merge-on-read table in which later loads replace rows with the same key. Loads contain only changed rows."""

    def _current(
        self, parts: _PartsByBucket, prune_files: _FilePruner = _whole
    ) -> DataFrame:
        if all(len(bucket_parts) < 2 for bucket_parts in parts.values()):
            return super()._current(parts, prune_files)
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest_df = (
            self._scan(parts, prune_files)
            .groupBy(*self.keys)
            .agg(max_by(values, "load").alias("values"))
        )
        return latest_df.select(*self.keys, "values.*").select(*self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        load_id: int,
        sources: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into the table. ``merge`` must reduce to one row per key and be safe to apply repeatedly."""
        if not self._index.parts:
            self.write(merge(df), load_id, sources)
            return
        with Snapshot(merge(df)) as incoming_df:
            self.write(
                merge(
                    self.read_matching(incoming_df, self.keys).unionByName(incoming_df)
                ),
                load_id,
                sources,
            )
