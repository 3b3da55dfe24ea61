"""Readers for landing folder listings and feed arrival rules on a file system or object store."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import cache, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    map_entries,
    raise_error,
    regexp_replace,
    substr,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtrace.functions.arrays import make_struct
from feedtrace.functions.times import to_utc_ntz
from feedtrace.operators.skew import lookup_join
from feedtrace.workspace import Snapshot, stored_result

_CONFIG_SCHEMA = (
    "file_count int, s3_path string, naming_conventions map<string, string>"
)
_ENTRY_SCHEMA = "root string, folder string, file_key string, size_bytes bigint, modified_at timestamp_ntz"
_ENTRY_COLUMNS = ["root", "folder", "file_key", "size_bytes", "modified_at"]
_ENTRIES_PER_BATCH = 1000
# Schema of an object store inventory report. The last two columns are present only for versioned buckets.
_INVENTORY_SCHEMA = "bucket string, key string, size bigint, last_modified_date timestamp, is_latest boolean, is_delete_marker boolean"


def _get_file_metadata(entry: fs.FileInfo) -> dict:
    return {
        "size_bytes": entry.size,
        "modified_at": entry.mtime_ns and entry.mtime_ns // 1000,
    }


def _list_folder_entries(root: str, folder: str) -> Iterator[dict]:
    """Yield a folder's entries. Mounted folders stream names only; object stores are listed eagerly with metadata."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    path = f"{base_path.rstrip('/')}/{folder}"
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            path
        ) as entries:
            yield from (
                {"file_key": folder + entry.name + "/" * entry.is_dir()}
                for entry in entries
            )
        return
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield {
            "file_key": folder + entry.base_name + ("" if entry.is_file else "/"),
            **_get_file_metadata(entry),
        }


def _repartition_listing(snapshot: Snapshot) -> DataFrame:
    """Repartition to a fixed count. AQE sizes partitions by bytes, which doesn't reflect the I/O cost of each path."""
    max_partitions = int(
        snapshot.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return snapshot.rows.repartition(min(snapshot.count, max_partitions) or 1)


def _with_details(files: DataFrame) -> DataFrame:
    """Fetch file metadata, balanced across tasks regardless of folder. Paths that are no longer files are dropped."""

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_root = cache(fs.FileSystem.from_uri)
        for batch in batches:
            existing_files = []
            for file in batch.to_pylist():
                filesystem, base_path = resolve_root(file["root"])
                if (
                    entry := filesystem.get_file_info(
                        f"{base_path.rstrip('/')}/{file['file_key']}"
                    )
                ).is_file:
                    existing_files.append(file | _get_file_metadata(entry))
            yield pa.RecordBatch.from_pylist(existing_files, batch.schema)

    return _repartition_listing(Snapshot(files)).mapInArrow(
        fetch_metadata, _ENTRY_SCHEMA
    )


def _entries(folders: DataFrame) -> DataFrame:
    """List the direct children of each ``root`` + ``folder``. The ``file_key`` of a subfolder ends in ``/``."""

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (row for batch in batches for row in batch.to_pylist()):
            entries = (location | entry for entry in _list_folder_entries(**location))
            while page := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(page, schema)

    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    return _repartition_listing(
        Snapshot(folders.select("root", "folder").distinct())
    ).mapInArrow(list_batches, _ENTRY_SCHEMA)


@stored_result
def list_files(prefixes: DataFrame) -> DataFrame:
    """List the files under each ``root`` whose key starts with ``prefix``, on the executors and without opening them.

    ``root`` is an absolute path or a URI. The result has ``root``, ``file_key`` (relative to the root), ``size_bytes``
    and ``modified_at``. The traversal is breadth-first, distributes each level's folders across tasks, and visits only
    folders that match the prefix. Empty and hidden files, which Spark's file sources skip, are included. A missing
    folder is treated as empty.

    Mounted folders of any size are listed in pages, with metadata lookups distributed across all tasks. On an object
    store a single task holds all of a folder's entries in memory, so use :func:`read_inventory` for huge flat folders.
    """
    parents = prefixes.withColumn("folder", regexp_replace("prefix", r"[^/]+\z", ""))
    lengths = parents.select(
        "root", "folder", length("prefix").alias("length")
    ).distinct()
    entries = lookup_join(_entries(parents), lengths, ["root", "folder"]).withColumn(
        "prefix", left("file_key", "length")
    )
    is_folder = col("file_key").endswith("/")
    levels = [
        Snapshot(
            lookup_join(entries, prefixes, ["root", "prefix"], "semi"),
            folders=count_if(is_folder),
        )
    ]
    while levels[-1].totals["folders"]:
        subfolders = (
            levels[-1].rows.where(is_folder).withColumn("folder", col("file_key"))
        )
        levels.append(Snapshot(_entries(subfolders), folders=count_if(is_folder)))
    files = reduce(
        DataFrame.union,
        (level.rows.where(~is_folder).select(*_ENTRY_COLUMNS) for level in levels),
    )
    files = files.dropDuplicates(["root", "file_key"])
    return (
        files.dropna(subset="size_bytes")
        .union(_with_details(files.where("size_bytes IS NULL")))
        .drop("folder")
    )


def list_landing_folders(configs: DataFrame, store: str) -> DataFrame:
    """List the files currently in each feed's landing folder, using the ``landed_files`` schema.

    ``store`` is the prefix before the bucket name, such as ``s3://`` or a mount point like ``/mnt/landing/``.
    """
    store = (store if "://" in store else os.path.abspath(store)).removesuffix(
        "/"
    ) + "/"
    return list_files(
        configs.select(concat(lit(store), "bucket").alias("root"), "prefix")
    ).select(
        xxhash64("root", "file_key", "modified_at").alias("notice_id"),
        substr("root", lit(len(store) + 1)).alias("bucket"),
        "file_key",
        "size_bytes",
        col("modified_at").alias("landed_at"),
    )


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read an object store inventory report into the ``landed_files`` schema.

    The report must be Parquet in the S3 Inventory format. It is split across tasks by key range, so folder size doesn't
    matter and the store is never listed. Noncurrent versions and delete markers are excluded.
    """
    objects = spark.read.schema(_INVENTORY_SCHEMA).parquet(path)
    modified_at = to_utc_ntz(col("last_modified_date"))
    return objects.where(
        "is_latest IS NOT FALSE AND is_delete_marker IS NOT TRUE"
    ).select(
        xxhash64("bucket", "key", modified_at).alias("notice_id"),
        "bucket",
        col("key").alias("file_key"),
        col("size").alias("size_bytes"),
        modified_at.alias("landed_at"),
    )


def read_feed_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON file per feed into the ``landing_configs`` schema, failing on malformed files.

    Each file contains ``{"file_count": N, "s3_path": "bucket/prefix", "naming_conventions": {NAME: PATTERN}}``, with
    the naming conventions listed in order of precedence.
    """
    configs = (
        spark.read.schema(_CONFIG_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    file_path = col("_metadata.file_path")
    file_count, location, conventions = (
        coalesce(col(name), raise_error(concat(file_path, lit(f" has no {name}."))))
        for name in configs.columns
    )
    return configs.select(
        xxhash64(file_path).alias("feed_id"),
        substring_index(location, "/", 1).alias("bucket"),
        regexp_replace(location, r"\A[^/]*/?", "").alias("prefix"),
        file_count.alias("file_count"),
        transform(
            map_entries(conventions),
            lambda item: make_struct(name=item["key"], pattern=item["value"]),
        ).alias("naming_conventions"),
    )
