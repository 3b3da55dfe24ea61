"""Working storage in the folder that all executors share, named by ``spark.checkpoint.dir``.

Results that are used more than once are written there as Parquet. Unlike cached blocks they outlive a lost
executor, and their true size is known to the optimizer when it chooses the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedtrace.filesystem import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a finished action's shuffle files stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_snapshots: ContextVar[list[Snapshot] | None] = ContextVar(
    "scratch_snapshots", default=None
)
_Arguments = ParamSpec("_Arguments")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedtrace-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/feedtrace/{prefix}-{uuid.uuid4().hex}"


class Snapshot:
    """A DataFrame materialized in the shared folder.

    ``rows`` reads it back and ``count`` is its row count. ``totals`` holds additional aggregates, which are observed
    during the write to avoid a second pass. As a context manager, it returns ``rows`` and deletes the data on exit.
    The ``partition_by`` columns come last when read back, and filters on them benefit from partition pruning.
    """

    def __init__(
        self, rows: DataFrame, partition_by: list[str] | None = None, **totals: Column
    ):
        self._spark = rows.sparkSession
        self._folder = new_folder(self._spark, "snapshot")
        observation = Observation()
        agg_exprs = [expr.alias(name) for name, expr in totals.items()]
        observed_df = rows.observe(observation, count("*").alias("count"), *agg_exprs)
        observed_df.write.parquet(self._folder, partitionBy=partition_by)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)
        self.totals = observation.get
        self.count = self.totals["count"]
        self._is_kept = False
        self._join_scratch()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()

    def _join_scratch(self) -> None:
        if (snapshots := _scratch_snapshots.get()) is not None:
            snapshots.append(self)

    def keep(self) -> DataFrame:
        """Retain the snapshot beyond the :func:`scratch_space` it was created in, and return ``rows``."""
        self._is_kept = True
        return self.rows

    def leave_scratch(self) -> None:
        """Delete the snapshot, or register it with the enclosing scratch space if it is retained."""
        if self._is_kept:
            self._is_kept = False
            self._join_scratch()
        else:
            self.discard()

    def discard(self) -> None:
        """Delete the snapshot's folder. ``rows`` can't be read afterwards."""
        HadoopPath(self._spark, self._folder).delete()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and return the stored copy."""
    return Snapshot(rows).rows


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Clean up a block's intermediate data: shuffle files after each action, and unretained snapshots on exit.

    An explicit shuffle cleanup setting on the session is left unchanged.
    """
    is_cleanup_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_cleanup_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    snapshots: list[Snapshot] = []
    token = _scratch_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scratch_snapshots.reset(token)
        if is_cleanup_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        for snapshot in snapshots:
            snapshot.leave_scratch()


def stored_result(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Wrap a step to materialize its result and clean up intermediate data. Its first argument must be a DataFrame."""

    @wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with scratch_space(next(iter((*args, *kwargs.values()))).sparkSession):
            return Snapshot(step(*args, **kwargs)).keep()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
