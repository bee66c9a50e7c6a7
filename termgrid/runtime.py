"""Utilities for fault-tolerant materialization, task sizing and concurrent Spark jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from termgrid.sources.filesystem import get_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A timetable row takes about 400 bytes in memory, but only about 10 in Parquet and 20 in a shuffle.
_ROWS_PER_TASK = 250_000
_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 << 20,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="termgrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/termgrid-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so downstream steps do not recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table in ``base_dir`` or the shared directory; read it back.

    Unlike a checkpoint, Parquet provides columnar compression, column pruning and accurate size
    statistics for the optimizer.
    """
    spark = rows.sparkSession
    path = (
        f"{base_dir}/{uuid.uuid4().hex}" if base_dir else new_temp_path(spark, "table")
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize_to_parquet`` wrapper whose tables are deleted when the context exits.

    Use this instead of ``materialize`` to truncate lineage in loops, because a checkpoint inherits
    its plan's size estimate, which grows with every iteration. Within the context, Spark cleans up
    shuffle files after each step so they do not accumulate on disk.
    """
    scratch_dir = new_temp_path(spark, "scratch")
    filesystem, hadoop_path = get_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield lambda rows: materialize_to_parquet(rows, scratch_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        filesystem.delete(hadoop_path, True)


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily scale the partition count with the row count, ``rows``, to bound task size.

    Spark sizes tasks by compressed bytes and shuffles into a fixed number of partitions, so its
    sorts and hash tables would grow with the input until they spill. Settings that already produce
    smaller tasks are preserved. Only actions run inside the context are affected.
    """
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), math.ceil(rows / _ROWS_PER_TASK)
    )
    return _override_settings(
        spark,
        {_SHUFFLE_PARTITIONS: num_partitions}
        | _cap_at_session_settings(spark, _BYTES_PER_TASK),
    )


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost (default 4 MB) so a task reads hundreds of uploads."""
    return _override_settings(
        spark,
        _cap_at_session_settings(spark, {"spark.sql.files.openCostInBytes": 64 << 10}),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before returning or raising.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]


def _cap_at_session_settings(
    spark: SparkSession, sizes: Mapping[str, int]
) -> dict[str, int]:
    """Cap each byte size at the session's current value for the same config key."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: min(size, parse_bytes(spark.conf.get(key, str(size))))
        for key, size in sizes.items()
    }


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, int]
) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
