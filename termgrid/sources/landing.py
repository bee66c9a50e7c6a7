"""Read and write landing folders, which hold one ``schedule_<version>.csv`` upload per version."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from termgrid.runtime import tune_for_small_files, materialize
from termgrid.sources import filesystem

# File name template for a version, and the regex that extracts the version ID from a path.
_FILE_NAME = "schedule_%s.csv"
_VERSION_PATH_PATTERN = r"/schedule_([1-9][0-9]{0,17})\.csv\z"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``version_id`` and ``binary_file`` for all version files, including empty ones."""
    files = read_files(spark.read, folder)
    # Spark lists empty files but schedules no tasks to read them.
    paths = pa.array(filesystem.list_input_files(files), pa.string())
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    empty_files = (
        paths_df.select(_version_id_from_path())
        .dropna()
        .join(files, "version_id", "left_anti")
    )
    with tune_for_small_files(spark):
        return files.union(
            materialize(empty_files).withColumn("binary_file", F.lit(b""))
        )


def read_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read ``version_id`` and ``binary_file`` for each non-empty version file in a folder.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Files with other names are ignored.
    """
    return (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(str(folder), pathGlobFilter=_FILE_NAME % "*")
        .select(_version_id_from_path(), F.col("content").alias("binary_file"))
        .filter("version_id IS NOT NULL")
    )


def file_name() -> Column:
    """Build the ``file_name`` column from ``version_id``."""
    return F.format_string(_FILE_NAME, "version_id").alias("file_name")


def write_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Write files to a folder and return the ``file_name`` and ``sha256`` of each.

    ``chunks`` has ``file_name`` and binary ``content`` columns; a file's chunks must be contiguous
    and ordered within one partition. Spark has no writer for raw bytes, so executors write them
    directly. Each file is written to a temporary path and renamed on completion, which makes task
    retries and reruns idempotent.
    """
    qualified_path = filesystem.qualify_path(chunks.sparkSession, str(folder))
    uri = quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_chunks() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(
                    batch["file_name"].to_pylist(), batch["content"].to_pylist()
                )

        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for name, file_chunks in itertools.groupby(
            iter_chunks(), lambda chunk: chunk[0]
        ):
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
            digest = hashlib.sha256()
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in file_chunks:
                    stream.write(content)
                    digest.update(content)
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file_name": [name], "sha256": [digest.hexdigest()]})

    output_schema = "file_name string, sha256 string"
    return materialize(
        chunks.select("file_name", "content").mapInArrow(write_partition, output_schema)
    )


def _version_id_from_path() -> Column:
    return (
        F.regexp_extract("path", _VERSION_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("version_id")
    )
