"""Streaming bulk load: ingest uploaded files as they arrive in the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termgrid.operators.partitioning import materialize_join_keys
from termgrid.plans import views
from termgrid.plans.bulk_load import OUTCOME_SCHEMA, write_uploads_and_outcomes
from termgrid.sources import landing
from termgrid.sources.warehouse import Load, Warehouse
from termgrid.streaming import feed


def start_watcher(
    warehouse: Warehouse, interval: str | None = feed.POLL_INTERVAL
) -> StreamingQuery:
    """Start loading pending versions as files are added to ``schedule_versions``.

    A failed version publishes only its status. A processed version is never reloaded;
    one that failed or has no file is retried when it is queued again with a new file.
    """
    entry_expr = (
        "xxhash64(version_id, _metadata.file_path, _metadata.row_index) AS entry"
    )
    queue = feed.read_feed(warehouse, "schedule_versions").selectExpr("*", entry_expr)
    queue = queue.filter("status = 'pending'")
    return feed.start(warehouse, "watcher", queue, _load_arrivals, interval)


def watch_pending_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Watch the upload queue and return the quality issues published for the loaded versions."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    start_watcher(warehouse, interval).awaitTermination()
    issues = warehouse.read_written("quality_issues").join(
        warehouse.read_written("schedules").drop("version_id"), "schedule_id"
    )
    shifts = warehouse.read_or_empty("shifts").selectExpr(
        "shift_id", "name AS shift_name"
    )
    rooms = warehouse.read_or_empty("class_rooms").selectExpr(
        "room_id", "name AS room_name"
    )
    return (
        issues.join(shifts, "shift_id")
        .join(rooms, "room_id", "left")
        .select(
            "version_id",
            "shift_name",
            "room_name",
            "class_date",
            "start_time",
            "issue_type",
            "description",
        )
    )


def watch_landing_folder(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load ``schedule_<version>.csv`` files as they are moved into a folder; return outcomes."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    files = landing.read_files(feed.create_stream_reader(spark), landing_dir)
    feed.start(warehouse, "landing", files, _load_files, interval).awaitTermination()
    return warehouse.read_written(views.VERSION_OUTCOMES, OUTCOME_SCHEMA)


def latest_entries(arrivals: DataFrame) -> DataFrame:
    """Return each version's latest entry, preferring those with a file, without shuffling files."""
    latest = F.expr(
        "max_by(entry, (length(binary_file) > 0, uploaded_at, entry)) AS entry"
    )
    latest_keys = materialize_join_keys(
        arrivals.groupBy("version_id").agg(latest).select("entry")
    )
    return arrivals.join(latest_keys, "entry", "left_semi").select(
        "version_id", "binary_file"
    )


def _load_arrivals(load: Load, arrivals: DataFrame) -> None:
    _load_files(load, latest_entries(arrivals))


def _load_files(load: Load, files: DataFrame) -> None:
    write_uploads_and_outcomes(load, views.files_to_load(load.warehouse, files))
