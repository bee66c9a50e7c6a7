"""Long-running streaming ingestion of batch rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators.resolution import with_rejection_reason
from termgrid.plans import views
from termgrid.plans.row_load import write_batch_rows
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import TABLES
from termgrid.sources.warehouse import Load, Warehouse
from termgrid.streaming import feed


def stream_row_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each batch row exactly once as it arrives, and return the classes written.

    Invalid rows do not fail the stream; they go to ``quarantined_rows`` with a rejection reason.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    deliveries = feed.read_feed(warehouse, "batch_rows")
    feed.start(
        warehouse, "row_batches", deliveries, _load_rows, interval
    ).awaitTermination()

    shifts = warehouse.read_or_empty("shifts").selectExpr(
        "shift_id", "name AS shift_name"
    )
    rooms = warehouse.read_or_empty("class_rooms").selectExpr(
        "room_id", "name AS room_name"
    )
    return (
        warehouse.read_written("schedules", f"{TABLES['schedules']}, row_id bigint")
        .filter("row_id IS NOT NULL")
        .join(shifts, "shift_id")
        .join(warehouse.read_or_empty("weekdays"), "weekday_id")
        .join(rooms, "room_id", "left")
        .selectExpr(
            "row_id",
            "version_id",
            "shift_name",
            "abbreviation AS weekday_abbreviation",
            "room_name",
            "start_time",
            "end_time",
            "class_date",
        )
    )


def _load_rows(load: Load, deliveries: DataFrame) -> None:
    warehouse = load.warehouse
    rows = materialize(with_rejection_reason(deliveries.distinct()))
    rejected_rows = views.exclude_written_rows(
        warehouse, "quarantined_rows", rows.filter("reason IS NOT NULL")
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_batch_rows(load, rows.filter("reason IS NULL")),
        lambda: load.append(
            "quarantined_rows", rejected_rows, bucket_by=views.ROW_BUCKET_EXPR
        ),
    )
