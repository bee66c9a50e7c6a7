"""Retries with corrected files for versions that failed or whose file never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators.partitioning import materialize_join_keys
from termgrid.plans import bulk_load, views
from termgrid.runtime import tune_for_small_files, materialize, scratch_tables
from termgrid.sources import landing, uploads
from termgrid.sources.warehouse import Warehouse


def retry_corrected_versions(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the queue, then retry any unloaded versions that have a new file in ``landing_dir``.

    Returns one row per queued version with a landed file: its ``first_status``, whether it was
    ``retried``, its current ``status`` and the row counts added by the retry. A processed version
    is never reloaded.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    bulk_load.load_uploads(warehouse, views.pending_uploads(warehouse))

    files = landing.read_folder(spark, landing_dir)
    with tune_for_small_files(spark):
        landed_ids = materialize(files.select("version_id"))
    initial_statuses = (
        views.version_statuses(warehouse)
        .toDF("version_id", "first_status")
        .join(warehouse.read("schedule_versions"), "version_id", "left_semi")
        .join(landed_ids, "version_id", "left_semi")
    )
    retries = bulk_load.summarize_outcomes(
        bulk_load.load_uploads(warehouse, requeue(warehouse, files))
    )
    return (
        initial_statuses.join(retries, "version_id", "left")
        .selectExpr(
            "version_id",
            "first_status",
            "status IS NOT NULL AS retried",
            "coalesce(status, first_status) AS status",
            *retries.drop("version_id", "status").columns,
        )
        .fillna(0)
    )


def requeue(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Requeue failed or pending versions that have a new file, and return those files.

    A file is new if it has content, differs from the queued file and has not failed before.
    Partially imported versions are skipped to avoid duplicating the rows already loaded.
    """
    retryable = views.version_statuses(warehouse).filter(
        "status IN ('error', 'pending')"
    )
    if warehouse.has(views.VERSION_OUTCOMES):
        partially_loaded = warehouse.read(views.VERSION_OUTCOMES).filter("classes > 0")
        retryable = retryable.join(partially_loaded, "version_id", "left_anti")
    retryable = materialize_join_keys(retryable.select("version_id"))
    queued = views.queued_files(warehouse).join(retryable, "version_id", "left_semi")
    with warehouse.begin() as load, scratch_tables(warehouse.spark) as materializer:
        with tune_for_small_files(warehouse.spark):
            candidates = materializer(files.join(retryable, "version_id", "left_semi"))
        changed = (
            views.exclude_failed_files(warehouse, candidates)
            .join(
                queued.select("version_id", uploads.digest().alias("old_digest")),
                "version_id",
            )
            .filter("digest IS DISTINCT FROM old_digest")
        )
        corrected = candidates.join(
            materialize_join_keys(changed.select("version_id")),
            "version_id",
            "left_semi",
        )
        requeued = load.upsert(views.CORRECTED_FILES, corrected, ["version_id"])
        pending_statuses = requeued.selectExpr(
            "version_id", "'pending' AS status", "0L AS classes"
        )
        bulk_load.set_statuses(load, pending_statuses)
    return requeued
