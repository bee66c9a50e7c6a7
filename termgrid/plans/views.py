"""Views over the warehouse tables, shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termgrid.functions.text import split_member_groups
from termgrid.operators.classes import denormalize_shifts, filter_latest_version
from termgrid.operators.intervals import to_valid_intervals
from termgrid.operators.partitioning import join_lookup, materialize_join_keys
from termgrid.operators.rules import with_rule_flags
from termgrid.sources import uploads
from termgrid.sources.warehouse import Warehouse

# The upload queue is owned by the uploader, so loads record status changes in this table instead.
VERSION_OUTCOMES = "version_outcomes"

# Tables of corrected files that supersede queued ones, and of digests of files that failed to load.
CORRECTED_FILES = "corrected_files"
REFUSED_FILES = "refused_files"

# Feed state is bucketed by key range, so lookups for new rows read only the matching buckets.
# Bucket ids wrap around, which bounds the number of partition directories.
ROW_BUCKET_EXPR = "pmod(shiftright(row_id, 20), 1024)"
VERSION_BUCKET_EXPR = "pmod(shiftright(version_id, 10), 1024)"

# Columns of a denormalized class, with names in place of dimension ids.
TIMETABLE_COLUMNS = [
    "version_id",
    "program_name",
    "subject_name",
    "shift_name",
    "class_group_name",
    "enrollment",
    "room_name",
    "weekday_name",
    "start_time",
    "end_time",
    "class_date",
    "requested_features",
    "real_features",
]


def version_statuses(tables: Warehouse, needs_queue: bool = True) -> DataFrame:
    """Return each version's ``status`` from its load outcome, falling back to the upload queue."""
    if not tables.has(VERSION_OUTCOMES):
        read = tables.read if needs_queue else tables.read_or_empty
        return read("schedule_versions").select("version_id", "status")
    outcomes = tables.read(VERSION_OUTCOMES).selectExpr(
        "version_id", "status AS outcome"
    )
    return (
        tables.read_or_empty("schedule_versions")
        .join(outcomes, "version_id", "full")
        .selectExpr("version_id", "coalesce(outcome, status) AS status")
    )


def filter_unfinished_versions(tables: Warehouse, df: DataFrame) -> DataFrame:
    """Exclude rows whose version a load has already marked as processed or failed."""
    if not tables.has(VERSION_OUTCOMES):
        return df
    finished = tables.read(VERSION_OUTCOMES).filter("status != 'pending'")
    return join_lookup(df, finished, "version_id", "left_anti")


def files_to_load(tables: Warehouse, files: DataFrame) -> DataFrame:
    """Return files for unfinished versions, plus new files for versions the bulk load rejected.

    Only ids and digests are joined, so file contents are not shuffled as long as the selected ids
    can be broadcast.
    """
    if not tables.has(VERSION_OUTCOMES):
        return files
    ids_to_load = filter_unfinished_versions(tables, files.select("version_id"))
    if tables.has(REFUSED_FILES):
        failed = tables.read(VERSION_OUTCOMES).filter(
            "status = 'error' AND classes = 0"
        )
        failed = failed.join(tables.read(REFUSED_FILES), "version_id", "left_semi")
        retries = files.join(
            materialize_join_keys(failed.select("version_id")),
            "version_id",
            "left_semi",
        )
        ids_to_load = ids_to_load.union(
            exclude_failed_files(tables, retries).select("version_id")
        )
    return files.join(materialize_join_keys(ids_to_load), "version_id", "left_semi")


def exclude_failed_files(tables: Warehouse, files: DataFrame) -> DataFrame:
    """Return the ``version_id`` and ``digest`` of non-empty files that have not failed before."""
    digests = files.filter("length(binary_file) > 0").select(
        "version_id", uploads.digest()
    )
    if not tables.has(REFUSED_FILES):
        return digests
    return digests.join(tables.read(REFUSED_FILES), digests.columns, "left_anti")


def exclude_written_rows(tables: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Exclude rows whose ``row_id`` an earlier load already wrote to the bucketed ``table``."""
    if not tables.has_written(table):
        return df
    return df.join(tables.read_near(table, df).select("row_id"), "row_id", "left_anti")


def queued_files(tables: Warehouse, condition: str = "true") -> DataFrame:
    """Return the ``version_id`` and ``binary_file`` of queue entries matching ``condition``.

    A corrected file supersedes its version's entry and is included regardless of ``condition``.
    """
    queued = (
        tables.read("schedule_versions")
        .filter(condition)
        .select("version_id", "binary_file")
    )
    if not tables.has(CORRECTED_FILES):
        return queued
    corrected = tables.read(CORRECTED_FILES)
    corrected_ids = materialize_join_keys(corrected.select("version_id"))
    return queued.join(corrected_ids, "version_id", "left_anti").unionByName(corrected)


def pending_uploads(tables: Warehouse) -> DataFrame:
    """Return the ``version_id`` and ``binary_file`` of queued versions waiting to be loaded."""
    return files_to_load(tables, queued_files(tables, "status = 'pending'"))


def processed_versions(tables: Warehouse) -> DataFrame:
    """Return the ``version_id`` of every fully loaded version."""
    return version_statuses(tables).filter("status = 'processed'").select("version_id")


def processed_classes(tables: Warehouse) -> DataFrame:
    """Return the classes in processed versions."""
    return tables.read("schedules").join(
        processed_versions(tables), "version_id", "left_semi"
    )


def timed_classes(tables: Warehouse) -> DataFrame:
    """Return the classes in processed versions that have a date and a positive duration."""
    return to_valid_intervals(processed_classes(tables))


def current_classes(tables: Warehouse) -> DataFrame:
    """Return each shift's classes from the latest processed version containing that shift."""
    return filter_latest_version(processed_classes(tables))


def with_rules(tables: Warehouse, classes: DataFrame) -> DataFrame:
    """Add flags for the three quality rules, evaluated against the warehouse tables."""
    return with_rule_flags(
        classes,
        *map(tables.read, ("shifts", "class_rooms", "weekdays", "schedule_features")),
    )


def shift_names(tables: Warehouse) -> DataFrame:
    """Return denormalized shifts with their shift, programme, subject and class group names."""
    return denormalize_shifts(
        *map(tables.read, ("shifts", "subjects", "academic_programs", "class_groups"))
    )


def with_names(tables: Warehouse, classes: DataFrame) -> DataFrame:
    """Enrich classes with shift, room and weekday attributes; unmatched ids produce nulls."""
    rooms = tables.read("class_rooms").selectExpr(
        "room_id", "name AS room_name", "capacity"
    )
    weekdays = tables.read("weekdays").selectExpr(
        "weekday_id", "name AS weekday_name", "abbreviation AS weekday_abbreviation"
    )
    return (
        classes.join(shift_names(tables), "shift_id", "left")
        .join(rooms, "room_id", "left")
        .join(weekdays, "weekday_id", "left")
    )


def shift_programs(tables: Warehouse) -> DataFrame:
    """Return the ``subject_id``, ``program_id`` and enrolment of shifts whose subject exists."""
    return (
        tables.read("shifts")
        .join(tables.read("subjects"), "subject_id")
        .select("shift_id", "subject_id", "program_id", "enrollment")
    )


def shift_groups(tables: Warehouse) -> DataFrame:
    """Return the student groups (``members``) of each shift whose class group exists."""
    groups = tables.read("class_groups").withColumn(
        "members", split_member_groups("name")
    )
    return (
        tables.read("shifts")
        .join(groups, "class_group_id")
        .select("shift_id", "members")
    )


def attended_classes(tables: Warehouse) -> DataFrame:
    """Return one row per timed class and attending student group (``member_group``)."""
    members = shift_groups(tables).selectExpr(
        "shift_id", "explode(members) AS member_group"
    )
    return timed_classes(tables).join(members, "shift_id")
