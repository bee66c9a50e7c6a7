"""Quality checks and summary reports for the stored timetable.

Individual checks run on all versions regardless of status, or only on ``version_ids`` if given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrid.operators import rules
from termgrid.operators.partitioning import materialize_join_keys
from termgrid.plans import views
from termgrid.plans.maintenance import update_enrollments
from termgrid.runtime import materialize
from termgrid.sources.warehouse import Load, Warehouse

_EXCESS_STUDENTS = (
    "sum(if(overcrowded, bigint(enrollment) - capacity, 0)) AS excess_students"
)


def issues_overcrowded(
    spark: SparkSession, data_dir: str, version_ids: Sequence[int] | None = None
) -> DataFrame:
    """Flag classes whose shift enrollment exceeds the room capacity."""
    tables = Warehouse(spark, data_dir)
    classes = _classes(tables, version_ids)
    shifts = tables.read("shifts")
    rooms = tables.read("class_rooms")
    return rules.issues(rules.filter_overcrowded(classes, shifts, rooms))


def issues_inadequate_room(
    spark: SparkSession, data_dir: str, version_ids: Sequence[int] | None = None
) -> DataFrame:
    """Flag classes whose room lacks a requested feature."""
    tables = Warehouse(spark, data_dir)
    classes = _classes(tables, version_ids)
    return rules.issues(
        rules.with_inadequate_flag(classes, _links(tables, classes, version_ids))
    )


def issues_unwanted_slot(
    spark: SparkSession,
    data_dir: str,
    weekday_name: str = rules.UNWANTED_WEEKDAY,
    start: str = rules.UNWANTED_START,
    version_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Flag classes that start on the given weekday and time (Saturday at 08:00 by default)."""
    tables = Warehouse(spark, data_dir)
    classes = _classes(tables, version_ids)
    return rules.issues(
        rules.filter_unwanted(classes, tables.read("weekdays"), weekday_name, start)
    )


def refresh_quality_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild ``quality_issues`` by running all three rules on the processed versions.

    If ``version_ids`` is given, only those versions are read and only their issues are replaced.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    with warehouse.begin() as load:
        if version_ids is None:
            issues = rules.issues(_classes_with_rule_flags(warehouse))
            return load.replace("quality_issues", issues, by_version=True)
        versions = views.processed_versions(warehouse).filter(
            F.col("version_id").isin(*version_ids)
        )
        return recheck_versions(load, versions, version_ids)


def recheck_affected_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update enrollments and recheck only the current versions of the changed shifts.

    Returns every issue in ``quality_issues`` before or after the update, with its
    ``old_description`` and ``description``. Builds the table first if ``out_dir`` lacks it.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    if not warehouse.has_written("quality_issues"):
        refresh_quality_issues(spark, data_dir, warehouse.folder)
        warehouse = Warehouse(spark, warehouse.folder)
    old_issues = warehouse.read("quality_issues").withColumnRenamed(
        "description", "old_description"
    )

    # Commit shifts and issues atomically; otherwise a crash would lose track of stale versions.
    with warehouse.begin() as load:
        shifts = update_enrollments(load)
        affected_versions = materialize(
            views.processed_classes(warehouse)
            .join(shifts.filter("changed"), "shift_id", "left_semi")
            .groupBy("shift_id")
            .agg(F.max("version_id").alias("version_id"))
            .selectExpr("version_id", "true AS rechecked")
            .distinct()
        )
        recheck_versions(load, affected_versions, shifts=shifts)

    join_keys = ["schedule_id", "issue_type", "version_id"]
    return (
        old_issues.join(warehouse.read("quality_issues"), join_keys, "full")
        .join(affected_versions, "version_id", "left")
        .fillna(False, "rechecked")
        .select(*join_keys, "rechecked", "old_description", "description")
    )


def recheck_versions(
    load: Load,
    versions: DataFrame,
    scan_version_ids: Sequence[int] | None = None,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Recompute, overwrite and return the quality issues for ``versions``.

    ``scan_version_ids`` limits the scan to those ids and must cover all of ``versions``.
    ``shifts`` overrides the stored shifts table.
    """
    tables = load.warehouse
    version_keys = materialize_join_keys(versions.select("version_id"))
    classes = _classes(tables, scan_version_ids).join(
        version_keys, "version_id", "left_semi"
    )
    flagged = rules.with_rule_flags(
        classes,
        tables.read("shifts") if shifts is None else shifts,
        *map(tables.read, ("class_rooms", "weekdays")),
        _links(tables, classes, scan_version_ids),
    )
    return load.replace_versions("quality_issues", rules.issues(flagged), versions)


def version_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each processed version by how many of its classes violate the quality rules."""
    tables = Warehouse(spark, data_dir)
    scores = (
        _classes_with_rule_flags(tables)
        .groupBy("version_id")
        .agg(
            F.count("*").alias("classes"),
            *rules.count_by_rule(),
            F.count_if(F.greatest(*rules.RULES)).alias("flagged_classes"),
            F.expr(_EXCESS_STUDENTS),
        )
    )
    return (
        views.processed_versions(tables)
        .join(scores, "version_id", "left")
        .fillna(0)
        .withColumn(
            "clean_share", F.expr("try_divide(classes - flagged_classes, classes)")
        )
    )


def issue_rollup_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up issue counts by processed version, program and subject, with subtotals."""
    tables = Warehouse(spark, data_dir)
    group_cols = ["version_id", "program_id", "subject_id"]
    count_cols = ["classes", *rules.RULES]
    level = F.expr(
        "elt(int(bit_count(grouping_id())) + 1, 'subject', 'program', 'version')"
    )
    return (
        _classes_with_rule_flags(tables)
        .groupBy("version_id", "shift_id")
        .agg(F.count("*").alias("classes"), *rules.count_by_rule())
        .join(views.shift_programs(tables), "shift_id")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .select("level", *group_cols, *count_cols)
    )


def top_overcrowded_rooms(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each program's ``top`` rooms by total excess students in the current timetable."""
    tables = Warehouse(spark, data_dir)
    rank_window = Window.partitionBy("program_id").orderBy(
        F.desc("excess_students"), "room_id"
    )
    return (
        views.current_classes(tables)
        .transform(
            rules.with_overcrowded, tables.read("shifts"), tables.read("class_rooms")
        )
        .filter("overcrowded")
        .join(views.shift_programs(tables).drop("enrollment"), "shift_id")
        .groupBy("program_id", "room_id")
        .agg(
            F.count("*").alias("overcrowded_classes"),
            F.expr(_EXCESS_STUDENTS),
            F.max("enrollment").alias("max_enrollment"),
        )
        .select(
            "program_id",
            "room_id",
            F.row_number().over(rank_window).alias("room_rank"),
            "overcrowded_classes",
            "excess_students",
            "max_enrollment",
        )
        .filter(F.col("room_rank") <= top)
    )


def _classes(tables: Warehouse, version_ids: Sequence[int] | None) -> DataFrame:
    if version_ids is None:
        return tables.read("schedules")
    classes = tables.read_version("schedules", *version_ids)
    return classes.filter(F.col("version_id").isin(*version_ids))


def _links(
    tables: Warehouse, classes: DataFrame, version_ids: Sequence[int] | None
) -> DataFrame:
    if version_ids is None:
        return tables.read("schedule_features")
    links = tables.read_version("schedule_features", *version_ids)
    return links.join(classes, "schedule_id", "left_semi")


def _classes_with_rule_flags(tables: Warehouse) -> DataFrame:
    return views.with_rules(tables, views.processed_classes(tables))
