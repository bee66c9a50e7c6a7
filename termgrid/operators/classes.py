"""Build classes from timetable rows and resolve their dimension ids to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import date_value, time_text
from termgrid.operators.partitioning import join_lookup, with_costly_columns
from termgrid.operators.registration import join_by_name


def with_class_times(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``start_time``, ``end_time`` and ``class_date``, parsed from each timetable row."""
    return with_costly_columns(
        rows,
        start_time=time_text("inicio", strict),
        end_time=time_text("fim", strict),
        class_date=date_value("dia"),
    )


def build_classes(
    rows: DataFrame, shifts: DataFrame, rooms: DataFrame, weekdays: DataFrame
) -> DataFrame:
    """Build one class per row and matching combination of shift, room and weekday.

    Shifts are joined by name only. Rows without a matching shift are dropped; an unmatched room or
    weekday leaves that id null. The columns of ``rows`` are preserved, and ``enrollment``,
    ``capacity`` and ``weekday_name`` are added for the quality rules.
    """
    rooms = rooms.selectExpr("room_id", "name AS sala_aula", "capacity")
    weekdays = weekdays.selectExpr(
        "weekday_id", "abbreviation dia_da_semana", "name weekday_name"
    )
    return (
        join_by_name(with_class_times(rows), "turno", shifts, "shift_id", "enrollment")
        .join(rooms, "sala_aula", "left")
        .join(weekdays, "dia_da_semana", "left")
    )


def filter_latest_version(classes: DataFrame) -> DataFrame:
    """Return each shift's classes from the latest version that has classes for that shift."""
    latest_versions = classes.groupBy("shift_id").agg(
        F.max("version_id").alias("version_id")
    )
    return join_lookup(
        classes, latest_versions, ["shift_id", "version_id"], "left_semi"
    )


def denormalize_shifts(
    shifts: DataFrame, subjects: DataFrame, programs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join each shift to its programme, subject and group names; unmatched ids yield null."""
    subjects = subjects.selectExpr("subject_id", "program_id", "name AS subject_name")
    programs = programs.selectExpr("program_id", "name AS program_name")
    groups = groups.selectExpr("class_group_id", "name AS class_group_name")
    return (
        shifts.join(subjects, "subject_id", "left")
        .join(programs, "program_id", "left")
        .join(groups, "class_group_id", "left")
        .selectExpr(
            "shift_id",
            "program_name",
            "subject_name",
            "name AS shift_name",
            "class_group_name",
            "enrollment",
        )
    )
