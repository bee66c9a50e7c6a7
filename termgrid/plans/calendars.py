"""Timetable reports for programs and student groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import format_seconds_as_time
from termgrid.operators.classes import with_class_times
from termgrid.operators.intervals import (
    running_totals,
    sweep_intervals,
    to_valid_intervals,
)
from termgrid.operators.partitioning import repartition_small_scan
from termgrid.plans import views
from termgrid.sources.warehouse import Warehouse


def current_timetable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``current_timetable``: each shift's classes from its latest processed version."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    timetable = views.with_names(warehouse, views.current_classes(warehouse)).select(
        "schedule_id",
        "version_id",
        "program_name",
        "subject_name",
        "shift_name",
        "class_group_name",
        "enrollment",
        "room_name",
        "weekday_name",
        "class_date",
        "start_time",
        "end_time",
    )
    with warehouse.begin() as load:
        return load.replace("current_timetable", timetable)


def peak_concurrent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each program's daily peak concurrent classes and students in the current timetable."""
    warehouse = Warehouse(spark, data_dir)
    day_keys = ["program_id", "class_date"]
    classes = to_valid_intervals(views.current_classes(warehouse)).join(
        views.shift_programs(warehouse), "shift_id"
    )
    return (
        running_totals(
            classes,
            day_keys,
            running=F.lit(1),
            students=F.expr("greatest(enrollment, 0)"),
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("starting").alias("classes"),
            F.max("running").alias("peak_classes"),
            format_seconds_as_time("min_by(moment, (-running, moment))").alias(
                "peak_time"
            ),
            F.max("students").alias("peak_students"),
        )
    )


def class_group_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student group's daily class time, gaps and longest continuous block."""
    classes = views.attended_classes(Warehouse(spark, data_dir))
    day_keys = ["version_id", "member_group", "class_date"]
    running_window = (
        Window.partitionBy(*day_keys)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sweep_intervals(classes, day_keys, F.count("*").alias("classes"))
        .withColumns(
            {
                "gap": F.expr("greatest(starts - reach, 0)"),
                "block_start": F.expr("max(if(starts <= reach, NULL, starts))").over(
                    running_window
                ),
            }
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("classes").alias("classes"),
            format_seconds_as_time("min(starts)").alias("first_start"),
            format_seconds_as_time("max(ends)").alias("last_end"),
            F.expr("int(max(ends) - min(starts) - sum(gap)) AS busy_seconds"),
            F.expr("max(ends - block_start) AS longest_block_seconds"),
            F.expr("int(sum(gap)) AS idle_seconds"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )


def weekly_class_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged classes into weekly recurring series. A skipped week ends a series."""
    series_keys = ["version_id", "turno", "sala_aula", "start_time", "end_time"]
    rows = with_class_times(
        repartition_small_scan(
            Warehouse(spark, data_dir).read("staging_rows"), "row_id"
        )
    )

    def boundary_dates_sql(offset_days: int) -> str:
        return f"sort_array(array_except(dates, transform(dates, day -> day - {offset_days})))"

    # collect_set deduplicates, so the array size is bounded by the number of calendar dates. For a
    # given weekday, the n-th series starts on the n-th date with no class the previous week and
    # ends on the n-th date with no class the following week.
    series_bounds = f"arrays_zip({boundary_dates_sql(-7)}, {boundary_dates_sql(7)})"
    return (
        rows.dropna(subset=["turno", "start_time", "end_time", "class_date"])
        .groupBy(*series_keys, F.weekday("class_date"))
        .agg(F.collect_set("class_date").alias("dates"))
        .selectExpr(*series_keys, f"inline({series_bounds}) AS (first_date, last_date)")
        .withColumn("sessions", F.expr("datediff(last_date, first_date) div 7 + 1"))
    )
