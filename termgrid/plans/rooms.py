"""Room utilization, room availability and reassignment of classes in unsuitable rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import (
    CLOSING_SECONDS,
    OPENING_SECONDS,
    format_seconds_as_time,
    week_start,
)
from termgrid.operators import vacancies
from termgrid.operators.intervals import sweep_intervals
from termgrid.operators.partitioning import join_lookup, spread
from termgrid.operators.rules import with_inadequate_flag, with_overcrowded
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.sources.warehouse import Warehouse

_ROOM_DAY_KEY = ["version_id", "room_id", "class_date"]


def room_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked time and seat utilization per version, room and week.

    ``booked_seconds`` sums all class durations, while ``occupied_seconds`` counts overlaps once.
    """
    tables = Warehouse(spark, data_dir)
    classes = views.timed_classes(tables).join(tables.read("shifts"), "shift_id")
    aggregations = {
        "classes": F.count("*"),
        "booked_seconds": F.expr("sum(ends - starts)"),
        "student_seconds": F.expr("sum((ends - starts) * double(enrollment))"),
    }
    return (
        sweep_intervals(
            classes,
            _ROOM_DAY_KEY,
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .groupBy("version_id", "room_id", week_start("class_date").alias("week_start"))
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.expr(
                "sum(greatest(ends - greatest(starts, reach), 0)) AS occupied_seconds"
            ),
        )
        .join(tables.read("class_rooms"), "room_id")
        .selectExpr(
            "version_id",
            "room_id",
            "week_start",
            "classes",
            "booked_seconds",
            "occupied_seconds",
            "if(capacity > 0, student_seconds / (double(booked_seconds) * capacity), NULL)"
            " AS seat_fill",
        )
    )


def free_room_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's free periods within opening hours on each version's teaching days."""
    classes = materialize(
        views.timed_classes(Warehouse(spark, data_dir)).select(
            *_ROOM_DAY_KEY, "starts", "ends"
        )
    )
    bookings = classes.filter("room_id IS NOT NULL")
    overlaps_opening_hours = f"starts < {CLOSING_SECONDS} AND ends > {OPENING_SECONDS}"

    # Each gap either precedes a class or follows the last class of the day.
    is_last = (
        F.lead("starts")
        .over(Window.partitionBy(*_ROOM_DAY_KEY).orderBy("starts"))
        .isNull()
    )
    gap_before = f"greatest(reach, {OPENING_SECONDS}), starts"
    gap_after = f"if(is_last, greatest(reach, ends), NULL), {CLOSING_SECONDS}"
    gaps = (
        sweep_intervals(bookings.filter(overlaps_opening_hours), _ROOM_DAY_KEY)
        .withColumn("is_last", is_last)
        .selectExpr(
            *_ROOM_DAY_KEY, f"stack(2, {gap_before}, {gap_after}) AS (begins, until)"
        )
    )

    # Shuffle dates as one array per year, and explode them only after repartitioning by room.
    year = F.year("class_date").alias("year")
    teaching_days = classes.groupBy("version_id", year).agg(
        F.collect_set("class_date").alias("taught")
    )
    booked_days = bookings.groupBy("version_id", "room_id").agg(
        F.expr(f"collect_set(if({overlaps_opening_hours}, class_date, NULL)) AS used")
    )
    free_days = spread(
        join_lookup(booked_days, teaching_days, "version_id"), "version_id", "room_id"
    ).selectExpr(
        "version_id",
        "room_id",
        "explode(array_except(taught, used))",
        str(OPENING_SECONDS),
        str(CLOSING_SECONDS),
    )
    return (
        gaps.union(free_days)
        .filter("until > begins")
        .select(
            *_ROOM_DAY_KEY,
            format_seconds_as_time("begins").alias("free_from"),
            format_seconds_as_time("until").alias("free_until"),
            F.expr("until - begins AS free_seconds"),
        )
    )


def suggest_replacement_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a room for each class that is overcrowded or missing a requested feature.

    Picks the smallest free room with enough capacity and all requested features. Only rooms used
    in the same version are considered, and multiple classes may get the same suggestion.
    """
    tables = Warehouse(spark, data_dir)
    rooms = tables.read("class_rooms")
    links = tables.read("schedule_features")
    classes = _placed_classes(tables)
    requested_features = links.filter("feature_type = 'requested'").select(
        "schedule_id", "feature_id"
    )
    flagged = (
        with_inadequate_flag(
            with_overcrowded(classes, tables.read("shifts"), rooms), links
        )
        .filter("enrollment IS NOT NULL AND (overcrowded OR inadequate)")
        .join(requested_features, "schedule_id", "left")
        .groupBy("schedule_id", *vacancies.SPAN_KEY, "enrollment")
        .agg(F.sort_array(F.collect_list("feature_id")).alias("features"))
    )
    flagged, room_bits = run_concurrently(
        spark,
        lambda: materialize(flagged),
        lambda: vacancies.assign_room_bits(classes, rooms),
    )
    return vacancies.with_best_vacancy(
        flagged,
        room_bits,
        vacancies.build_feature_bitmaps(classes, links, room_bits),
        vacancies.build_room_bookings(classes, room_bits),
    ).selectExpr(
        "schedule_id",
        "version_id",
        "candidates",
        "best.room_id AS suggested_room_id",
        "best.capacity AS suggested_capacity",
    )


def reassign_overcrowded_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign overcrowded classes to free rooms with enough capacity, without double booking.

    ``new_room_id`` is null only if no such room is left. Vacated rooms stay blocked, so each move
    can be applied independently of the others.
    """
    tables = Warehouse(spark, data_dir)
    rooms = tables.read("class_rooms")
    classes = _placed_classes(tables)
    overcrowded = with_overcrowded(classes, tables.read("shifts"), rooms).filter(
        "overcrowded"
    )
    overcrowded, room_bits = run_concurrently(
        spark,
        lambda: materialize(overcrowded),
        lambda: vacancies.assign_room_bits(classes, rooms),
    )
    moves = vacancies.assign_rooms(
        overcrowded, room_bits, vacancies.build_room_bookings(classes, room_bits)
    )
    return overcrowded.selectExpr(
        "schedule_id", "version_id", "enrollment", "room_id AS old_room_id"
    ).join(moves.withColumnRenamed("room_id", "new_room_id"), "schedule_id", "left")


def _placed_classes(tables: Warehouse) -> DataFrame:
    columns = ["schedule_id", "shift_id", "room_id", *vacancies.SPAN_KEY]
    return materialize(views.timed_classes(tables).select(*columns))
