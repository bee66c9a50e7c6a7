"""Timetable repair: propose room and time changes that resolve scheduling problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import format_seconds_as_time, weekday_abbreviation
from termgrid.operators import repair, vacancies
from termgrid.operators.partitioning import join_lookup
from termgrid.operators.resolution import first_per_key
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.sources.warehouse import Warehouse

_PLACEMENT_COLUMNS = ["room_id", "weekday_id", "class_date", "start_time", "end_time"]


def repair_timetable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose a revision of each processed version that reschedules weekly series with problems.

    Writes and returns ``proposed_schedules``: every class with its proposed and original placement,
    the ``change`` type (none, room, time or room_and_time), its series' ``problems`` and the
    ``problems_left`` unresolved because no slot was available. Series without problems are never
    moved, and no move introduces a new issue or conflict.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    links = warehouse.read("schedule_features")
    flagged = views.with_rules(warehouse, views.timed_classes(warehouse))
    classes = materialize(repair.with_series(flagged, views.shift_groups(warehouse)))

    def build_room_bitmaps() -> tuple[DataFrame, DataFrame]:
        room_bits = vacancies.assign_room_bits(classes, warehouse.read("class_rooms"))
        return room_bits, materialize(
            vacancies.build_feature_bitmaps(classes, links, room_bits)
        )

    series, room_bitmaps = run_concurrently(
        spark,
        lambda: materialize(repair.summarize_series(classes, links)),
        build_room_bitmaps,
    )
    moves = repair.choose_moves(series, *room_bitmaps)
    outcomes = (
        series.filter("size(problems) > 0")
        .select(*repair.SERIES_KEY, "problems")
        .join(
            moves.select(*repair.SERIES_KEY, F.struct("*").alias("to")),
            repair.SERIES_KEY,
            "left",
        )
    )
    placements = _compute_new_placements(
        join_lookup(classes, outcomes, repair.SERIES_KEY), warehouse.read("weekdays")
    )
    proposal = (
        views.processed_classes(warehouse)
        .join(placements, "schedule_id", "left")
        .withColumn("new", F.coalesce("new", F.struct(*_PLACEMENT_COLUMNS)))
        .selectExpr(
            "schedule_id",
            "version_id",
            "shift_id",
            "new.*",
            "room_id AS old_room_id",
            "class_date AS old_class_date",
            "start_time AS old_start_time",
            "coalesce(change, 'none') AS change",
            "coalesce(problems, array()) AS problems",
            "coalesce(problems_left, array()) AS problems_left",
        )
    )
    with warehouse.begin() as load:
        return load.replace("proposed_schedules", proposal, by_version=True)


def _compute_new_placements(classes: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Derive each class's ``new`` placement and ``change`` type from its series' target, ``to``."""
    weekday_ids = weekdays.selectExpr("abbreviation", "weekday_id AS new_weekday_id")
    weekday_ids = first_per_key(weekday_ids, ["abbreviation"], "new_weekday_id")
    new_placement = F.struct(
        "to.room_id",
        F.expr("if(new_date = class_date, weekday_id, new_weekday_id) AS weekday_id"),
        F.col("new_date").alias("class_date"),
        format_seconds_as_time("to.starts").alias("start_time"),
        format_seconds_as_time("to.ends").alias("end_time"),
    )
    change_type = (
        F.when(F.isnull("to"), "none")
        .when(F.expr("to.room_id <=> room_id"), "time")
        .when(F.expr("new_date = class_date AND to.starts = starts"), "room")
        .otherwise("room_and_time")
    )
    unresolved = F.when(F.col("change") == "none", F.col("problems")).when(
        F.col("change") == "time",
        F.expr(f"array_intersect(problems, {repair.ROOM_PROBLEMS_EXPR})"),
    )
    return (
        classes.withColumn(
            "new_date", F.expr("date_add(class_date, to.weekday - weekday)")
        )
        .withColumn("abbreviation", weekday_abbreviation("new_date"))
        .transform(join_lookup, weekday_ids, "abbreviation", "left")
        .withColumns(
            {"change": change_type, "new": F.when(F.isnotnull("to"), new_placement)}
        )
        .select(
            "schedule_id",
            "new",
            "change",
            "problems",
            unresolved.alias("problems_left"),
        )
    )
