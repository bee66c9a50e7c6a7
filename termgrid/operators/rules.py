"""The three quality rules. Each adds a non-null boolean column named after the rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import time_text

# User-facing issue types and descriptions, and the default unwanted time slot.
ISSUE_TYPES = {
    "overcrowded": "sobrelotação",
    "inadequate": "desadequado",
    "unwanted": "horário indesejado",
}
ISSUE_DESCRIPTIONS = {
    "overcrowded": "Turno com %d alunos excede a capacidade da sala (%d)",
    "inadequate": "Aula em sala desadequada",
    "unwanted": "Aula às 8h00 da manhã no sábado",
}
UNWANTED_WEEKDAY = "Sábado"
UNWANTED_START = "08:00:00"

RULES = list(ISSUE_TYPES)


def overcrowded() -> Column:
    """Return whether a class's ``enrollment`` exceeds its ``capacity``."""
    return F.expr("coalesce(enrollment > capacity, false)")


def unwanted(
    weekday_name: str = UNWANTED_WEEKDAY, start: str = UNWANTED_START
) -> Column:
    """Return whether a class's ``weekday_name`` and ``start_time`` match the unwanted slot."""
    matches_weekday = F.col("weekday_name") == weekday_name
    matches_start = time_text("start_time") == time_text(F.lit(start))
    return F.coalesce(matches_weekday & matches_start, F.lit(False))


def filter_overcrowded(
    classes: DataFrame, shifts: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return the classes ``with_overcrowded`` would flag, dropping other rows during the joins."""
    return (
        classes.join(shifts.select("shift_id", "enrollment"), "shift_id")
        .join(rooms.select("room_id", "capacity"), "room_id")
        .filter("enrollment > capacity")
        .withColumn("overcrowded", F.lit(True))
    )


def filter_unwanted(
    classes: DataFrame, weekdays: DataFrame, weekday_name: str, start: str
) -> DataFrame:
    """Return the classes ``with_unwanted_flag`` would flag, filtering both join inputs first."""
    return (
        classes.filter(time_text("start_time") == time_text(F.lit(start)))
        .join(
            weekdays.filter(F.col("name") == weekday_name).select("weekday_id"),
            "weekday_id",
        )
        .withColumn("unwanted", F.lit(True))
    )


def with_overcrowded(
    classes: DataFrame, shifts: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Add shift ``enrollment`` and room ``capacity``, and flag classes that exceed capacity."""
    return (
        classes.join(shifts.select("shift_id", "enrollment"), "shift_id", "left")
        .join(rooms.select("room_id", "capacity"), "room_id", "left")
        .withColumn("overcrowded", overcrowded())
    )


def with_inadequate_flag(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Flag classes that have a ``requested`` feature link with no matching ``real`` link.

    Links are aggregated into bitmaps of 64 feature ids, so about one row per class is shuffled.
    """

    def build_feature_bitmap(feature_type: str) -> Column:
        bit_expr = "shiftleft(1L, int(feature_id & 63))"
        return F.expr(
            f"bit_or(if(feature_type = '{feature_type}', {bit_expr}, 0L))"
        ).alias(feature_type)

    inadequate_classes = (
        links.groupBy("schedule_id", F.shiftright("feature_id", 6))
        .agg(build_feature_bitmap("requested"), build_feature_bitmap("real"))
        .filter("requested & ~real != 0")
        .selectExpr("schedule_id", "true AS inadequate")
        .distinct()
    )
    return classes.join(inadequate_classes, "schedule_id", "left").fillna(
        False, "inadequate"
    )


def with_unwanted_flag(
    classes: DataFrame, weekdays: DataFrame, **slot_kwargs: str
) -> DataFrame:
    """Flag classes in the ``unwanted`` slot, based on ``weekday_name`` rather than the date."""
    weekday_names = weekdays.selectExpr("weekday_id", "name AS weekday_name")
    return classes.join(weekday_names, "weekday_id", "left").withColumn(
        "unwanted", unwanted(**slot_kwargs)
    )


def with_rule_flags(
    classes: DataFrame,
    shifts: DataFrame,
    rooms: DataFrame,
    weekdays: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Add the flag columns for all three rules."""
    flagged_classes = with_unwanted_flag(
        with_overcrowded(classes, shifts, rooms), weekdays
    )
    return with_inadequate_flag(flagged_classes, links)


def issues(flagged_classes: DataFrame) -> DataFrame:
    """Return one quality issue per class and violated rule, for the flag columns present."""
    applied_rules = [rule for rule in RULES if rule in flagged_classes.columns]
    return (
        flagged_classes.filter(" OR ".join(applied_rules))
        .select(
            "schedule_id",
            "version_id",
            F.inline(F.array(*map(_issue_for_rule, applied_rules))),
        )
        .filter("issue_type IS NOT NULL")
    )


def count_by_rule() -> list[Column]:
    """Return aggregates that count the classes violating each rule, aliased to the rule name."""
    return [F.count_if(rule).alias(rule) for rule in RULES]


def _issue_for_rule(rule: str) -> Column:
    description = F.lit(ISSUE_DESCRIPTIONS[rule])
    if rule == "overcrowded":
        description = F.printf(description, "enrollment", "capacity")
    issue = F.struct(
        F.lit(ISSUE_TYPES[rule]).alias("issue_type"), description.alias("description")
    )
    return F.when(F.col(rule), issue)
