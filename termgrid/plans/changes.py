"""Change tracking for shifts across consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import date_value, time_to_hhmmss
from termgrid.operators.history import collapse_to_version_ranges, with_previous_version
from termgrid.operators.partitioning import repartition_small_scan, with_costly_columns
from termgrid.operators.resolution import first_per_key
from termgrid.operators.rules import RULES, count_by_rule
from termgrid.plans import views
from termgrid.runtime import limit_task_size, materialize
from termgrid.sources.warehouse import Warehouse


def shift_enrollment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``enrollment_history``: each shift's version ranges with unchanged enrollment.

    Uses the shift's first row in each version. The latest range has a null ``to_version_id``.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    enrollments = (
        warehouse.read("staging_rows")
        .filter("turno IS NOT NULL AND inscritos_no_turno IS NOT NULL")
        .groupBy("turno", "version_id", F.col("inscritos_no_turno").alias("enrollment"))
        .agg(F.min("row_id").alias("row_id"))
    )
    per_version = materialize(
        first_per_key(enrollments, ["turno", "version_id"], "row_id")
    )
    with warehouse.begin() as load:
        return load.replace(
            "enrollment_history",
            collapse_to_version_ranges(per_version, "turno", "enrollment"),
        )


def class_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classes each staged version keeps, moves to another room, adds and removes.

    Each shift is compared with the last version that contained it. Rows match one-to-one, so the
    number of matches in a group of equal rows is the minimum of its before and after counts, which
    avoids a row-level self-join.
    """
    rows = Warehouse(spark, data_dir).read("staging_rows").filter("turno IS NOT NULL")
    version_pairs = with_previous_version(
        rows.select("turno", "version_id").distinct(), "turno"
    )
    comparisons = version_pairs.filter("previous IS NOT NULL").selectExpr(
        "turno",
        "previous.version_id AS earlier",
        "version_id AS later",
        "explode(array(previous.version_id, version_id)) AS version_id",
    )
    slot_cols = {
        "day": date_value("dia"),
        "starts": time_to_hhmmss("inicio"),
        "ends": time_to_hhmmss("fim"),
    }
    # Unchanged groups need no matching by slot, so null out their slot to aggregate them together.
    changed_slot_cols = [
        F.expr(f"if(before = after, NULL, {column})") for column in slot_cols
    ]
    comparison_keys = ["turno", "later", "earlier"]
    sums = [F.sum(column).alias(column) for column in ("before", "after")]
    changes = (
        with_costly_columns(repartition_small_scan(rows, "row_id"), **slot_cols)
        .join(comparisons, ["turno", "version_id"])
        .groupBy(*comparison_keys, *slot_cols, "sala_aula")
        .agg(
            F.expr("count_if(version_id = earlier) AS before"),
            F.expr("count_if(version_id = later) AS after"),
        )
        .groupBy(*comparison_keys, *changed_slot_cols)
        .agg(*sums, F.expr("sum(least(before, after)) AS kept"))
        .groupBy(*comparison_keys)
        .agg(
            *sums,
            F.sum("kept").alias("kept"),
            F.expr("sum(least(before, after)) AS paired"),
        )
        .selectExpr(
            "turno",
            "later AS version_id",
            "earlier AS previous_version_id",
            "kept",
            "paired - kept AS room_changed",
            "after - paired AS added",
            "before - paired AS removed",
        )
    )
    # Each row is compared twice: with the previous version and with the next.
    with limit_task_size(spark, 2 * rows.count()):
        return materialize(changes)


def issue_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify issues as new, persisting or resolved per shift, rule and processed version."""
    warehouse = Warehouse(spark, data_dir)
    counts = materialize(
        views.with_rules(warehouse, views.processed_classes(warehouse))
        .groupBy("shift_id", "version_id")
        .agg(*count_by_rule())
    )
    stack_args = ", ".join(f"'{rule}', previous.{rule}, {rule}" for rule in RULES)
    trend = (
        F.when(F.col("issues_before") == 0, "new")
        .when(F.col("issues_after") == 0, "resolved")
        .otherwise("persisting")
    )
    return (
        with_previous_version(counts, "shift_id", *RULES)
        .selectExpr(
            "*",
            f"stack({len(RULES)}, {stack_args}) AS (rule_name, issues_before, issues_after)",
        )
        .filter("issues_before + issues_after > 0")
        .select(
            "shift_id",
            "version_id",
            "rule_name",
            F.col("previous.version_id").alias("previous_version_id"),
            "issues_before",
            "issues_after",
            trend.alias("trend"),
        )
    )
