"""Detection of overlapping classes that share a room or a student group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.text import split_member_groups
from termgrid.operators.components import with_components
from termgrid.operators.intervals import (
    find_overlapping_bookings,
    find_overlapping_row_pairs,
    contested,
    to_valid_intervals,
)
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.sources.warehouse import Warehouse


def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of classes from different shifts that overlap in the same room."""
    classes = views.timed_classes(Warehouse(spark, data_dir))
    return _find_double_bookings(classes, ["version_id", "room_id", "class_date"])


def current_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings in the current timetable, including those across versions.

    An upload may cover only part of a school, so its classes can clash with classes that are still
    current from an earlier upload, even if neither version has an internal clash.
    """
    classes = to_valid_intervals(views.current_classes(Warehouse(spark, data_dir)))
    return _find_double_bookings(classes, ["room_id", "class_date"])


def class_group_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping shifts that share a student group, including through joint class groups."""
    return (
        _find_group_clashes(Warehouse(spark, data_dir))
        .groupBy("version_id", "member_group", "shift_id_a", "shift_id_b")
        .agg(
            F.sum("class_pairs").alias("clashing_pairs"),
            F.count_distinct("class_date").alias("clash_days"),
            F.min("class_date").alias("first_date"),
        )
    )


def clash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each version's connected components of clashing shifts, which must be fixed together."""
    warehouse = Warehouse(spark, data_dir)
    clashes = run_concurrently(
        spark,
        lambda: _find_room_clashes(warehouse),
        lambda: _find_group_clashes(warehouse),
    )
    edges = materialize(
        union_all(clashes)
        .selectExpr("version_id", "shift_id_a AS a", "shift_id_b AS b")
        .distinct()
    )
    nodes = (
        edges.selectExpr("version_id", "explode(array(a, b)) AS node")
        .groupBy("version_id", "node")
        .agg(F.count("*").alias("direct_clashes"))
    )
    return with_components(nodes, edges, ["version_id"]).selectExpr(
        "version_id",
        "node AS shift_id",
        "component AS cluster_id",
        "component_size AS cluster_size",
        "direct_clashes",
    )


def class_group_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (blocks) of student groups linked by joint classes.

    Different blocks share no classes, so each can be scheduled independently.
    """
    warehouse = Warehouse(spark, data_dir)
    memberships = materialize(
        warehouse.read("class_groups")
        .join(
            warehouse.read("shifts").select("class_group_id").distinct(),
            "class_group_id",
        )
        .groupBy(F.sort_array(split_member_groups("name")).alias("members"))
        .agg(F.min("class_group_id").alias("joint"))
        .selectExpr(
            "joint",
            "size(members) AS size",
            "members[0] AS hub",
            "explode(members) node",
        )
    )
    edges = memberships.selectExpr("node AS a", "hub AS b")
    return with_components(_count_neighbors(memberships), edges).selectExpr(
        "node AS member_group",
        "component AS block_name",
        "component_size AS block_size",
        "direct_ties",
    )


def _count_neighbors(memberships: DataFrame) -> DataFrame:
    """Count the distinct neighbors that share a ``joint`` class group with each ``node``.

    A node's largest class group is counted from its size, which avoids generating its member
    pairs. Only the node's other class groups are searched for additional neighbors.
    """
    largest_groups = memberships.groupBy("node").agg(
        F.max(F.struct("size", "joint")).alias("largest")
    )
    neighbors = memberships.selectExpr("joint", "node AS companion")
    extra_neighbor_counts = (
        join_lookup(memberships, largest_groups, "node")
        .filter("joint != largest.joint")
        .join(neighbors, "joint")
        .select("node", "companion", "largest.joint")
        .distinct()
        .join(neighbors, ["joint", "companion"], "left_anti")
        .groupBy("node")
        .count()
    )
    return largest_groups.join(extra_neighbor_counts, "node", "left").selectExpr(
        "node", "largest.size - 1 + coalesce(count, 0) AS direct_ties"
    )


def _find_double_bookings(classes: DataFrame, day_keys: list[str]) -> DataFrame:
    bookings = classes.filter("room_id IS NOT NULL")
    intervals = bookings.select(*day_keys, "schedule_id", "shift_id", "starts", "ends")
    return find_overlapping_row_pairs(intervals, day_keys, "shift_id", "schedule_id")


def _find_room_clashes(warehouse: Warehouse) -> DataFrame:
    return _find_shift_clashes(
        views.timed_classes(warehouse).filter("room_id IS NOT NULL"), "room_id"
    )


def _find_group_clashes(warehouse: Warehouse) -> DataFrame:
    return _find_shift_clashes(views.attended_classes(warehouse), "member_group")


def _find_shift_clashes(classes: DataFrame, resource_col: str) -> DataFrame:
    """Return each overlap between two shifts on a resource, with its ``class_pairs`` count."""
    day_keys = ["version_id", resource_col, "class_date"]
    intervals = contested(
        classes.select(*day_keys, "shift_id", "starts", "ends"), day_keys, "shift_id"
    )
    return find_overlapping_bookings(intervals, day_keys, "shift_id").selectExpr(
        *day_keys,
        "a.shift_id AS shift_id_a",
        "b.shift_id AS shift_id_b",
        "a.copies * b.copies AS class_pairs",
    )
