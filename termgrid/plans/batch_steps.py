"""Standalone jobs for each step of the row-level load, each run over all of ``batch_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.text import clean_list_items
from termgrid.operators.links import explode_row_features
from termgrid.operators.partitioning import join_lookup
from termgrid.operators.resolution import (
    first_per_key,
    parse_raw_fields,
    with_rejection_reason,
)
from termgrid.plans import entities, views
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import FEATURE_LISTS, SHIFT_FIELDS
from termgrid.sources.warehouse import Warehouse


def audit_batch_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's missing batches and count its redelivered and truncated batches.

    Batches are numbered consecutively from 1, so each gap is listed in ``missing_ranges``. Missing
    batches after the last one received cannot be detected. A redelivery counts as truncated if some
    rows of the batch were received more often than others.
    """
    batches = (
        Warehouse(spark, data_dir)
        .read("batch_rows")
        .groupBy("version_id", "batch_no", "row_id", "sent_at")
        .count()
        .groupBy("version_id", "batch_no")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("max(count) > 1 AS repeated"),
            F.expr("min(count) < max(count) AS cut_short"),
            F.max("sent_at").alias("sent_at"),
        )
    )
    return (
        batches.groupBy("version_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("batches"),
            F.count_if("repeated").alias("repeated_batches"),
            F.count_if("cut_short").alias("cut_short_batches"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .join(_find_missing_batch_ranges(batches), "version_id", "left")
        .withColumn("missing_ranges", F.coalesce("missing_ranges", F.array()))
        .withColumn(
            "missing_batches",
            F.expr(
                "aggregate(missing_ranges, 0L, (sum, gap) -> sum + gap.last - gap.first + 1)"
            ),
        )
    )


def validate_batch_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split batch rows into ``loadable_rows`` and ``rejected_rows``; return the rejected rows."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rows = materialize(with_rejection_reason(warehouse.read("batch_rows").distinct()))
    valid_rows = rows.filter("reason IS NULL").drop("reason", "bad_value")
    with warehouse.begin() as load:
        _, rejected_rows = run_concurrently(
            spark,
            lambda: load.replace("loadable_rows", valid_rows),
            lambda: load.replace("rejected_rows", rows.filter("reason IS NOT NULL")),
        )
    return rejected_rows.select(
        "row_id", "version_id", "batch_no", "reason", "bad_value"
    )


def normalise_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enrollment, room, capacity, times and date from each batch row's raw text."""
    return (
        parse_raw_fields(Warehouse(spark, data_dir).read("batch_rows"))
        .select(
            "row_id",
            "version_id",
            "enrollment",
            "room_name",
            "capacity",
            "start_time",
            "end_time",
            "class_date",
        )
        .distinct()
    )


def find_or_create_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each shift name in the batches, creating missing shifts from their first row."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rows = parse_raw_fields(warehouse.read("batch_rows").dropna(subset=SHIFT_FIELDS))
    descriptions = materialize(entities.extract_shift_descriptions(rows, "row_id"))
    existing = warehouse.read_or_empty("shifts").selectExpr(
        "shift_id", "shift_id stored_shift_id"
    )

    with warehouse.begin() as load:
        resolved = entities.resolve_shifts(load, descriptions, "row_id")

    return (
        descriptions.groupBy(F.col("turno").alias("name"))
        .agg(F.min("row_id").alias("first_row_id"))
        .join(resolved, "name")
        .join(existing, "shift_id", "left")
        .join(views.shift_names(warehouse), "shift_id")
        .select(
            "name",
            "stored_shift_id",
            "first_row_id",
            "program_name",
            "subject_name",
            "class_group_name",
            "enrollment",
        )
    )


def find_or_create_rooms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each room in the batches, creating missing rooms with their first row's capacity."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rooms = materialize(
        entities.extract_rooms(parse_raw_fields(warehouse.read("batch_rows")), "row_id")
    )
    existing = first_per_key(
        warehouse.read_or_empty("class_rooms"), ["name"], "room_id"
    )

    with warehouse.begin() as load:
        entities.find_or_create(load, "class_rooms", rooms.drop("row_id"), ["name"])

    return (
        rooms.withColumnRenamed("capacity", "stated")
        .join(existing, "name", "left")
        .selectExpr(
            "name",
            "room_id AS stored_room_id",
            "row_id AS first_row_id",
            "if(room_id IS NULL, stated, capacity) AS capacity",
        )
    )


def find_or_create_weekdays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each weekday abbreviation in the batches, creating missing ones without a name."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    weekdays = materialize(
        warehouse.read("batch_rows")
        .filter("dia_da_semana IS NOT NULL")
        .groupBy(F.col("dia_da_semana").alias("abbreviation"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count_distinct("row_id").alias("row_count"),
        )
    )
    existing = first_per_key(
        warehouse.read_or_empty("weekdays"), ["abbreviation"], "weekday_id"
    )

    with warehouse.begin() as load:
        entities.find_or_create(
            load, "weekdays", weekdays.select("abbreviation"), ["abbreviation"]
        )

    return weekdays.join(existing, "abbreviation", "left").selectExpr(
        "abbreviation",
        "weekday_id AS stored_weekday_id",
        "name",
        "first_row_id",
        "row_count",
    )


def link_features_by_row(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each valid batch row to the features it lists, creating any missing features.

    The links overwrite the ``batch_row_features`` table.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    valid_rows = with_rejection_reason(warehouse.read("batch_rows")).filter(
        "reason IS NULL"
    )
    rows = materialize(valid_rows.select("row_id", *FEATURE_LISTS.values()).distinct())
    existing = warehouse.read_or_empty("room_features").selectExpr(
        "feature_id", "feature_id AS stored_feature_id"
    )

    with warehouse.begin() as load:
        features = entities.resolve_features(load, rows).withColumnRenamed(
            "name", "feature_name"
        )
        exploded = explode_row_features(rows, clean_list_items, "row_id")
        links = load.replace(
            "batch_row_features", join_lookup(exploded, features, "feature_name")
        )

    return links.join(existing, "feature_id", "left").select(
        "row_id", "feature_type", "feature_name", "stored_feature_id"
    )


def _find_missing_batch_ranges(batches: DataFrame) -> DataFrame:
    """Return the ranges of missing batch numbers for each version.

    A gap starts or ends wherever only one of two consecutive batch numbers was received.
    """
    boundaries = (
        batches.filter("batch_no > 0")
        .selectExpr("version_id", "explode(array(batch_no - 1, batch_no)) AS edge")
        .groupBy("version_id", "edge")
        .count()
        .filter("count = 1")
        .groupBy("version_id")
        .agg(F.expr("array_prepend(sort_array(collect_list(edge)), 0) AS edges"))
    )
    gap = "struct(edges[i - 1] + 1 AS first, edges[i] AS last)"
    gaps = f"transform(sequence(1, size(edges) - 2, 2), i -> {gap})"
    return boundaries.selectExpr(
        "version_id", f"filter({gaps}, gap -> gap.last > 0) AS missing_ranges"
    )
