"""Warehouse maintenance: data corrections not applied at load time, and an integrity audit."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import ID_OWNERS, NATURAL_KEYS, id_of
from termgrid.sources.warehouse import Load, Warehouse

# Foreign key columns by table.
_FOREIGN_KEYS = {
    "subjects": ["program_id"],
    "shifts": ["subject_id", "class_group_id"],
    "schedules": ["version_id", "shift_id", "room_id", "weekday_id"],
    "schedule_features": ["schedule_id", "feature_id"],
}


def merge_latest_enrollments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each stored shift with the latest enrollment uploaded for its name."""
    with Warehouse.for_output(spark, data_dir, out_dir).begin() as load:
        return update_enrollments(load)


def update_enrollments(load: Load) -> DataFrame:
    """Overwrite ``shifts`` and return the old and new enrollments with a ``changed`` flag."""
    warehouse = load.warehouse
    shifts = warehouse.read_with_origin("shifts")
    latest_enrollments = (
        warehouse.read("staging_rows")
        .filter("turno IS NOT NULL AND inscritos_no_turno >= 0")
        .groupBy(F.col("turno").alias("name"), "version_id", "inscritos_no_turno")
        .agg(F.max("row_id").alias("row_id"))
        .groupBy("name")
        .agg(
            F.max(F.struct("version_id", "row_id", "inscritos_no_turno")).alias(
                "latest"
            )
        )
    )
    merged = materialize(
        join_lookup(shifts, latest_enrollments, "name", "left")
        .withColumnRenamed("enrollment", "old_enrollment")
        .withColumn(
            "enrollment", F.coalesce("latest.inscritos_no_turno", "old_enrollment")
        )
    )
    load.replace("shifts", merged.select(shifts.columns))
    return merged.selectExpr(
        "shift_id",
        "old_enrollment",
        "enrollment",
        "latest.version_id AS source_version_id",
        "enrollment != old_enrollment AS changed",
    )


def merge_duplicate_rooms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate rooms by trimmed, case-insensitive name and remap their classes.

    The surviving record has the lowest id and the first non-null capacity in id order.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rooms = warehouse.read("class_rooms").withColumn(
        "spelling", F.lower(F.trim("name"))
    )
    survivors = rooms.groupBy("spelling").agg(
        F.expr(
            "struct(min(room_id) AS survivor_id, min_by(name, room_id) AS name, "
            "min_by(capacity, room_id) FILTER (WHERE capacity IS NOT NULL) AS capacity)"
        ).alias("survivor")
    )
    original_room = F.struct(F.col("room_id").alias("survivor_id"), "name", "capacity")
    merged = materialize(
        join_lookup(rooms, survivors, "spelling", "left")
        .select("room_id", F.coalesce("survivor", original_room).alias("survivor"))
        .select("room_id", "survivor.*")
    )
    id_mapping = merged.filter("room_id != survivor_id").select(
        "room_id", "survivor_id"
    )
    classes = warehouse.read_with_origin("schedules")
    remapped_classes = (
        classes.join(id_mapping, "room_id", "left")
        .withColumn("room_id", F.coalesce("survivor_id", "room_id"))
        .select(classes.columns)
    )

    with warehouse.begin() as load:
        deduplicated_rooms = merged.filter("room_id = survivor_id").drop("survivor_id")
        run_concurrently(
            spark,
            lambda: load.replace("class_rooms", deduplicated_rooms),
            lambda: load.replace("schedules", remapped_classes, by_version=True),
        )

    class_counts = classes.groupBy("room_id").agg(F.count("*").alias("classes_moved"))
    moved_counts = class_counts.join(id_mapping, "room_id", "left_semi")
    return merged.join(moved_counts, "room_id", "left").fillna(0, "classes_moved")


def purge_unpublished_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the classes of unprocessed versions and all orphaned feature links."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    classes = warehouse.read_with_origin("schedules")
    links = warehouse.read("schedule_features")
    statuses = views.version_statuses(warehouse)
    published = classes.join(
        views.processed_versions(warehouse), "version_id", "left_semi"
    )
    published_links = links.join(
        published.select("schedule_id", "version_id"), "schedule_id"
    )

    with warehouse.begin() as load:
        run_concurrently(
            spark,
            lambda: load.replace(
                "schedules", published.select(classes.columns), by_version=True
            ),
            lambda: load.replace("schedule_features", published_links, by_version=True),
        )

    return (
        classes.join(links.groupBy("schedule_id").count(), "schedule_id", "left")
        .groupBy("version_id")
        .agg(F.count("*").alias("classes"), F.expr("coalesce(sum(count), 0) AS links"))
        .join(statuses, "version_id", "left")
        .selectExpr(
            "version_id",
            "status",
            "if(status = 'processed', classes, 0) AS classes_kept",
            "if(status = 'processed', 0, classes) AS classes_deleted",
            "if(status = 'processed', links, 0) AS links_kept",
            "if(status = 'processed', 0, links) AS links_deleted",
        )
    )


def audit_model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows with a dangling foreign key, a null name or a duplicate natural key."""
    tables = Warehouse(spark, data_dir)
    dangling_refs = union_all(
        _find_dangling_references(tables, table, column)
        for table, columns in _FOREIGN_KEYS.items()
        for column in columns
    )
    dimensions = union_all(
        tables.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"{id_of(table)} AS record_id",
            "name",
            f"array({', '.join(f'string({column})' for column in key)}) AS key",
        )
        for table, key in NATURAL_KEYS.items()
    )
    null_names = dimensions.filter("name IS NULL").withColumn(
        "problem", F.lit("null_name")
    )
    duplicate_keys = (
        dimensions.filter("size(array_compact(key)) = size(key)")
        .groupBy("table_name", "key")
        .agg(F.min("record_id").alias("original_id"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicate_rows = (
        join_lookup(dimensions, duplicate_keys, ["table_name", "key"])
        .filter("record_id != original_id")
        .withColumn("problem", F.lit("repeated_key"))
    )
    return union_all([dangling_refs.distinct(), null_names, duplicate_rows]).select(
        "table_name", "record_id", "problem", "original_id"
    )


def find_unused_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension rows not referenced, directly or transitively, by any processed class.

    Loads only append to dimensions, so rows with misspelled or null names accumulate. A subject
    referenced only by unused shifts is also unused, and the same applies up to the program level.
    """
    tables = Warehouse(spark, data_dir)
    classes = views.processed_classes(tables)
    links = tables.read("schedule_features").join(classes, "schedule_id", "left_semi")

    def find_unused_parents(table: str, used_rows: DataFrame) -> Iterator[DataFrame]:
        for column in _FOREIGN_KEYS.get(table, ()):
            if (parent := ID_OWNERS[column]) in NATURAL_KEYS:
                rows = tables.read(parent)
                used_ids = used_rows.select(column).distinct()
                yield rows.join(used_ids, column, "left_anti").selectExpr(
                    f"'{parent}' AS table_name", f"{column} AS record_id", "name"
                )
                yield from find_unused_parents(
                    parent, rows.join(used_ids, column, "left_semi")
                )

    return union_all(
        [
            *find_unused_parents("schedules", classes),
            *find_unused_parents("schedule_features", links),
        ]
    )


def _find_dangling_references(
    tables: Warehouse, table: str, foreign_key: str
) -> DataFrame:
    is_version = foreign_key == "version_id"
    parents = (
        views.version_statuses(tables)
        if is_version
        else tables.read(ID_OWNERS[foreign_key])
    )
    return (
        tables.read(table)
        .filter(f"{foreign_key} IS NOT NULL")
        .join(parents, foreign_key, "left_anti")
        .selectExpr(
            f"'{table}' AS table_name",
            f"{id_of(table)} AS record_id",
            f"'dangling_{foreign_key}' AS problem",
        )
    )
