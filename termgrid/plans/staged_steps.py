"""Standalone jobs for each bulk load step, each loading one table from ``staging_rows``.

Steps that share an ``out_dir`` see the rows written by earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.text import lists_features
from termgrid.operators import admission, registration, rules
from termgrid.operators.classes import build_classes, with_class_times
from termgrid.operators.links import SLOT_KEY, SlotFeaturePools, with_feature_ids
from termgrid.operators.partitioning import (
    join_lookup,
    repartition_small_scan,
    union_all,
)
from termgrid.plans.quality import recheck_versions
from termgrid.runtime import limit_task_size, materialize, new_temp_path, scratch_tables
from termgrid.schema import FEATURE_LISTS, columns_of
from termgrid.sources.uploads import first_faults, with_staged_fault
from termgrid.sources.warehouse import Load, Warehouse


def register_programs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged programmes that are not yet in ``academic_programs``."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    inserted = _register(warehouse, "academic_programs")
    return inserted.select("version_id", "name", "program_id")


def register_subjects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged subjects that are not yet in ``subjects`` and whose programme exists."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    inserted = _register(warehouse, "subjects", "academic_programs")
    return inserted.select("version_id", "name", "program_id", "subject_id")


def register_class_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged class groups that are not yet in ``class_groups``."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    inserted = _register(warehouse, "class_groups")
    return inserted.select("name", "version_id", "class_group_id")


def register_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new staged shifts, taking each shift's enrolment from its first version."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    inserted = _register(warehouse, "shifts", "subjects", "class_groups")
    return inserted.select(
        "version_id", "name", "subject_id", "class_group_id", "enrollment", "shift_id"
    )


def register_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged features, requested or real, that are not yet in ``room_features``."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    inserted = _register(warehouse, "room_features")
    return inserted.select("name", "version_id", "feature_id")


def build_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build classes from staged rows by looking up their shift, room and weekday.

    Versions with an unparseable time or date are rejected and recorded in ``schedules_refused``.
    Versions already built in ``out_dir`` are skipped. Returns the inserted classes.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    staged = warehouse.read("staging_rows")
    with limit_task_size(spark, staged.count()), warehouse.begin() as load:
        skipped = load.replace("schedules_refused", _find_unparseable_versions(staged))
        if warehouse.has_written("schedules"):
            built_versions = (
                warehouse.read_written("schedules").select("version_id").distinct()
            )
            skipped = union_all([skipped, built_versions])

        schedule_id, *class_columns = columns_of("schedules")
        classes = build_classes(
            repartition_small_scan(staged, "row_id").join(
                skipped, "version_id", "left_anti"
            ),
            *map(warehouse.read, ("shifts", "class_rooms", "weekdays")),
        )
        classes = classes.selectExpr("row_id AS staged_row_id", *class_columns)
        with scratch_tables(spark) as materialize_temp:
            classes_with_ids = load.with_new_ids("schedules", classes, materialize_temp)
            written = load.append("schedules", classes_with_ids, by_version=True)
    return written.selectExpr("staged_row_id AS row_id", *class_columns, schedule_id)


def link_features_by_slot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each staged class to the stored features listed by any row in the same slot.

    Overwrites ``staged_row_features`` and appends any missing links to ``schedule_features`` for
    the classes that ``build_schedule`` created from these rows. A version is rejected and recorded
    in ``staged_row_features_refused`` if it has an unparseable time or date, or lists features for
    a name that matches multiple shifts.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    staged = warehouse.read("staging_rows")
    shift_name_counts = (
        warehouse.read("shifts").groupBy(F.col("name").alias("turno")).count()
    )
    ambiguous = (
        staged.filter(lists_features())
        .select("version_id", "turno")
        .distinct()
        .transform(join_lookup, shift_name_counts.filter("count > 1"), "turno")
        .groupBy("version_id")
        .agg(F.min("turno").alias("turno"))
    )
    rejected = union_all(
        [
            _find_unparseable_versions(staged),
            admission.format_ambiguity_errors(ambiguous),
        ]
    )

    with (
        limit_task_size(spark, staged.count()),
        warehouse.begin() as load,
        scratch_tables(spark) as materialize_temp,
    ):
        rejected = load.replace("staged_row_features_refused", rejected)
        classes = materialize_temp(
            with_class_times(
                repartition_small_scan(staged, "row_id").join(
                    rejected, "version_id", "left_anti"
                )
            )
            .transform(join_lookup, shift_name_counts, "turno", "left_semi")
            .select("row_id", *SLOT_KEY, *FEATURE_LISTS.values())
        )
        feature_names = SlotFeaturePools(classes).features("row_id")
        links = with_feature_ids(feature_names, warehouse.read("room_features"))
        links = load.replace("staged_row_features", links, by_version=True)
        _write_feature_links(load, links)
    return links.select("row_id", "feature_id", "feature_type", "version_id")


def load_staged_in_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all load steps in order on one model, then run quality checks on the staged versions.

    Returns each staged version's class count and its link and issue counts by type. There is no
    rollback: a version rejected only by the linking step keeps its classes.
    """
    output_dir = out_dir or new_temp_path(spark, "output")
    steps = (
        register_programs,
        register_subjects,
        register_class_groups,
        register_shifts,
        build_schedule,
        register_features,
        link_features_by_slot,
    )
    with limit_task_size(
        spark, Warehouse(spark, output_dir, data_dir).read("staging_rows").count()
    ):
        for step in steps:
            step(spark, data_dir, output_dir)

        model = Warehouse(spark, output_dir)
        versions = materialize(
            model.read("staging_rows").select("version_id").distinct()
        )
        with model.begin() as load:
            recheck_versions(load, versions)
        return materialize(
            versions.join(_count_loaded_rows(model), "version_id", "left").fillna(0)
        )


def _count_loaded_rows(model: Warehouse) -> DataFrame:
    link_filters = {
        f"{kind}_links": F.col("feature_type") == kind for kind in FEATURE_LISTS
    }
    issue_filters = {
        rule: F.col("issue_type") == kind for rule, kind in rules.ISSUE_TYPES.items()
    }
    facts = union_all(map(model.read, ("schedule_features", "quality_issues"))).drop(
        "version_id"
    )
    classes = _read_classes_from_staging(model)
    facts = _filter_by_min_schedule_id(facts, classes)
    return (
        union_all([classes, facts.join(classes.drop("row_id"), "schedule_id")])
        .groupBy("version_id")
        .agg(
            F.count("row_id").alias("classes"),
            *(
                F.count_if(cond).alias(name)
                for name, cond in (link_filters | issue_filters).items()
            ),
        )
    )


def _read_classes_from_staging(tables: Warehouse) -> DataFrame:
    return (
        tables.read_with_origin("schedules")
        .filter("staged_row_id IS NOT NULL")
        .selectExpr("schedule_id", "version_id", "staged_row_id AS row_id")
    )


def _filter_by_min_schedule_id(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pre-filter ``facts`` for a join, dropping ids below the minimum id in ``classes``."""
    min_schedule_id = classes.agg(F.min("schedule_id")).first()[0]
    return facts.filter(F.col("schedule_id") >= F.lit(min_schedule_id))


def _write_feature_links(load: Load, row_links: DataFrame) -> None:
    tables = load.warehouse
    columns = (
        tables.read_with_origin("schedules").columns if tables.has("schedules") else []
    )
    if "staged_row_id" not in columns:
        return
    link_columns = list(columns_of("schedule_features"))
    classes = _read_classes_from_staging(tables)
    links = row_links.drop("version_id").join(classes, "row_id")
    existing = _filter_by_min_schedule_id(
        tables.read_or_empty("schedule_features"), classes
    )
    new_links = (
        links if existing.isEmpty() else links.join(existing, link_columns, "left_anti")
    )
    load.append(
        "schedule_features",
        new_links.select(*link_columns, "version_id"),
        by_version=True,
    )


def _find_unparseable_versions(staged: DataFrame) -> DataFrame:
    return first_faults(
        with_staged_fault(repartition_small_scan(staged, "row_id"), "time", "date"),
        "row_id",
    )


def _register(warehouse: Warehouse, table: str, *parents: str) -> DataFrame:
    inputs = map(warehouse.read, ("staging_rows", *parents))
    new_rows = registration.DIMENSION_ROW_BUILDERS[table](
        *inputs, warehouse.read_or_empty(table)
    )
    with warehouse.begin() as load:
        return load.create(table, new_rows)
