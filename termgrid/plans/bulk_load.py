"""Bulk load of whole versions into the model, atomically per version.

The result is the same as loading versions sequentially in ascending id order, but they are loaded
in large chunks. Within a chunk, every version is validated first, then the valid ones are written
together, and a single commit publishes their rows and all statuses. A crash loses only the chunk
in progress.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.text import lists_features
from termgrid.operators import registration, rules
from termgrid.operators.admission import find_ambiguous_versions
from termgrid.operators.classes import build_classes
from termgrid.operators.links import (
    SlotFeaturePools,
    with_feature_ids,
    with_feature_names,
)
from termgrid.operators.partitioning import (
    split_into_ranges,
    materialize_join_keys,
    repartition_small_scan,
    union_all,
)
from termgrid.plans import views
from termgrid.runtime import (
    Materializer,
    limit_task_size,
    run_concurrently,
    materialize,
    new_temp_path,
    scratch_tables,
)
from termgrid.schema import FEATURE_LISTS, SHIFT_FIELDS, columns_of
from termgrid.sources import landing, uploads
from termgrid.sources.warehouse import Load, Warehouse

# Maps each table to the outcome column that counts the rows a version added to it.
ROW_COUNTS = {
    "academic_programs": "new_programs",
    "subjects": "new_subjects",
    "class_groups": "new_class_groups",
    "shifts": "new_shifts",
    "room_features": "new_features",
    "schedules": "classes",
    "schedule_features": "feature_links",
}
_COUNTS = [*ROW_COUNTS.values(), *rules.RULES]
OUTCOME_SCHEMA = "version_id bigint, status string, cause string, " + ", ".join(
    f"{column} bigint" for column in ("records", *_COUNTS)
)

MAX_FILES_PER_CHUNK = 1_000_000
MAX_ROWS_PER_CHUNK = 2_000_000_000


class _ValidationResult(NamedTuple):
    """Each version's ``status``, ``cause`` and ``records``, and a summary of all rows."""

    verdicts: DataFrame
    descriptions: DataFrame


def process_pending_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_chunk: int = MAX_FILES_PER_CHUNK,
) -> DataFrame:
    """Process the upload queue once, loading pending versions and recording their quality issues.

    Returns each version's new status and added row counts. A version whose file has not arrived
    stays pending, and a failed version is retried once it is queued with a different file. The
    cause of every failure is stored in the ``version_outcomes`` table.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    return summarize_outcomes(
        load_uploads(warehouse, views.pending_uploads(warehouse), files_per_chunk)
    )


def process_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ``schedule_<version>.csv`` files in ``landing_dir``, whether queued or not.

    Returns each file's status and added row counts. A file is ``skipped`` if its version is
    processed or being processed. A previously failed file stays in ``error`` until it changes.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    files = landing.read_folder(spark, landing_dir)
    skip_expr = "coalesce(status IN ('processed', 'processing'), false) AS taken"
    statuses = views.version_statuses(warehouse, needs_queue=False)
    landed = materialize(
        files.join(statuses, "version_id", "left").selectExpr("version_id", skip_expr)
    )
    eligible_ids = materialize_join_keys(
        landed.filter("NOT taken").select("version_id")
    )
    to_load = views.files_to_load(
        warehouse, files.join(eligible_ids, "version_id", "left_semi")
    )
    return (
        landed.join(
            summarize_outcomes(load_uploads(warehouse, to_load)), "version_id", "left"
        )
        .withColumn("status", F.expr("coalesce(status, if(taken, 'skipped', 'error'))"))
        .drop("taken")
        .fillna(0)
    )


def preview_pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load and return the status and cause each pending version would get.

    Unlike per-file validation, this also finds versions that would fail because of an earlier one.
    """
    warehouse = Warehouse(spark, data_dir)
    records = uploads.read_by_position(views.pending_uploads(warehouse))
    return _validate_versions(warehouse, records, "record_no").verdicts


def resume_pending_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a crash between writing rows and setting statuses, then rerun the load.

    The first run commits a third of the versions and is interrupted in the second third. Returns
    the classes of all newly processed versions as seen by a reader of the output directory. No
    separate recovery step is needed: the rerun skips committed versions and ignores uncommitted
    data.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    files = views.pending_uploads(warehouse)
    chunks = split_into_ranges(
        files, "version_id", max(1, math.ceil(files.count() / 3))
    )
    *completed_chunks, interrupted_chunk = chunks[:2]
    for chunk in completed_chunks:
        load_uploads(warehouse, chunk)
    write_uploads(warehouse.begin(), interrupted_chunk)

    process_pending_versions(spark, data_dir, warehouse.folder)

    recovered = Warehouse(spark, warehouse.folder)
    return with_feature_names(
        views.with_names(recovered, recovered.read_written("schedules")),
        recovered.read_written("schedule_features"),
        recovered.read("room_features"),
    ).select(views.TIMETABLE_COLUMNS)


def backfill_staged_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_chunk: int = MAX_ROWS_PER_CHUNK,
) -> DataFrame:
    """Build a separate model from the full history in ``staging_rows``.

    Only the rooms and weekdays are copied from ``data_dir``. Returns each version's status, added
    row counts per table and issue counts per type.
    """
    source = Warehouse(spark, data_dir)
    outcomes = backfill(
        repartition_small_scan(source.read("staging_rows"), "row_id"),
        source.read("class_rooms"),
        source.read("weekdays"),
        out_dir or new_temp_path(spark, "output"),
        rows_per_chunk,
    )
    return outcomes.select("version_id", "status", *_COUNTS)


def backfill(
    rows: DataFrame,
    rooms: DataFrame,
    weekdays: DataFrame,
    out_dir: str,
    rows_per_chunk: int = MAX_ROWS_PER_CHUNK,
) -> DataFrame:
    """Load staged rows into an empty directory, or resume an earlier backfill in ``out_dir``."""
    warehouse = Warehouse(rows.sparkSession, out_dir)
    if not warehouse.has("class_rooms"):
        with warehouse.begin() as load:
            load.append("class_rooms", rooms)
            load.append("weekdays", weekdays)
    outcomes = []
    rows = views.filter_unfinished_versions(warehouse, rows)
    for chunk in split_into_ranges(rows, "version_id", rows_per_chunk):
        records = uploads.with_staged_fault(chunk, "length", "time", "date")
        with warehouse.begin() as load, scratch_tables(warehouse.spark) as materializer:
            chunk_outcomes = _write_versions(
                load, records, chunk.count(), "row_id", materializer
            )
            outcomes.append(set_statuses(load, chunk_outcomes))
    return union_all(outcomes)


def load_uploads(
    warehouse: Warehouse, files: DataFrame, files_per_chunk: int = MAX_FILES_PER_CHUNK
) -> DataFrame:
    """Load and commit the ``binary_file`` of each ``version_id``, and return the outcomes."""
    outcomes = []
    for chunk in split_into_ranges(files, "version_id", files_per_chunk):
        with warehouse.begin() as load:
            outcomes.append(write_uploads_and_outcomes(load, chunk))
    return union_all(outcomes)


def write_uploads_and_outcomes(load: Load, files: DataFrame) -> DataFrame:
    """Write the rows of valid files, every file's outcome and the digests of failed files."""
    outcomes = set_statuses(load, write_uploads(load, files))
    failed_ids = materialize_join_keys(
        outcomes.filter("status = 'error'").select("version_id")
    )
    digests = files.join(failed_ids, "version_id", "left_semi").select(
        "version_id", uploads.digest()
    )
    load.append(views.REFUSED_FILES, digests)
    return outcomes


def write_uploads(load: Load, files: DataFrame) -> DataFrame:
    """Write the rows of valid files without committing, and return every file's outcome."""
    with scratch_tables(files.sparkSession) as materializer:
        records = materializer(uploads.read_by_position(files))
        return _write_versions(
            load, records, records.count(), "record_no", materializer
        )


def set_statuses(load: Load, outcomes: DataFrame) -> DataFrame:
    """Upsert each version's outcome, including its new ``status`` and any failure ``cause``."""
    return load.upsert(views.VERSION_OUTCOMES, outcomes, ["version_id"])


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each version's ``status`` and counts of added shifts, classes, links and issues."""
    issues_expr = f"{' + '.join(rules.RULES)} AS issues"
    return outcomes.selectExpr(
        "version_id", "status", "new_shifts", "classes", "feature_links", issues_expr
    )


def _write_versions(
    load: Load,
    records: DataFrame,
    record_count: int,
    order_col: str,
    keep: Materializer,
) -> DataFrame:
    """Write the valid versions without committing, and return the outcome of every version."""
    spark = records.sparkSession
    read_table = load.warehouse.read_or_empty
    tables_with_ids = [table for table in ROW_COUNTS if table != "schedule_features"]
    with limit_task_size(spark, record_count):
        (statuses, descriptions), _ = run_concurrently(
            spark,
            lambda: _validate_versions(load.warehouse, records, order_col),
            lambda: load.look_up_ids(*tables_with_ids),
        )
        processed = statuses.filter("status = 'processed'").select("version_id")
        if processed.isEmpty():
            return statuses.selectExpr("*", *(f"0L AS {column}" for column in _COUNTS))

        valid_ids = materialize_join_keys(processed)
        added = _write_dimensions(
            load, materialize(descriptions.join(valid_ids, "version_id"))
        )
        added |= _write_facts(
            load,
            records.filter("NOT is_header").join(valid_ids, "version_id"),
            shifts=union_all([read_table("shifts"), added["shifts"]]),
            features=union_all([read_table("room_features"), added["room_features"]]),
            keep=keep,
        )
    return statuses.join(_count_added_rows(added), "version_id", "left").fillna(0)


def _validate_versions(
    warehouse: Warehouse, records: DataFrame, order_col: str
) -> _ValidationResult:
    """Validate each version using an aggregate of its records without dates, times or rooms."""
    group_cols = [
        "version_id",
        *SHIFT_FIELDS,
        "inscritos_no_turno",
        *FEATURE_LISTS.values(),
    ]
    grouped = records.groupBy(*group_cols, "is_header", "fault", "field_name")
    summary = materialize(
        grouped.agg(
            F.min(order_col).alias(order_col),
            F.expr("count_if(NOT is_header) AS records"),
        )
    )

    versions = summary.groupBy("version_id").agg(
        F.sum("records").alias("records"), *uploads.first_fault(order_col)
    )
    versions = materialize(versions)
    descriptions = summary.filter("NOT is_header").withColumn(
        "lists_features", lists_features()
    )
    ambiguous = find_ambiguous_versions(
        descriptions.join(versions.filter("fault IS NULL"), "version_id", "left_semi"),
        versions.count(),
        *map(
            warehouse.read_or_empty,
            ("academic_programs", "subjects", "class_groups", "shifts"),
        ),
    )
    statuses = materialize(
        versions.join(
            ambiguous.toDF("version_id", "ambiguity", "why"), "version_id", "left"
        )
        .withColumn("fault", F.coalesce("fault", "ambiguity"))
        .withColumn("cause", F.coalesce("cause", "why"))
        .select("version_id", uploads.status_by_fault(), "cause", "records")
    )
    return _ValidationResult(statuses, descriptions)


def _write_dimensions(load: Load, descriptions: DataFrame) -> dict[str, DataFrame]:
    """Insert missing dimension rows, parent tables first, and return the rows added per table."""
    read_table = load.warehouse.read_or_empty
    added = {}

    def insert_missing(table: str, *parents: DataFrame) -> DataFrame:
        new_rows = registration.DIMENSION_ROW_BUILDERS[table](
            descriptions, *parents, read_table(table)
        )
        added[table] = load.create(table, new_rows)
        return union_all([read_table(table), added[table]])

    subjects, groups, _ = run_concurrently(
        load.warehouse.spark,
        lambda: insert_missing("subjects", insert_missing("academic_programs")),
        lambda: insert_missing("class_groups"),
        lambda: insert_missing("room_features"),
    )
    insert_missing("shifts", subjects, groups)
    return added


def _write_facts(
    load: Load,
    rows: DataFrame,
    shifts: DataFrame,
    features: DataFrame,
    keep: Materializer,
) -> dict[str, DataFrame]:
    """Write classes, feature links and quality issues, and return the rows added per table."""
    rooms, weekdays = map(load.warehouse.read_or_empty, ("class_rooms", "weekdays"))
    id_col, *class_cols = columns_of("schedules")
    rule_input_cols = [
        "turno",
        *FEATURE_LISTS.values(),
        "enrollment",
        "capacity",
        "weekday_name",
    ]
    class_rows = build_classes(rows, shifts, rooms, weekdays).select(
        *class_cols, *rule_input_cols
    )
    classes = load.with_new_ids("schedules", class_rows, keep)
    added = {}

    def append_rows(table: str, new_rows: DataFrame) -> None:
        added[table] = load.append(table, new_rows, by_version=True)

    def write_links_and_issues() -> None:
        pools = SlotFeaturePools(classes)
        links = with_feature_ids(pools.features(id_col), features)
        flags = {
            "overcrowded": rules.overcrowded(),
            "inadequate": F.col("missing_by_slot") > 0,
            "unwanted": rules.unwanted(),
        }
        run_concurrently(
            rows.sparkSession,
            lambda: append_rows("schedule_features", links),
            lambda: append_rows(
                "quality_issues", rules.issues(pools.with_missing().withColumns(flags))
            ),
        )

    run_concurrently(
        rows.sparkSession,
        write_links_and_issues,
        lambda: append_rows("schedules", classes.select(id_col, *class_cols)),
    )
    return added


def _count_added_rows(added: dict[str, DataFrame]) -> DataFrame:
    """Count the rows written to each table and the issues of each type, per version."""
    row_indicators = [
        added[table].selectExpr("version_id", f"1 {ROW_COUNTS[table]}")
        for table in ROW_COUNTS
    ]
    issue_indicators = added["quality_issues"].selectExpr(
        "version_id",
        *(f"int(issue_type = '{t}') {rule}" for rule, t in rules.ISSUE_TYPES.items()),
    )
    return (
        union_all([*row_indicators, issue_indicators])
        .groupBy("version_id")
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in _COUNTS))
    )
