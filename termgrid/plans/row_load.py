"""Row-level load: each row becomes exactly one class, and its dimensions are looked up or created.

Unlike the bulk load, it creates rooms and weekdays, matches shifts by name only, links each class
only to the features in its source row, and keeps the rows preceding the first invalid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.faults import import_validation_error
from termgrid.functions.text import clean_list_items
from termgrid.operators.links import explode_row_features, with_feature_ids
from termgrid.operators.partitioning import join_lookup, union_all, with_costly_columns
from termgrid.operators.resolution import (
    parse_raw_fields,
    flag_rows_before_first_error,
    with_rejection_reason,
)
from termgrid.plans import entities, views
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import FEATURE_LISTS, NATURAL_KEYS, SHIFT_FIELDS
from termgrid.sources import landing
from termgrid.sources.uploads import first_faults, read_by_header, status_by_fault
from termgrid.sources.warehouse import Load, Warehouse

# Status messages returned to the batch sender.
BATCH_LOADED = "Batch de %d linhas processado com sucesso."
BATCH_FAILED = "Erro no processamento do lote."

BATCH_KEY = ["version_id", "batch_no"]

# State tables tracking the ids of loaded batch rows and the outcome of every batch row.
_LOADED_ROWS_TABLE = "loaded_batch_rows"
_ROW_OUTCOMES_TABLE = "batch_row_fates"


def load_row_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each batch in ``batch_rows`` up to its first invalid row and return the outcomes."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    return load_batches(warehouse, warehouse.read("batch_rows"))


def import_uploads_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each pending file up to its first invalid record, mapping columns by header name."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    return import_files(warehouse, views.pending_uploads(warehouse)).drop(
        "status", "cause"
    )


def import_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each ``schedule_<version>.csv`` in ``landing_dir`` once, mapping columns by header."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    files = landing.read_files(spark.read, landing_dir)
    return import_files(warehouse, views.filter_unfinished_versions(warehouse, files))


def load_batches(warehouse: Warehouse, batch_rows: DataFrame) -> DataFrame:
    """Load and commit row batches, and return their ``batch_outcomes`` records.

    A batch's outcome covers all rows received so far, including those from earlier calls.
    Redelivered rows create no duplicate classes, and rows after a known invalid row are skipped.
    """
    validated = materialize(with_rejection_reason(batch_rows.distinct()))
    link_count = sum(
        F.size(clean_list_items(column)) for column in FEATURE_LISTS.values()
    )
    received = views.exclude_written_rows(
        warehouse, _ROW_OUTCOMES_TABLE, validated
    ).withColumns({"links": link_count, "loaded_before": F.lit(None).cast("boolean")})
    if warehouse.has_written(_ROW_OUTCOMES_TABLE):
        history = warehouse.read_near(_ROW_OUTCOMES_TABLE, validated)
        history = join_lookup(
            history, validated.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_semi"
        )
        received = union_all(
            [received, history.withColumnRenamed("loaded", "loaded_before")]
        )
    rows = flag_rows_before_first_error(
        received, BATCH_KEY, "row_id", "reason IS NOT NULL"
    )
    new_rows = rows.filter("loaded_before IS NULL")
    message = F.when(
        F.isnull("failed_row_id"), F.format_string(BATCH_LOADED, "row_count")
    )
    outcomes = (
        rows.withColumn("loaded", F.coalesce("loaded_before", "loaded"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("loaded").alias("loaded_rows"),
            F.sum(F.when(F.col("loaded"), F.col("links")).otherwise(0)).alias(
                "feature_links"
            ),
            F.min("stopped_at").alias("failed_row_id"),
        )
        .withColumn("message", message.otherwise(BATCH_FAILED))
    )

    row_outcomes = new_rows.select("row_id", *BATCH_KEY, "reason", "links", "loaded")
    with warehouse.begin() as load:
        *_, outcomes = run_concurrently(
            warehouse.spark,
            lambda: write_batch_rows(load, new_rows.filter("loaded")),
            lambda: load.append(
                _ROW_OUTCOMES_TABLE, row_outcomes, bucket_by=views.VERSION_BUCKET_EXPR
            ),
            lambda: load.upsert("batch_outcomes", outcomes, BATCH_KEY),
        )
    return outcomes


def import_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Import and commit the ``binary_file`` of each ``version_id``, and return the outcomes.

    A file's outcome is ``unreadable``, ``failed`` (invalid record) or ``loaded``. Only loaded
    versions are marked processed; versions without a file stay pending. Dates are truncated to
    their first three slash-separated components.
    """
    parsed = materialize(read_by_header(files))
    parse_errors = first_faults(parsed)
    readable = join_lookup(
        parsed.filter("NOT is_header"), parse_errors, "version_id", "left_anti"
    )
    readable = readable.withColumn("dia", F.substring_index("dia", "/", 3))
    validated = with_costly_columns(
        readable.drop("fault", "field_name"), found=import_validation_error()
    )
    validated = materialize(validated.select("*", "found.*").drop("found"))
    records = flag_rows_before_first_error(
        validated, ["version_id"], "record_no", "fault IS NOT NULL"
    )

    counts = (
        parse_raw_fields(records)
        .groupBy("version_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("loaded").alias("classes"),
            F.expr("count_if(loaded AND class_date IS NULL) AS undated_classes"),
            F.expr("count_if(loaded AND room_name IS NULL) AS roomless_classes"),
        )
    )
    failures = union_all(
        errors.withColumn("outcome", F.lit(outcome))
        for outcome, errors in (
            ("unreadable", parse_errors),
            ("failed", first_faults(validated)),
        )
    )
    outcomes = (
        parsed.filter("is_header")
        .select("version_id")
        .join(failures, "version_id", "left")
        .select("version_id", status_by_fault(), "cause", "outcome")
        .join(counts, "version_id", "left")
        .fillna("loaded", "outcome")
        .fillna(0)
    )

    with warehouse.begin() as load:
        accepted = records.filter("loaded").withColumn(
            "record", F.struct("version_id", "record_no")
        )
        _, outcomes = run_concurrently(
            warehouse.spark,
            lambda: write_rows(load, accepted, "record"),
            lambda: load.upsert(views.VERSION_OUTCOMES, outcomes, ["version_id"]),
        )
    return outcomes


def write_batch_rows(load: Load, rows: DataFrame) -> None:
    """Write valid batch rows idempotently with ``write_rows``, skipping those already loaded."""
    new_rows = views.exclude_written_rows(load.warehouse, _LOADED_ROWS_TABLE, rows)
    run_concurrently(
        rows.sparkSession,
        lambda: write_rows(load, new_rows, "row_id"),
        lambda: load.append(
            _LOADED_ROWS_TABLE,
            new_rows.select("row_id"),
            bucket_by=views.ROW_BUCKET_EXPR,
        ),
    )


def write_rows(load: Load, rows: DataFrame, order_col: str) -> None:
    """Write a class and its feature links for each valid row, creating missing dimension rows.

    ``order_col`` determines row precedence and is stored with each class for lineage.
    """
    time_cols = ["start_time", "end_time", "class_date"]
    parsed = parse_raw_fields(rows).select(
        order_col,
        "version_id",
        *SHIFT_FIELDS,
        "enrollment",
        "room_name",
        "capacity",
        F.col("dia_da_semana").alias("abbreviation"),
        *time_cols,
        *FEATURE_LISTS.values(),
    )
    classes, _ = run_concurrently(
        rows.sparkSession,
        lambda: load.with_new_ids("schedules", parsed),
        lambda: load.look_up_ids(*NATURAL_KEYS),
    )

    def write_classes() -> None:
        abbreviations = classes.select("abbreviation").distinct()
        source_rooms = entities.extract_rooms(classes, order_col).drop(order_col)
        source_shifts = entities.extract_shift_descriptions(classes, order_col)
        shifts, rooms, weekdays = run_concurrently(
            rows.sparkSession,
            lambda: entities.resolve_shifts(
                load, materialize(source_shifts), order_col
            ),
            lambda: entities.find_or_create(
                load, "class_rooms", source_rooms, ["name"]
            ),
            lambda: entities.find_or_create(
                load, "weekdays", abbreviations, ["abbreviation"]
            ),
        )
        resolved_classes = (
            join_lookup(classes, shifts.toDF("turno", "shift_id"), "turno")
            .transform(
                join_lookup, rooms.toDF("room_name", "room_id"), "room_name", "left"
            )
            .transform(join_lookup, weekdays, "abbreviation")
            .select(
                "schedule_id",
                "version_id",
                "shift_id",
                "room_id",
                "weekday_id",
                *time_cols,
                order_col,
            )
        )
        load.append("schedules", resolved_classes, by_version=True)

    def write_links() -> None:
        row_features = explode_row_features(
            classes, clean_list_items, "schedule_id", "version_id"
        )
        links = with_feature_ids(row_features, entities.resolve_features(load, classes))
        load.append("schedule_features", links, by_version=True)

    run_concurrently(rows.sparkSession, write_classes, write_links)
