"""Jobs that land, parse, validate and export upload files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.operators.links import with_feature_names
from termgrid.operators.partitioning import join_lookup, spread, union_all
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize, new_temp_path
from termgrid.schema import FIELD_NAMES
from termgrid.sources import landing, uploads
from termgrid.sources.warehouse import Warehouse

# Classes whose ids differ only in this many low-order bits share an export chunk.
_CHUNK_BITS = 14


def land_pending_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy each pending version's file, byte for byte, to the landing directory ``out_dir``.

    Returns every pending version with its ``state``: missing, empty or ready.
    """
    pending = views.pending_uploads(Warehouse(spark, data_dir)).selectExpr(
        "version_id",
        "binary_file AS content",
        "bigint(length(binary_file)) AS size_bytes",
    )
    pending = pending.select("*", landing.file_name())
    landing_dir = out_dir or new_temp_path(spark, "landing")
    manifest = landing.write_files(pending.filter("size_bytes > 0"), landing_dir)
    state = (
        F.when(F.isnull("size_bytes"), "missing")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ready")
    )
    return pending.join(manifest, "file_name", "left").select(
        "version_id",
        state.alias("state"),
        "size_bytes",
        F.when(F.col("size_bytes") > 0, F.col("file_name")).alias("file_name"),
        "sha256",
    )


def read_uploads_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse files into typed rows by column position, rejecting any file with an invalid record.

    Writes ``typed_records`` and ``typed_records_refused``. Dates remain unvalidated strings.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    records = uploads.read_by_position(_stored_files(warehouse))
    records = records.withColumn("fault", F.expr("nullif(fault, 'date')"))
    return _write_valid_files(warehouse, "typed_records", records)


def read_uploads_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse files into string columns by header name, regardless of column order.

    Writes ``text_records`` and ``text_records_refused``.
    """
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    records = uploads.read_by_header(_stored_files(warehouse))
    return _write_valid_files(warehouse, "text_records", records)


def diagnose_upload_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that would fail the bulk load and why; record 0 is a file-level error."""
    return (
        uploads.read_by_position(_stored_files(Warehouse(spark, data_dir)))
        .filter("fault IS NOT NULL")
        .select("version_id", "record_no", "fault", "field_name")
    )


def find_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier upload, shuffling only their digests."""
    tables = Warehouse(spark, data_dir)
    digests = materialize(
        views.queued_files(tables)
        .filter("length(binary_file) > 0")
        .select(
            "version_id",
            F.expr("bigint(length(binary_file)) AS size_bytes"),
            uploads.digest(),
        )
        .join(views.version_statuses(tables), "version_id")
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(
            F.expr("min((version_id, status)) AS original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_lookup(digests, duplicate_digests, "digest")
        .filter("version_id != original.version_id")
        .selectExpr(
            "version_id",
            "original.version_id AS original_version_id",
            "original.status AS original_status",
            "size_bytes",
            "copies",
        )
    )


def export_timetable_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each processed version to ``out_dir`` as an upload file, for correction and re-upload.

    Returns the ``record`` for every class. Records are formatted, sorted and encoded in parallel
    chunks. A single task concatenates a version's chunks without holding the file in memory.
    """
    tables = Warehouse(spark, data_dir)
    classes = with_feature_names(
        views.with_names(tables, views.processed_classes(tables)),
        tables.read("schedule_features"),
        tables.read("room_features"),
    )
    records = materialize(
        classes.select(
            "schedule_id", "version_id", _format_export_record().alias("record")
        )
    )
    lines_sql = "array_join(sort_array(collect_list((schedule_id, record))).record, '\\n') || '\\n'"
    body_chunks = records.groupBy(
        "version_id", F.shiftright("schedule_id", _CHUNK_BITS).alias("chunk")
    ).agg(F.expr(f"binary({lines_sql}) AS content"))
    header = F.lit(f"{uploads.HEADER_LINE}\n".encode()).alias("content")
    header_chunks = records.select("version_id").distinct().select("*", header)
    chunks = spread(
        union_all([header_chunks, body_chunks]), "version_id"
    ).sortWithinPartitions("version_id", F.asc_nulls_first("chunk"))
    export_dir = out_dir or new_temp_path(spark, "export")
    landing.write_files(chunks.select(landing.file_name(), "content"), export_dir)
    return records


def _stored_files(tables: Warehouse) -> DataFrame:
    return views.queued_files(tables).filter("binary_file IS NOT NULL")


def _write_valid_files(
    warehouse: Warehouse, table: str, records: DataFrame
) -> DataFrame:
    records = materialize(records)
    rejected = uploads.first_faults(records)
    valid_records = (
        records.filter("NOT is_header")
        .transform(join_lookup, rejected, "version_id", "left_anti")
        .select("version_id", "record_no", *FIELD_NAMES)
    )
    with warehouse.begin() as load:
        written, _ = run_concurrently(
            warehouse.spark,
            lambda: load.replace(table, valid_records, by_version=True),
            lambda: load.replace(f"{table}_refused", rejected),
        )
    return written


def _format_export_record() -> Column:
    def format_list(column: str) -> Column:
        return F.when(F.size(column) > 0, F.array_join(column, ", "))

    shift_columns = (
        "program_name",
        "subject_name",
        "shift_name",
        "class_group_name",
        "enrollment",
    )
    return uploads.format_record(
        [
            *map(
                F.col,
                (*shift_columns, "weekday_abbreviation", "start_time", "end_time"),
            ),
            F.date_format("class_date", "dd/MM/yyyy"),
            format_list("requested_features"),
            F.col("room_name"),
            F.col("capacity"),
            format_list("real_features"),
        ]
    )
