"""Streaming monitors that report on the batch feed before a version is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import is_valid_time, truncate_to_utc_hour
from termgrid.functions.text import clean_list_items, room_name
from termgrid.operators.intervals import find_overlapping_row_pairs, to_valid_intervals
from termgrid.operators.links import count_missing_features
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.operators.resolution import first_per_key, parse_raw_fields
from termgrid.operators.rules import ISSUE_TYPES, with_unwanted_flag
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import FEATURE_LISTS
from termgrid.sources.warehouse import Load, Warehouse
from termgrid.streaming import feed

# Dimension table for each kind of name.
_NAME_TABLES = {
    "program": "academic_programs",
    "class_group": "class_groups",
    "room": "class_rooms",
    "feature": "room_features",
}

_ROOM_DAY_KEY = ["version_id", "sala_aula", "class_date"]

_NAME_BUCKET_EXPR = "pmod(xxhash64(name), 16)"
_WEEK_BUCKET_EXPR = "pmod(unix_seconds(hour_start) div 604800, 1024)"

_SCHEMAS = {
    "new_names": "kind string, name string, first_row_id bigint, row_count bigint",
    "issue_alerts": "row_id bigint, issue_type string, version_id bigint, turno string",
    "hourly_intake": (
        "hour_start timestamp, deliveries bigint, distinct_rows bigint, batches bigint, "
        "versions bigint, bad_time_rows bigint"
    ),
    "room_clashes": (
        "row_id_a bigint, row_id_b bigint, version_id bigint, sala_aula string, class_date date, "
        "overlap_seconds int"
    ),
}


def stream_register_dimensions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``new_names``: programmes, class groups, rooms and features not yet stored."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rows = _read_batch_row_stream(warehouse).select(
        "row_id", "curso", "turma", "sala_aula", *FEATURE_LISTS.values()
    )
    return _stream_to_table(warehouse, "new_names", rows, _register_names, interval)


def stream_issue_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``issue_alerts``: quality issues per row, using its own values and feature lists."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    rows = parse_raw_fields(_read_batch_row_stream(warehouse)).select(
        "row_id",
        "version_id",
        "turno",
        "enrollment",
        "room_name",
        "dia_da_semana",
        "start_time",
        (count_missing_features(clean_list_items) > 0).alias("inadequate"),
    )
    return _stream_to_table(warehouse, "issue_alerts", rows, _write_alerts, interval)


def stream_hourly_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_intake``: exact counts per UTC hour of ``sent_at``, including late data."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    has_valid_times = is_valid_time("inicio", strict=True) & is_valid_time(
        "fim", strict=True
    )
    rows = (
        _read_batch_row_stream(warehouse)
        .filter("sent_at IS NOT NULL")
        .select(
            "row_id",
            "version_id",
            "batch_no",
            truncate_to_utc_hour("sent_at").alias("hour_start"),
            F.coalesce(~has_valid_times, F.lit(True)).alias("bad_time"),
        )
    )
    return _stream_to_table(warehouse, "hourly_intake", rows, _count_intake, interval)


def stream_room_clashes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``room_clashes``: pairs of overlapping bookings of one room by different shifts."""
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    bookings = (
        to_valid_intervals(parse_raw_fields(_read_batch_row_stream(warehouse)))
        .filter("turno IS NOT NULL AND room_name IS NOT NULL")
        .select("row_id", *_ROOM_DAY_KEY, "turno", "starts", "ends")
    )
    return _stream_to_table(
        warehouse, "room_clashes", bookings, _find_clashes, interval
    )


def _read_batch_row_stream(warehouse: Warehouse) -> DataFrame:
    return feed.read_feed(warehouse, "batch_rows")


def _stream_to_table(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    handler: feed.Handler,
    interval: str | None,
) -> DataFrame:
    feed.start(warehouse, table, rows, handler, interval).awaitTermination()
    return warehouse.read_written(table, _SCHEMAS[table])


def _register_names(load: Load, deliveries: DataFrame) -> None:
    """Upsert counts of new dimension names, tracking already counted rows in ``new_name_rows``."""
    warehouse = load.warehouse
    name_cols = [
        F.array("curso").alias("program"),
        F.array("turma").alias("class_group"),
        F.array(room_name("sala_aula")).alias("room"),
        F.array_union(*map(clean_list_items, FEATURE_LISTS.values())).alias("feature"),
    ]
    existing_names = union_all(
        warehouse.read_or_empty(table).select(F.lit(kind).alias("kind"), "name")
        for kind, table in _NAME_TABLES.items()
    )
    unmatched_names = materialize(
        deliveries.unpivot("row_id", name_cols, "kind", "names")
        .select("row_id", "kind", F.explode("names").alias("name"))
        .filter("name IS NOT NULL")
        .join(existing_names, ["kind", "name"], "left_anti")
        .distinct()
    )
    new_rows = views.exclude_written_rows(warehouse, "new_name_rows", unmatched_names)
    counts = load.append(
        "new_name_rows", new_rows, bucket_by=views.ROW_BUCKET_EXPR
    ).selectExpr("kind", "name", "row_id AS first_row_id", "1L AS row_count")
    totals = (
        _union_with_published(warehouse, "new_names", counts, ["name", "kind"])
        .groupBy("kind", "name")
        .agg(
            F.min("first_row_id").alias("first_row_id"),
            F.sum("row_count").alias("row_count"),
        )
    )
    load.upsert("new_names", totals, ["kind", "name"], _NAME_BUCKET_EXPR)


def _write_alerts(load: Load, rows: DataFrame) -> None:
    warehouse = load.warehouse
    weekdays = warehouse.read("weekdays")
    rooms = warehouse.read("class_rooms").withColumnRenamed("name", "room_name")
    weekday_lookup = weekdays.selectExpr("abbreviation AS dia_da_semana", "weekday_id")
    issues = F.array(
        *(F.when(F.col(rule), issue_type) for rule, issue_type in ISSUE_TYPES.items())
    )
    rows = join_lookup(
        rows, first_per_key(rooms, ["room_name"], "room_id"), "room_name", "left"
    )
    rows = join_lookup(
        rows,
        first_per_key(weekday_lookup, ["dia_da_semana"], "weekday_id"),
        "dia_da_semana",
        "left",
    )
    alerts = materialize(
        with_unwanted_flag(rows, weekdays)
        .withColumn("overcrowded", F.expr("enrollment > capacity"))
        .select("row_id", F.explode(issues).alias("issue_type"), "version_id", "turno")
        .filter("issue_type IS NOT NULL")
        .distinct()
    )
    new_alerts = views.exclude_written_rows(warehouse, "issue_alerts", alerts)
    load.append("issue_alerts", new_alerts, bucket_by=views.ROW_BUCKET_EXPR)


def _count_intake(load: Load, deliveries: DataFrame) -> None:
    """Upsert hourly counts. ``intake_rows`` tracks seen rows, ``batch_intake`` per-batch counts."""
    warehouse = load.warehouse
    batch_keys = ["hour_start", "version_id", "batch_no"]
    delivery_counts = materialize(deliveries.groupBy(*deliveries.columns).count())
    new_rows = views.exclude_written_rows(warehouse, "intake_rows", delivery_counts)
    counts = union_all(
        [
            delivery_counts.selectExpr(
                *batch_keys, "count deliveries", "0L distinct_rows", "0L bad_time_rows"
            ),
            new_rows.selectExpr(
                *batch_keys, "1L distinct_rows", "bigint(bad_time) bad_time_rows"
            ),
        ]
    )
    sum_exprs = [
        F.sum(metric).alias(metric)
        for metric in ("deliveries", "distinct_rows", "bad_time_rows")
    ]
    batch_counts = counts.groupBy(*batch_keys).agg(*sum_exprs)
    _, written_counts = run_concurrently(
        warehouse.spark,
        lambda: load.append(
            "intake_rows", new_rows.select("row_id"), bucket_by=views.ROW_BUCKET_EXPR
        ),
        lambda: load.append("batch_intake", batch_counts, bucket_by=_WEEK_BUCKET_EXPR),
    )
    hourly_counts = (
        _union_with_published(warehouse, "batch_intake", written_counts, ["hour_start"])
        .groupBy("hour_start")
        .agg(
            *sum_exprs,
            F.count_distinct("version_id", "batch_no").alias("batches"),
            F.count_distinct("version_id").alias("versions"),
        )
        .select(
            "hour_start",
            "deliveries",
            "distinct_rows",
            "batches",
            "versions",
            "bad_time_rows",
        )
    )
    load.upsert("hourly_intake", hourly_counts, ["hour_start"])


def _find_clashes(load: Load, deliveries: DataFrame) -> None:
    """Append each clashing pair when its second row arrives, using ``room_bookings`` as state."""
    warehouse = load.warehouse
    new_bookings = views.exclude_written_rows(
        warehouse, "room_bookings", deliveries.distinct()
    )
    new_bookings = load.append(
        "room_bookings", new_bookings, bucket_by=views.VERSION_BUCKET_EXPR
    )
    new_bookings = new_bookings.withColumn("fresh", F.lit(True))
    bookings = _union_with_published(
        warehouse, "room_bookings", new_bookings, _ROOM_DAY_KEY
    ).fillna(False, "fresh")
    clashes = find_overlapping_row_pairs(
        bookings, _ROOM_DAY_KEY, "turno", "row_id", wanted="a.fresh OR b.fresh"
    )
    load.append("room_clashes", clashes)


def _union_with_published(
    warehouse: Warehouse, table: str, rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Union ``rows`` with the table's committed rows that match on ``join_keys``."""
    if not warehouse.has_written(table):
        return rows
    candidates = warehouse.read_near(table, rows)
    return union_all(
        [
            rows,
            join_lookup(
                candidates, rows.select(*join_keys).distinct(), join_keys, "left_semi"
            ),
        ]
    )
