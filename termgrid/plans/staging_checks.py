"""Data quality checks for ``staging_rows`` that a load would drop, duplicate or misclassify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import weekday_abbreviation
from termgrid.functions.text import (
    clean_list_items,
    comparable_name,
    has_only_plain_spaces,
    lists_features,
    room_name,
)
from termgrid.operators.classes import with_class_times
from termgrid.operators.links import (
    HAS_SLOT_KEY,
    SLOT_KEY,
    SlotFeaturePools,
    count_missing_features,
)
from termgrid.operators.partitioning import (
    join_lookup,
    repartition_small_scan,
    union_all,
    with_costly_columns,
    with_bloom_filter_flag,
)
from termgrid.operators.resolution import first_per_key
from termgrid.operators.similarity import match_within_one_edit
from termgrid.runtime import limit_task_size, materialize
from termgrid.schema import FEATURE_LISTS, FIELD_NAMES, WEEKDAY_ABBREVIATIONS
from termgrid.sources.warehouse import Warehouse


def find_ambiguous_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shift names with multiple stored shifts or multiple definitions within a version.

    An ambiguous name causes join fan-out, and its version fails to load if ``feature_rows`` > 0.
    """
    tables = Warehouse(spark, data_dir)
    shift_usage = (
        tables.read("staging_rows")
        .filter("turno IS NOT NULL")
        .fillna(0, "inscritos_no_turno")
        .groupBy(
            "version_id", "turno", "unidade_execucao", "turma", "inscritos_no_turno"
        )
        .agg(F.count("*").alias("rows"), F.count_if(lists_features()).alias("listing"))
        .groupBy("version_id", "turno")
        .agg(
            F.expr("count(unidade_execucao, turma) AS definitions"),
            F.sum("rows").alias("row_count"),
            F.sum("listing").alias("feature_rows"),
        )
    )
    return (
        _with_stored_shift_count(tables, shift_usage)
        .filter("stored_shifts > 1 OR definitions > 1")
        .select(
            "version_id",
            "turno",
            "stored_shifts",
            "definitions",
            "row_count",
            "feature_rows",
        )
    )


def find_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records within each version, comparing parseable times and dates by value.

    Row hashes are counted first, so only candidate duplicates are shuffled and compared in full.
    """
    staged = Warehouse(spark, data_dir).read("staging_rows")
    normalized = {
        "inicio": F.coalesce("start_time", "inicio"),
        "fim": F.coalesce("end_time", "fim"),
        "dia": F.when(F.isnull("class_date"), F.col("dia")),
    }
    dedup_key = ["version_id", "class_date", *FIELD_NAMES]
    hashed = (
        with_class_times(staged)
        .withColumns(normalized)
        .withColumn("hash", F.xxhash64(*dedup_key))
    )
    with limit_task_size(spark, staged.count()):
        duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
        return materialize(
            with_bloom_filter_flag(hashed, "may_repeat", duplicate_hashes)
            .filter("may_repeat")
            .groupBy(*dedup_key)
            .agg(
                F.min("row_id").alias("first_row_id"),
                F.max("row_id").alias("last_row_id"),
                F.count("*").alias("copies"),
            )
            .filter("copies > 1")
            .select("first_row_id", "last_row_id", "version_id", "turno", "copies")
        )


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per staged version to detect empty, misaligned or overlong columns."""
    staged = Warehouse(spark, data_dir).read("staging_rows")

    def count_values(fields: list[str]) -> DataFrame:
        string_columns = [F.col(name).cast("string") for name in fields]
        counts = staged.groupBy("version_id", *fields).agg(F.count("*").alias("rows"))
        return counts.unpivot(
            ["version_id", "rows"], string_columns, "field_name", "value"
        )

    # Weekly classes differ only by date, so grouping without it leaves far fewer rows to unpivot.
    non_date_fields = [name for name in FIELD_NAMES if name != "dia"]
    with limit_task_size(spark, staged.count()):
        return materialize(
            union_all([count_values(non_date_fields), count_values(["dia"])])
            .groupBy("version_id", "field_name", "value")
            .agg(F.sum("rows").alias("rows"))
            .groupBy("version_id", "field_name")
            .agg(
                F.sum("rows").alias("row_count"),
                F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
                F.expr("sum(if(value = '', rows, 0)) AS empty_count"),
                F.count("value").alias("distinct_count"),
                F.max(F.length("value")).alias("max_length"),
            )
        )


def reconcile_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per version that the shift join would drop, match once or fan out."""
    tables = Warehouse(spark, data_dir)
    staged = tables.read("staging_rows")
    shift_usage = staged.groupBy("version_id", "turno").agg(F.count("*").alias("rows"))
    categories = {
        "rows_without_turno": "turno IS NULL",
        "rows_unknown_shift": "turno IS NOT NULL AND stored_shifts = 0",
        "rows_one_shift": "stored_shifts = 1",
        "rows_many_shifts": "stored_shifts > 1",
    }
    return (
        _with_stored_shift_count(tables, shift_usage)
        .groupBy("version_id")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.expr(f"sum(if({cond}, rows, 0)) AS {name}")
                for name, cond in categories.items()
            ),
            F.expr("sum(rows * stored_shifts) AS matched_pairs"),
            F.max("stored_shifts").alias("max_matches"),
        )
        .selectExpr(
            "*",
            "try_divide(matched_pairs, rows_one_shift + rows_many_shifts) AS fanout",
        )
    )


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched room names and weekday abbreviations, which would load as nulls."""
    tables = Warehouse(spark, data_dir)
    lookup_columns = [
        room_name("sala_aula").alias("sala_aula"),
        F.expr("nullif(dia_da_semana, '')").alias("dia_da_semana"),
    ]
    known_values = union_all(
        tables.read(table).selectExpr(
            f"'{field}' AS field_name", f"{column} AS raw_value"
        )
        for field, table, column in (
            ("sala_aula", "class_rooms", "name"),
            ("dia_da_semana", "weekdays", "abbreviation"),
        )
    )
    return (
        tables.read("staging_rows")
        .unpivot("version_id", lookup_columns, "field_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("version_id").alias("version_count"),
            F.min("version_id").alias("first_version_id"),
        )
        .join(known_values, ["field_name", "raw_value"], "left_anti")
    )


def match_unknown_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown room name to the closest stored room.

    Matching ignores case, whitespace and Unicode form, and allows an edit distance of up to one.
    ``tied_rooms`` counts the rooms at the same distance as the suggested match.
    """
    tables = Warehouse(spark, data_dir)
    rooms = tables.read("class_rooms").filter("name IS NOT NULL")
    unknown_names = materialize(
        tables.read("staging_rows")
        .select(room_name("sala_aula").alias("name"))
        .dropna()
        .distinct()
        .join(rooms, "name", "left_anti")
        .select(
            F.col("name").alias("sala_aula"), comparable_name("name").alias("wanted")
        )
    )
    known_names = materialize(
        rooms.withColumn("known", comparable_name("name"))
        .groupBy("known")
        .agg(
            F.min(F.struct("room_id", "name")).alias("room"),
            F.count("*").alias("rooms"),
        )
    )
    best_matches = (
        match_within_one_edit(unknown_names.select("wanted").distinct(), known_names)
        .join(known_names, "known")
        .groupBy("wanted", "distance")
        .agg(F.min("room").alias("room"), F.sum("rooms").alias("rooms"))
        .transform(first_per_key, ["wanted"], "distance")
    )
    return join_lookup(unknown_names, best_matches, "wanted", "left").selectExpr(
        "sala_aula",
        "room.room_id",
        "room.name AS room_name",
        "distance",
        "coalesce(rooms, 0) AS tied_rooms",
    )


def room_capacity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms whose stored capacity differs from a capacity in the staged rows."""
    tables = Warehouse(spark, data_dir)
    staged_capacities = materialize(
        tables.read("staging_rows")
        .selectExpr("sala_aula AS name", "lotacao AS capacity")
        .filter("name IS NOT NULL AND capacity IS NOT NULL")
        .groupBy("name", "capacity")
        .agg(F.count("*").alias("times"))
    )
    capacity_stats = staged_capacities.groupBy("name").agg(
        F.sum("times").alias("statements"),
        F.min("capacity").alias("min_stated"),
        F.max("capacity").alias("max_stated"),
        F.expr("min_by(capacity, (-times, capacity)) AS usual_stated"),
    )
    return (
        join_lookup(tables.read("class_rooms"), capacity_stats, "name")
        .join(staged_capacities, ["name", "capacity"], "left")
        .selectExpr(
            "room_id",
            "capacity AS stored_capacity",
            "statements",
            "statements - coalesce(times, 0) AS differing_statements",
            "min_stated",
            "max_stated",
            "usual_stated",
        )
        .filter("differing_statements > 0")
    )


def calendar_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with missing, invalid or inconsistent dates, weekdays or times."""
    weekday = F.coalesce("dia_da_semana", F.lit(""))
    faults = F.array(
        F.when(F.expr("coalesce(dia, '') = ''"), "no_date").when(
            F.isnull("class_date"), "bad_date"
        ),
        F.when(F.expr("start_time IS NULL OR end_time IS NULL"), "no_time").when(
            F.expr("end_time <= start_time"), "not_after_start"
        ),
        F.when(~weekday.isin(*WEEKDAY_ABBREVIATIONS), "unknown_weekday").when(
            weekday != F.col("expected_weekday"), "wrong_weekday"
        ),
    )
    return (
        with_class_times(Warehouse(spark, data_dir).read("staging_rows"))
        .withColumn("expected_weekday", weekday_abbreviation("class_date"))
        .select(
            "row_id", F.explode(faults).alias("fault"), "version_id", "expected_weekday"
        )
        .filter("fault IS NOT NULL")
    )


def compare_feature_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the row-wise and bulk loads disagree on whether the room lacks features.

    The row-wise load strips all whitespace and uses only the row's own feature lists. The bulk
    load strips only spaces and merges the lists of all rows in a slot.
    """
    staged = repartition_small_scan(
        Warehouse(spark, data_dir).read("staging_rows"), "row_id"
    )
    rows = materialize(
        with_class_times(staged).select("row_id", *SLOT_KEY, *FEATURE_LISTS.values())
    )
    feature_text = F.concat_ws("", *FEATURE_LISTS.values())
    loads_identically = F.expr(f"alone AND {HAS_SLOT_KEY}") & has_only_plain_spaces(
        feature_text
    )
    return (
        SlotFeaturePools(rows)
        .with_missing()
        .filter(~loads_identically)
        .transform(
            with_costly_columns, missing_by_row=count_missing_features(clean_list_items)
        )
        .filter("(missing_by_row = 0) != (missing_by_slot = 0)")
        .select("row_id", "version_id", "turno", "missing_by_row", "missing_by_slot")
    )


def stale_overcrowding_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per version by whether stored and uploaded values indicate overcrowding."""
    tables = Warehouse(spark, data_dir)
    shifts = tables.read("shifts").selectExpr("name AS turno", "shift_id", "enrollment")
    rooms = tables.read("class_rooms").selectExpr(
        "name AS sala_aula", "room_id", "capacity"
    )
    categories = {
        "not_comparable": "by_upload IS NULL OR by_store IS NULL",
        "overcrowded_both": "by_upload AND by_store",
        "upload_only": "by_upload AND NOT by_store",
        "stored_only": "NOT by_upload AND by_store",
        "neither": "NOT by_upload AND NOT by_store",
    }
    return (
        tables.read("staging_rows")
        .withColumn("by_upload", F.expr("inscritos_no_turno > lotacao"))
        .groupBy("version_id", "turno", "sala_aula", "by_upload")
        .agg(F.count("*").alias("rows"))
        .transform(
            join_lookup, first_per_key(shifts, ["turno"], "shift_id"), "turno", "left"
        )
        .transform(
            join_lookup,
            first_per_key(rooms, ["sala_aula"], "room_id"),
            "sala_aula",
            "left",
        )
        .withColumn("by_store", F.expr("enrollment > capacity"))
        .groupBy("version_id")
        .agg(
            *(
                F.expr(f"sum(if({cond}, rows, 0)) AS {name}")
                for name, cond in categories.items()
            )
        )
    )


def _with_stored_shift_count(tables: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``stored_shifts``, the number of stored shifts whose name matches ``turno``."""
    shifts_by_name = tables.read("shifts").groupBy(F.col("name").alias("turno"))
    shift_counts = shifts_by_name.agg(F.count("*").alias("stored_shifts"))
    return join_lookup(df, shift_counts, "turno", "left").fillna(0, "stored_shifts")
