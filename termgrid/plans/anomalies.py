"""Anomaly detection for versions that would load successfully but are statistical outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import date_value, time_text, weekday_abbreviation
from termgrid.functions.text import list_items, room_name
from termgrid.operators.history import with_previous_version
from termgrid.operators.links import count_missing_features
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.plans import views
from termgrid.runtime import run_concurrently, materialize
from termgrid.schema import FIELD_NAMES, FIELDS
from termgrid.sources.warehouse import Warehouse

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Lower bound on the estimated standard deviation, so smaller rate differences score below 1.
_MIN_SPREAD = 0.03

_NON_DATE_FIELDS = [name for name in FIELD_NAMES if name != "dia"]
_TEXT_AND_INTEGER_FIELDS = [
    field.name for field in FIELDS if field.kind in ("text", "integer")
]


def flag_anomalous_versions(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each staged version by its deviation from typical uploads and report the reasons.

    Each *signal* is a fraction of a version's rows that is expected to be low:

    - ``blank_<field>``: the field is empty;
    - ``misplaced_<field>``: the value follows a pattern that other versions use in another column;
    - ``overfull``, ``lacking_features``, ``backwards``: a pair of columns looks swapped;
    - ``undated``, ``wrong_weekday``: dates cannot be parsed, or day and month look swapped;
    - ``lost_programs``: rows of the previous version belong to programs that are now missing.

    Each signal's baseline is estimated from its median and 90th percentile across all versions,
    which are robust to a few outliers. ``anomaly_score`` is the number of standard deviations by
    which the ``strongest_signal`` exceeds its median, and ``reasons`` lists all signals whose
    score is at least ``threshold``.
    """
    warehouse = Warehouse(spark, data_dir)
    staging_rows = warehouse.read("staging_rows")

    def count_rows_by(*fields: str) -> DataFrame:
        return materialize(
            staging_rows.groupBy("version_id", *fields).agg(F.count("*").alias("rows"))
        )

    row_counts, date_counts = run_concurrently(
        spark,
        lambda: count_rows_by(*_NON_DATE_FIELDS),
        lambda: count_rows_by("dia", "dia_da_semana"),
    )
    lineage = materialize(_infer_previous_versions(row_counts))
    content_signals = [
        _row_signals(row_counts),
        _date_signals(date_counts),
        _misplaced_value_signals(row_counts),
    ]
    signals = materialize(
        union_all([*content_signals, _missing_program_signals(row_counts, lineage)])
    )
    baselines = signals.groupBy("signal").agg(
        F.percentile_approx("share", [0.5, 0.9]).alias("norm")
    )
    stddev_expr = f"greatest((norm[1] - norm[0]) / {_P90_Z_SCORE}, {_MIN_SPREAD})"
    reason = F.when(F.col("score") >= threshold, F.col("signal"))
    return (
        join_lookup(signals, baselines, "signal")
        .selectExpr(
            "*", "norm[0] AS usual", f"(share - norm[0]) / {stddev_expr} AS score"
        )
        .groupBy("version_id")
        .agg(
            F.max(F.struct("score", "signal", "share", "usual")).alias("strongest"),
            F.sort_array(F.collect_list(reason)).alias("reasons"),
        )
        .join(
            date_counts.groupBy("version_id").agg(F.sum("rows").alias("row_count")),
            "version_id",
        )
        .join(lineage, "version_id", "left")
        .join(views.version_statuses(warehouse), "version_id", "left")
        .selectExpr(
            "version_id",
            "status",
            "row_count",
            "previous_version_id",
            "strongest.score AS anomaly_score",
            "size(reasons) > 0 AS anomalous",
            "strongest.signal AS strongest_signal",
            "strongest.share AS observed_share",
            "strongest.usual AS usual_share",
            "reasons",
        )
    )


def _compute_signal_rates(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return one ``signal`` row per version and condition, with the ``share`` of matching rows."""
    rates = (
        (F.sum(F.when(condition, F.col("rows")).otherwise(0)) / F.sum("rows")).alias(
            signal
        )
        for signal, condition in conditions.items()
    )
    return (
        rows.groupBy("version_id")
        .agg(*rates)
        .unpivot("version_id", None, "signal", "share")
    )


def _row_signals(rows: DataFrame) -> DataFrame:
    blank_conditions = {
        f"blank_{field}": F.expr(f"coalesce(string({field}), '') = ''")
        for field in _NON_DATE_FIELDS
    }
    # A blank capacity is expected for classes that need no room.
    blank_conditions["blank_lotacao"] &= room_name("sala_aula").isNotNull()
    return _compute_signal_rates(
        rows,
        overfull=F.expr("inscritos_no_turno > lotacao"),
        lacking_features=count_missing_features(list_items) > 0,
        backwards=time_text("fim") <= time_text("inicio"),
        **blank_conditions,
    )


def _date_signals(date_counts: DataFrame) -> DataFrame:
    return _compute_signal_rates(
        date_counts.withColumn("class_date", date_value("dia")),
        undated=F.isnull("class_date"),
        wrong_weekday=weekday_abbreviation("class_date") != F.col("dia_da_semana"),
    )


def _misplaced_value_signals(rows: DataFrame) -> DataFrame:
    """Compute the row-weighted rate at which versions use a field's value patterns in other fields.

    The pattern is the first word for text, the value itself for a number, and the character shape
    for a code (``AB-12`` becomes ``A-9``).
    """
    first_token = F.regexp_extract(
        "value", r"\A(\p{L}?\p{Ll}++(?![0-9-])|-?[0-9]++\z)", 0
    )
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "A"), "[0-9]+", "9")
    string_columns = [F.col(field).cast("string") for field in _TEXT_AND_INTEGER_FIELDS]
    pattern_counts = (
        rows.unpivot(["version_id", "rows"], string_columns, "field", "value")
        .filter("value != ''")
        .groupBy(
            "version_id",
            "field",
            F.coalesce(F.nullif(first_token, F.lit("")), shape).alias("kind"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    pattern_distributions = (
        pattern_counts.groupBy("kind", "field")
        .agg(F.count("rows").alias("versions"))
        .groupBy("kind")
        .agg(
            F.expr("map_from_entries(collect_list((field, versions))) AS by_field"),
            F.sum("versions").alias("anywhere"),
        )
    )
    return (
        join_lookup(pattern_counts, pattern_distributions, "kind")
        .groupBy("version_id", F.expr("'misplaced_' || field AS signal"))
        .agg(
            F.expr("sum(rows * (1 - by_field[field] / anywhere)) / sum(rows) AS share")
        )
    )


def _infer_previous_versions(rows: DataFrame) -> DataFrame:
    """Infer each version's ``previous_version_id`` from where most of its shifts last appeared."""
    shifts = rows.select("turno", "version_id").dropna().distinct()
    return (
        with_previous_version(shifts, "turno")
        .groupBy("version_id", F.col("previous.version_id").alias("previous"))
        .count()
        .groupBy("version_id")
        .agg(F.expr("max_by(previous, (count, previous)) AS previous_version_id"))
    )


def _missing_program_signals(rows: DataFrame, lineage: DataFrame) -> DataFrame:
    program_rows = rows.filter("curso IS NOT NULL")
    program_counts = program_rows.groupBy("version_id", "curso").agg(
        F.sum("rows").alias("rows")
    )
    previous_counts = program_counts.withColumnRenamed(
        "version_id", "previous_version_id"
    )
    return (
        lineage.join(previous_counts, "previous_version_id")
        .join(
            program_counts.withColumnRenamed("rows", "rows_now"),
            ["version_id", "curso"],
            "left",
        )
        .transform(_compute_signal_rates, lost_programs=F.isnull("rows_now"))
    )
