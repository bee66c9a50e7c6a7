"""Derive the new dimension rows introduced by bulk-loaded versions.

Versions are treated as if loaded sequentially, each inserting only rows that do not yet exist. This
is equivalent to assigning each missing row to the earliest version that contains it, so a single
aggregation registers any number of versions. Each builder returns the new rows with that
``version_id`` and no surrogate key. A null name never matches, so every version that contains one
inserts it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.text import list_items
from termgrid.schema import FEATURE_LISTS, NATURAL_KEYS


def new_programs(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Return the programmes in ``rows`` that are not yet in ``programs``."""
    candidates = rows.select("version_id", F.col("curso").alias("name"))
    return _deduplicate_to_earliest_version(candidates).join(
        programs, "name", "left_anti"
    )


def new_class_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the class groups not yet in ``groups``; a comma-separated list counts as one name."""
    candidates = rows.select("version_id", F.col("turma").alias("name")).dropna()
    return _deduplicate_to_earliest_version(candidates).join(
        groups, "name", "left_anti"
    )


def new_subjects(
    rows: DataFrame, programs: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Return the subjects not yet in ``subjects``, one per programme matched by name."""
    candidates = rows.select(
        "version_id", F.col("unidade_execucao").alias("name"), "curso"
    )
    return (
        _deduplicate_to_earliest_version(candidates)
        .join(programs.select("program_id", F.col("name").alias("curso")), "curso")
        .drop("curso")
        .join(subjects, NATURAL_KEYS["subjects"], "left_anti")
    )


def new_shifts(
    rows: DataFrame, subjects: DataFrame, groups: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return the shifts not yet in ``shifts``, for every subject and group matched by name.

    The earliest version containing a shift inserts one row per distinct enrolment. Enrolments from
    later versions are ignored.
    """
    natural_key = NATURAL_KEYS["shifts"]
    incoming = rows.select(
        "version_id", "turno", "unidade_execucao", "turma", "inscritos_no_turno"
    ).distinct()
    with_subject = join_by_name(incoming, "unidade_execucao", subjects, "subject_id")
    candidates = join_by_name(
        with_subject, "turma", groups, "class_group_id"
    ).selectExpr(
        "version_id",
        "turno AS name",
        "subject_id",
        "class_group_id",
        "coalesce(inscritos_no_turno, 0) AS enrollment",
    )
    version_window = Window.partitionBy(*natural_key, _version_if_name_null()).orderBy(
        "version_id"
    )
    return (
        _deduplicate_to_earliest_version(candidates)
        .join(shifts, natural_key, "left_anti")
        .withColumn("arrival", F.rank().over(version_window))
        .filter("arrival = 1")
        .drop("arrival")
    )


def new_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Return the items of either feature list that are not yet in ``features``."""
    distinct_lists = rows.groupBy(*FEATURE_LISTS.values()).agg(
        F.min("version_id").alias("version_id")
    )
    feature_names = F.concat(*(list_items(column) for column in FEATURE_LISTS.values()))
    candidates = distinct_lists.select(
        "version_id", F.explode(feature_names).alias("name")
    )
    return _deduplicate_to_earliest_version(candidates).join(
        features, "name", "left_anti"
    )


# Each builder takes the input rows, the parent dimensions and the existing dimension table.
DIMENSION_ROW_BUILDERS = {
    "academic_programs": new_programs,
    "subjects": new_subjects,
    "class_groups": new_class_groups,
    "shifts": new_shifts,
    "room_features": new_features,
}


def join_by_name(
    rows: DataFrame, name_col: str, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Inner join each row to all dimension rows named in ``name_col``, adding their ``columns``.

    A dimension row with a ``version_id`` only matches rows from that version onwards.
    """
    valid_from = "version_id" if "version_id" in dimension.columns else "NULL"
    lookup = dimension.selectExpr(
        *columns, f"name AS {name_col}", f"{valid_from} AS since"
    )
    return (
        rows.join(lookup, name_col)
        .filter("since IS NULL OR since <= version_id")
        .drop("since")
    )


def _deduplicate_to_earliest_version(candidates: DataFrame) -> DataFrame:
    dedup_cols = [column for column in candidates.columns if column != "version_id"]
    return (
        candidates.groupBy(*dedup_cols, _version_if_name_null().alias("nameless_in"))
        .agg(F.min("version_id").alias("version_id"))
        .drop("nameless_in")
    )


def _version_if_name_null() -> Column:
    return F.when(F.isnull("name"), F.col("version_id"))
