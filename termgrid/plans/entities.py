"""Set-based find-or-create for the entities referenced by the rows of a load.

When several rows use the same name, ``order_col`` determines which one is first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.text import clean_list_items
from termgrid.operators.links import explode_row_features
from termgrid.operators.partitioning import join_lookup
from termgrid.operators.resolution import first_per_key
from termgrid.runtime import run_concurrently
from termgrid.schema import FEATURE_LISTS, SHIFT_FIELDS, id_of
from termgrid.sources.warehouse import Load


def find_or_create(
    load: Load, table: str, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the ``candidates`` (one per key) missing from a table; return each key with its id."""
    existing = load.warehouse.read_or_empty(table).select(*keys, id_of(table))
    created = load.create(table, candidates.join(existing, list(keys), "left_anti"))
    return first_per_key(existing, keys, id_of(table)).union(
        created.select(existing.columns)
    )


def extract_shift_descriptions(rows: DataFrame, order_col: str) -> DataFrame:
    """Return each distinct shift description in normalized rows, with its minimum ``order_col``."""
    return rows.groupBy(*SHIFT_FIELDS, "enrollment").agg(
        F.min(order_col).alias(order_col)
    )


def extract_rooms(rows: DataFrame, order_col: str) -> DataFrame:
    """Return each room ``name`` in normalized rows, with the ``capacity`` from its first row."""
    return first_per_key(
        rows.selectExpr("room_name AS name", "capacity", order_col), ["name"], order_col
    )


def resolve_shifts(load: Load, descriptions: DataFrame, order_col: str) -> DataFrame:
    """Find or create the described programs, subjects, groups and shifts; return the shift ids."""

    def resolve_by_name(table: str, name_col: str) -> DataFrame:
        names = descriptions.select(F.col(name_col).alias("name")).distinct()
        return find_or_create(load, table, names, ["name"]).withColumnRenamed(
            "name", name_col
        )

    def resolve_subjects() -> DataFrame:
        with_programs = join_lookup(
            descriptions, resolve_by_name("academic_programs", "curso"), "curso"
        )
        with_programs = with_programs.withColumnRenamed("unidade_execucao", "name")
        keys = ["name", "program_id"]
        subjects = find_or_create(
            load, "subjects", with_programs.select(*keys).distinct(), keys
        )
        return join_lookup(with_programs, subjects, keys)

    with_subjects, groups = run_concurrently(
        descriptions.sparkSession,
        resolve_subjects,
        lambda: resolve_by_name("class_groups", "turma"),
    )
    candidates = join_lookup(with_subjects, groups, "turma").selectExpr(
        "turno AS name", "subject_id", "class_group_id", "enrollment", order_col
    )
    deduplicated = first_per_key(candidates, ["name"], order_col).drop(order_col)
    return find_or_create(load, "shifts", deduplicated, ["name"])


def resolve_features(load: Load, rows: DataFrame) -> DataFrame:
    """Find or create the features in both feature lists; return each ``name`` with its id."""
    feature_lists = rows.select(*FEATURE_LISTS.values()).distinct()
    names = (
        explode_row_features(feature_lists, clean_list_items)
        .selectExpr("feature_name AS name")
        .distinct()
    )
    return find_or_create(load, "room_features", names, ["name"])
