"""Row-level loading that resolves each name to exactly one row of its table.

A name resolves to the existing row with the lowest id. If none exists, a new row is created from
the first input row that uses the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.faults import rejection
from termgrid.functions.text import room_name, stated_capacity, stated_enrollment
from termgrid.operators.classes import with_class_times
from termgrid.operators.partitioning import join_lookup, with_costly_columns


def parse_raw_fields(rows: DataFrame) -> DataFrame:
    """Parse raw text fields into typed columns, using null or 0 where no value can be parsed.

    Adds ``enrollment``, ``room_name``, ``capacity``, ``start_time``, ``end_time`` and
    ``class_date``.
    """
    room = room_name("sala_aula")
    return with_class_times(rows, strict=True).withColumns(
        {
            "enrollment": stated_enrollment("inscritos_no_turno"),
            "room_name": room,
            "capacity": F.when(room.isNotNull(), stated_capacity("lotacao")),
        }
    )


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` and ``bad_value`` for batch rows that cannot be loaded."""
    return with_costly_columns(rows, rejection=rejection()).select(
        *rows.columns, "rejection.*"
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the lowest ``order`` and dropping keys that contain nulls."""
    value_columns = [column for column in rows.columns if column not in (*key, order)]
    grouped = rows.dropna(subset=list(key)).groupBy(*key)
    if not value_columns:
        return grouped.agg(F.min(order).alias(order))
    return grouped.agg(F.min(F.struct(order, *value_columns)).alias("first")).select(
        *key, "first.*"
    )


def flag_rows_before_first_error(
    rows: DataFrame, group_key: Sequence[str], order: str, error_condition: str
) -> DataFrame:
    """Add ``stopped_at``, the ``order`` of each group's first row matching ``error_condition``.

    Also adds ``loaded``, which is true for earlier rows, or for all rows of a group with no errors.
    """
    first_errors = (
        rows.filter(error_condition)
        .groupBy(*group_key)
        .agg(F.min(order).alias("stopped_at"))
    )
    is_loaded = F.isnull("stopped_at") | (F.col(order) < F.col("stopped_at"))
    return join_lookup(rows, first_errors, group_key, "left").withColumn(
        "loaded", is_loaded
    )
