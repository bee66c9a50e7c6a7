"""Validation rules for timetable rows, as column expressions that return the first error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions.clock import date_value, is_valid_time, time_text
from termgrid.functions.text import integer
from termgrid.schema import FIELDS

FIELD_RULES = ("length", "integer", "time", "date")

_REQUIRED_FIELDS = (
    "curso",
    "unidade_execucao",
    "turno",
    "turma",
    "dia_da_semana",
    "dia",
)


def fault(name: Column | str, field_name: str | None = None) -> Column:
    """Build a validation error struct with ``fault`` and ``field_name`` fields."""
    return F.struct(
        F.lit(name).alias("fault"), F.lit(field_name).cast("string").alias("field_name")
    )


def bulk_validation_error(rules: Sequence[str] = FIELD_RULES) -> Column:
    """Return the first failed rule in ``rules`` and the leftmost field that fails it, or null.

    Null fields and empty dates pass validation.
    """
    checks = []
    for rule in rules:
        for field in FIELDS:
            if rule == "length" and field.max_length:
                is_invalid = F.length(field.name) > field.max_length
            elif rule == field.kind:
                is_invalid = _is_unparseable(F.col(field.name), rule)
            else:
                continue
            checks.append(F.when(is_invalid, fault(rule, field.name)))
    return F.coalesce(*checks)


def import_validation_error() -> Column:
    """Return the error that aborts a header-based import at this record, or null.

    An invalid date aborts the import only if it has three slash-separated parts; any other text
    leaves the class without a date.
    """
    looks_like_date = F.col("dia").rlike(r"\A[^/]++/[^/]++/[^/]++\z")
    return (
        F.when(~is_valid_time("inicio", strict=True), fault("time", "inicio"))
        .when(~is_valid_time("fim", strict=True), fault("time", "fim"))
        .when(looks_like_date & date_value("dia").isNull(), fault("date", "dia"))
    )


def rejection() -> Column:
    """Return a struct of ``reason`` and ``bad_value`` for a rejected batch row, otherwise null."""

    def build_rejection(reason: str, value: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), value.alias("bad_value"))

    has_missing_field = F.expr(
        " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS)
    )
    return (
        F.when(
            has_missing_field,
            build_rejection("missing_field", F.lit(None).cast("string")),
        )
        .when(
            time_text("inicio", strict=True).isNull(),
            build_rejection("start_time", F.col("inicio")),
        )
        .when(
            time_text("fim", strict=True).isNull(),
            build_rejection("end_time", F.col("fim")),
        )
        .when(date_value("dia").isNull(), build_rejection("date", F.col("dia")))
    )


def _is_unparseable(value: Column, kind: str) -> Column:
    if kind == "integer":
        return value.isNotNull() & integer(value).isNull()
    if kind == "time":
        return ~is_valid_time(value)
    return (value != "") & date_value(value).isNull()
