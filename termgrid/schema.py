"""Timetable field definitions and warehouse table schemas."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """One of the 13 fields of a timetable row."""

    name: str
    header: str
    kind: str = "text"
    max_length: int | None = None


# The upload format: column name, header text and validation rule for each field, in file order.
FIELDS = (
    Field("curso", "Curso", max_length=255),
    Field("unidade_execucao", "Unidade de execução", max_length=255),
    Field("turno", "Turno", max_length=255),
    Field("turma", "Turma", max_length=255),
    Field("inscritos_no_turno", "Inscritos no turno", "integer"),
    Field("dia_da_semana", "Dia da Semana", max_length=50),
    Field("inicio", "Início", "time"),
    Field("fim", "Fim", "time"),
    Field("dia", "Dia", "date"),
    Field("caracteristicas_pedidas", "Características da sala pedida para a aula"),
    Field("sala_aula", "Sala da aula", max_length=255),
    Field("lotacao", "Lotação", "integer"),
    Field("caracteristicas_reais", "Características reais da sala"),
)
FIELD_NAMES = [field.name for field in FIELDS]

# The fields that identify a row's shift.
SHIFT_FIELDS = ["curso", "unidade_execucao", "turno", "turma"]

# Reserved values in uploads: the sentinel for a class that needs no room, and the weekday
# abbreviations from Monday to Sunday.
NO_ROOM_NEEDED = "Não necessita de sala"
WEEKDAY_ABBREVIATIONS = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom")

# Maps each feature type to the field that lists those features.
FEATURE_LISTS = {
    "requested": "caracteristicas_pedidas",
    "real": "caracteristicas_reais",
}

_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELD_NAMES)
_TYPED_FIELDS = ", ".join(
    f"{f.name} {'int' if f.kind == 'integer' else 'string'}" for f in FIELDS
)

TABLES = {
    "schedule_versions": (
        "version_id bigint, status string, uploaded_at timestamp, binary_file binary"
    ),
    "staging_rows": f"row_id bigint, version_id bigint, {_TYPED_FIELDS}",
    "batch_rows": (
        f"row_id bigint, version_id bigint, batch_no int, sent_at timestamp, {_TEXT_FIELDS}"
    ),
    "academic_programs": "program_id bigint, name string",
    "subjects": "subject_id bigint, name string, program_id bigint",
    "class_groups": "class_group_id bigint, name string",
    "shifts": (
        "shift_id bigint, name string, subject_id bigint, class_group_id bigint, enrollment int"
    ),
    "class_rooms": "room_id bigint, name string, capacity int",
    "weekdays": "weekday_id bigint, name string, abbreviation string",
    "room_features": "feature_id bigint, name string",
    "schedules": (
        "schedule_id bigint, version_id bigint, shift_id bigint, room_id bigint, "
        "weekday_id bigint, start_time string, end_time string, class_date date"
    ),
    "schedule_features": "schedule_id bigint, feature_id bigint, feature_type string",
    "quality_issues": (
        "schedule_id bigint, version_id bigint, issue_type string, description string"
    ),
}

# The natural key columns of each dimension table.
NATURAL_KEYS = {
    "academic_programs": ["name"],
    "subjects": ["name", "program_id"],
    "class_groups": ["name"],
    "shifts": ["name", "subject_id", "class_group_id"],
    "class_rooms": ["name"],
    "weekdays": ["abbreviation"],
    "room_features": ["name"],
}

# Maps each foreign key column to the table it references.
ID_OWNERS = {
    "version_id": "schedule_versions",
    "program_id": "academic_programs",
    "subject_id": "subjects",
    "class_group_id": "class_groups",
    "shift_id": "shifts",
    "room_id": "class_rooms",
    "weekday_id": "weekdays",
    "feature_id": "room_features",
    "schedule_id": "schedules",
}


def columns_of(table: str) -> dict[str, str]:
    """Return a table's column names mapped to their types, in schema order."""
    return dict(column.split() for column in TABLES[table].split(","))


def id_of(table: str) -> str:
    """Return the name of a table's id column."""
    return next(iter(columns_of(table)))
