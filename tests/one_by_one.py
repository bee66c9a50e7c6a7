"""Naive reference loaders that parse character by character and load rows sequentially."""

import datetime
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass, field

from termgrid.schema import FEATURE_LISTS, FIELD_NAMES, FIELDS, NATURAL_KEYS, id_of
from tests.tables import read_table

WHITE_SPACE = "\t\n\v\f\r\N{BYTE ORDER MARK}" + "".join(
    chr(codepoint)
    for codepoint in range(0x3001)
    if unicodedata.category(chr(codepoint)).startswith("Z")
)


def time_of(text, strict=False):
    match = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", text or "")
    if not match or (strict and not match[3]):
        return None
    try:
        return datetime.time(*map(int, match.groups("0"))).isoformat()
    except ValueError:
        return None


def date_of(text):
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return match and datetime.date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def integer_of(text):
    if re.fullmatch(r" *[+-]?[0-9]+ *", str(text)) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def leading_integer_of(text):
    match = re.match(r"[+-]?[0-9]+", (text or "").lstrip(WHITE_SPACE))
    return match and integer_of(match[0])


def split_items(text, padding=" "):
    return {item.strip(padding) for item in text.split(",")} if text else set()


def parse_file(content):
    """Parse CSV bytes into (file-level error, records), with the header as the first record."""
    if not content:
        return "missing" if content is None else "empty", []
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "encoding", []
    records = []
    fields = []
    value = None
    in_quotes = False
    pos = 0
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = lookahead if lookahead == ('""' if in_quotes else "\r\n") else text[pos]
        pos += len(token)
        if token == '"':
            in_quotes, value = not in_quotes, value or ""
        elif in_quotes or token not in (";", "\n", "\r\n"):
            value = (value or "") + token[0]
        else:
            fields, value = [*fields, value], None
            if token != ";":
                records.append(fields)
                fields = []
    if in_quotes:
        return "open_quote", []
    return None, records if text.endswith("\n") else [*records, [*fields, value]]


def row_fault(row):
    """Return the row's first bulk-load validation error as (rule, field), or None if valid."""
    checks = {
        "length": lambda f, value: f.max_length and len(value) > f.max_length,
        "integer": lambda f, value: f.kind == "integer" and integer_of(value) is None,
        "time": lambda f, value: f.kind == "time" and not time_of(value),
        "date": lambda f, value: f.kind == "date" and value and not date_of(value),
    }
    for rule, is_invalid in checks.items():
        for f in FIELDS:
            if row[f.name] is not None and is_invalid(f, row[f.name]):
                return rule, f.name
    return None


def parse_by_position(content):
    """Parse columns by position. Return typed rows and errors as (record number, rule, field)."""
    file_error, records = parse_file(content)
    rows = []
    errors = [(0, file_error, None)] if file_error else []
    parsers = {"integer": integer_of, "time": time_of}
    for record_no, record in enumerate(records[1:], 1):
        row = dict(zip(FIELD_NAMES, record))
        if len(record) != len(FIELDS):
            errors.append((record_no, "field_count", None))
            continue
        if row_error := row_fault(row):
            errors.append((record_no, *row_error))
        rows.append(
            {
                f.name: parsers.get(f.kind, lambda text: text)(row[f.name])
                for f in FIELDS
            }
        )
    return rows, errors


def parse_by_header(content):
    """Parse columns by header name. Return rows of strings, or None if the file is unreadable."""
    file_error, records = parse_file(content)
    if file_error:
        return None
    max_fields = max(map(len, records))
    header, *records = records
    if any(header.count(f.header) != 1 for f in FIELDS) or max_fields > len(header):
        return None
    return [
        {f.name: dict(zip(header, r)).get(f.header) or "" for f in FIELDS}
        for r in records
    ]


@dataclass
class ScheduledClass:
    version_id: int
    shift: dict
    room: dict
    weekday: dict
    times: tuple
    features: dict = field(default_factory=dict)

    def feature_names(self, feature_type):
        return sorted({feature["name"] for feature in self.features[feature_type]})

    def issues(self):
        messages = {}
        enrollment = self.shift["enrollment"]
        capacity = self.room.get("capacity")
        if capacity is not None and enrollment > capacity:
            messages["sobrelotação"] = (
                f"Turno com {enrollment} alunos excede a capacidade da sala ({capacity})"
            )
        if any(
            feature not in self.features["real"]
            for feature in self.features["requested"]
        ):
            messages["desadequado"] = "Aula em sala desadequada"
        if self.weekday.get("name") == "Sábado" and self.times[0] == "08:00:00":
            messages["horário indesejado"] = "Aula às 8h00 da manhã no sábado"
        return messages


class Model:
    """In-memory model of a directory's dimension tables and the classes loaded against them."""

    def __init__(self, data_dir, tables=NATURAL_KEYS):
        self.tables = {
            t: read_table(data_dir, t) if t in tables else [] for t in NATURAL_KEYS
        }
        self.classes = []
        self._found = {}

    def find(self, table, **key):
        cache_key = table, *key.items()
        if cache_key not in self._found:
            self._found[cache_key] = [
                row for row in self.tables[table] if key.items() <= row.items()
            ]
        return [] if None in key.values() else self._found[cache_key]

    def add(self, table, **values):
        self._found.clear()
        self.tables[table].append(
            {id_of(table): 2**70 + len(self.tables[table]), **values}
        )
        return self.tables[table][-1]

    def find_or_add(self, table, defaults=None, **key):
        matches = sorted(self.find(table, **key), key=lambda row: row[id_of(table)])
        return matches[0] if matches else self.add(table, **key, **(defaults or {}))

    def load_version(self, version_id, rows):
        """Bulk-load a version. Return (insert counts per table, classes), or None if rejected."""
        if any(map(row_fault, rows)):
            return None
        initial_counts = {table: len(records) for table, records in self.tables.items()}
        self._register(rows)
        shifts_with_features = {
            r["turno"] for r in rows if any(r[name] for name in FEATURE_LISTS.values())
        }
        if any(
            len(self.find("shifts", name=name)) > 1 for name in shifts_with_features
        ):
            self.tables = {
                table: records[: initial_counts[table]]
                for table, records in self.tables.items()
            }
            self._found.clear()
            return None
        classes = list(self._classes(version_id, rows))
        self.classes += classes
        return {
            table: len(self.tables[table]) - initial_counts[table]
            for table in initial_counts
        }, classes

    def load_row(self, version_id, row):
        """Load a single valid row using row-wise load semantics."""
        program = self.find_or_add("academic_programs", name=row["curso"])
        subject = self.find_or_add(
            "subjects", name=row["unidade_execucao"], program_id=program["program_id"]
        )
        shift_defaults = {
            "subject_id": subject["subject_id"],
            "class_group_id": self.find_or_add("class_groups", name=row["turma"])[
                "class_group_id"
            ],
            "enrollment": leading_integer_of(row["inscritos_no_turno"]) or 0,
        }
        shift = self.find_or_add("shifts", shift_defaults, name=row["turno"])
        room = {}
        if row["sala_aula"] not in (None, "", "Não necessita de sala"):
            capacity = leading_integer_of(row["lotacao"]) or None
            room = self.find_or_add(
                "class_rooms", {"capacity": capacity}, name=row["sala_aula"]
            )
        features = {
            feature_type: [
                self.find_or_add("room_features", name=item)
                for item in split_items(row[name], WHITE_SPACE)
            ]
            for feature_type, name in FEATURE_LISTS.items()
        }
        weekday = self.find_or_add("weekdays", abbreviation=row["dia_da_semana"])
        self.classes.append(
            ScheduledClass(
                version_id, shift, room, weekday, _parse_times_and_date(row), features
            )
        )

    def timetable(self):
        """Yield a denormalized row for each loaded class, with dimension IDs resolved to names."""
        for c in self.classes:
            subject = self._one("subjects", subject_id=c.shift["subject_id"])
            yield (
                c.version_id,
                self._one(
                    "academic_programs", program_id=subject.get("program_id")
                ).get("name"),
                subject.get("name"),
                c.shift["name"],
                self._one("class_groups", class_group_id=c.shift["class_group_id"]).get(
                    "name"
                ),
                c.shift["enrollment"],
                c.room.get("name"),
                c.weekday.get("name"),
                *c.times,
                c.feature_names("requested"),
                c.feature_names("real"),
            )

    def _one(self, table, **key):
        return next(iter(self.find(table, **key)), {})

    def _register(self, rows):
        for name in {row["curso"] for row in rows}:
            self.find_or_add("academic_programs", name=name)
        for name, program_name in {
            (row["unidade_execucao"], row["curso"]) for row in rows
        }:
            for program in self.find("academic_programs", name=program_name):
                self.find_or_add(
                    "subjects", name=name, program_id=program["program_id"]
                )
        for name in {row["turma"] for row in rows} - {None}:
            self.find_or_add("class_groups", name=name)
        for feature_list in {
            row[name] for row in rows for name in FEATURE_LISTS.values()
        }:
            for name in split_items(feature_list):
                self.find_or_add("room_features", name=name)
        distinct_shifts = {
            (
                row["turno"],
                row["unidade_execucao"],
                row["turma"],
                row["inscritos_no_turno"] or 0,
            )
            for row in rows
        }
        candidates = [
            (
                dict(
                    name=name,
                    subject_id=s["subject_id"],
                    class_group_id=g["class_group_id"],
                ),
                n,
            )
            for name, subject, group, n in distinct_shifts
            for s in self.find("subjects", name=subject)
            for g in self.find("class_groups", name=group)
        ]
        for key, enrollment in [
            c for c in candidates if not self.find("shifts", **c[0])
        ]:
            self.add("shifts", **key, enrollment=enrollment)

    def _classes(self, version_id, rows):
        features_by_slot = defaultdict(set)
        for row in rows:
            if None not in _parse_times_and_date(row):
                for feature_type, name in FEATURE_LISTS.items():
                    features_by_slot[
                        row["turno"], _parse_times_and_date(row), feature_type
                    ] |= split_items(row[name])
        for row in rows:
            features = {
                feature_type: [
                    feature
                    for item in features_by_slot[
                        row["turno"], _parse_times_and_date(row), feature_type
                    ]
                    for feature in self.find("room_features", name=item)
                ]
                for feature_type in FEATURE_LISTS
            }
            for shift in self.find("shifts", name=row["turno"]):
                for room in self.find("class_rooms", name=row["sala_aula"]) or [{}]:
                    for weekday in self.find(
                        "weekdays", abbreviation=row["dia_da_semana"]
                    ) or [{}]:
                        yield ScheduledClass(
                            version_id,
                            shift,
                            room,
                            weekday,
                            _parse_times_and_date(row),
                            features,
                        )


def pending_files(data_dir):
    """Return (version ID, file content) for each pending upload, sorted by version ID."""
    queue = read_table(data_dir, "schedule_versions")
    return sorted(
        (v["version_id"], v["binary_file"]) for v in queue if v["status"] == "pending"
    )


def load_queue(data_dir):
    """Load all pending uploads and return the model and each version's outcome."""
    model = Model(data_dir)
    return model, [load_file(model, *upload) for upload in pending_files(data_dir)]


def load_file(model, version_id, content):
    """Bulk-load one file into the model and return the version's outcome."""
    rows, errors = parse_by_position(content)
    result = None if errors else model.load_version(version_id, rows)
    if not result:
        return version_id, "error" if content else "pending", 0, 0, 0, 0
    insert_counts, classes = result
    num_issues = sum(len(c.issues()) for c in classes)
    return (
        version_id,
        "processed",
        insert_counts["shifts"],
        len(classes),
        count_links(classes),
        num_issues,
    )


def count_links(classes):
    return sum(len(features) for c in classes for features in c.features.values())


def is_valid_batch_row(row):
    names = [
        row[name]
        for name in ("curso", "unidade_execucao", "turno", "turma", "dia_da_semana")
    ]
    parsed_values = (
        time_of(row["inicio"], True),
        time_of(row["fim"], True),
        date_of(row["dia"]),
    )
    return None not in (*names, *parsed_values)


def _parse_times_and_date(row):
    return time_of(row["inicio"]), time_of(row["fim"]), date_of(row["dia"])
