import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pytest

from termgrid.plans import uploads
from termgrid.schema import FIELD_NAMES, FIELDS
from termgrid.sources import landing
from termgrid.sources.uploads import HEADER_LINE, read_by_position
from termgrid.sources.warehouse import Warehouse
from termgrid.statements import with_shared_views
from tests import one_by_one
from tests.tables import (
    to_multiset,
    connect,
    to_dicts,
    read_table,
    timetable_row,
    upload_file,
    write_tables,
)

ROW = timetable_row()
VALID_FILE = upload_file([ROW])

# Synthetic upload files, most of them deliberately corrupted.
FILES = [
    None,
    b"",
    b"\xef\xbb\xbf",
    b"\n",
    HEADER_LINE.encode(),
    VALID_FILE,
    VALID_FILE.rstrip(),
    VALID_FILE.rstrip() + b"\r",
    b"\xef\xbb\xbf" + upload_file([ROW, ROW], line_end="\r\n"),
    VALID_FILE + b"\n",
    VALID_FILE + b'"open',
    VALID_FILE + b"too;few\n",
    VALID_FILE.rstrip() + b";too many\n",
    VALID_FILE.decode().encode("latin-1"),
    VALID_FILE.replace(b"T1", b'mid"dle;quo""te"d'),
    VALID_FILE.replace(b"T1", b"back\\slash\\"),
    upload_file([timetable_row(curso="", turma='say "hi";\r\nbye', dia="")]),
    upload_file([timetable_row(inicio="8:00", inscritos_no_turno=" +7 ")]),
    upload_file([timetable_row(turno="😀" * 255)]),
    upload_file([timetable_row(turno="é" * 256, lotacao="x")]),
    upload_file([ROW, timetable_row(dia_da_semana="x" * 51)]),
    upload_file(
        [timetable_row(lotacao="", fim="x"), timetable_row(inicio="", fim="24:00")]
    ),
    upload_file([timetable_row(dia="31/02/2026")]),
    upload_file([ROW], header='"any\nheader"'),
    upload_file(
        [ROW], ";".join(f'"{f.header}"' for f in FIELDS[::-1]), FIELD_NAMES[::-1]
    ),
    upload_file([ROW], f"Notas;{HEADER_LINE};;Notas", ["turma", *FIELD_NAMES]),
    upload_file([ROW], f"{HEADER_LINE};Turno"),
    upload_file([timetable_row(turno=f"T{n}") for n in range(5000)]),
    upload_file([timetable_row(caracteristicas_reais='a;"\n' * 100_000)]),
]


def garbled(seed):
    rng = random.Random(seed)
    content = bytearray(upload_file([ROW, ROW]))
    for _ in range(rng.randint(1, 4)):
        offset = rng.randrange(len(HEADER_LINE), len(content) + 1)
        content[offset:offset] = rng.choice(
            [b'"', b'"', b'""', b";", b"\n", b"\r", b"\r\n", b" "]
        )
    return bytes(content)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    files = [*FILES, *map(garbled, range(400))]
    pending_versions = [
        (n, "pending", None, content) for n, content in enumerate(files)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), schedule_versions=pending_versions
    )


@pytest.fixture(params=["corpus_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def stored_files(data_dir):
    versions = read_table(data_dir, "schedule_versions")
    return {
        v["version_id"]: v["binary_file"]
        for v in versions
        if v["binary_file"] is not None
    }


def number_records(rows_by_version):
    return [
        (version_id, record_no, *row.values())
        for version_id, rows in rows_by_version.items()
        for record_no, row in enumerate(rows, 1)
    ]


def read_rejected_version_ids(spark, out_dir, table):
    return {
        r["version_id"]
        for r in to_dicts(Warehouse(spark, out_dir).read(table))
        if r["cause"]
    }


def test_read_by_position_matches_reference_parser(spark, folder, out_dir):
    parsed = {
        v: one_by_one.parse_by_position(content)
        for v, content in stored_files(folder).items()
    }
    valid = {
        v: rows
        for v, (rows, faults) in parsed.items()
        if all(f[1] == "date" for f in faults)
    }
    assert to_multiset(
        uploads.read_uploads_by_position(spark, folder, out_dir)
    ) == to_multiset(number_records(valid))
    assert (
        read_rejected_version_ids(spark, out_dir, "typed_records_refused")
        == parsed.keys() - valid.keys()
    )


def test_read_by_header_matches_reference_parser(spark, folder, out_dir):
    parsed = {
        v: one_by_one.parse_by_header(content)
        for v, content in stored_files(folder).items()
    }
    valid = {v: rows for v, rows in parsed.items() if rows is not None}
    assert to_multiset(
        uploads.read_uploads_by_header(spark, folder, out_dir)
    ) == to_multiset(number_records(valid))
    assert (
        read_rejected_version_ids(spark, out_dir, "text_records_refused")
        == parsed.keys() - valid.keys()
    )


def test_diagnostics_report_every_invalid_record(spark, folder):
    expected = [
        (version_id, *fault)
        for version_id, content in stored_files(folder).items()
        for fault in one_by_one.parse_by_position(content)[1]
    ]
    assert to_multiset(uploads.diagnose_upload_faults(spark, folder)) == to_multiset(
        expected
    )


def test_landing_preserves_upload_content_and_is_idempotent(
    spark, corpus_dir, tmp_path
):
    landing_dir = tmp_path / "horários 100%"
    expected = {
        v: content for v, content in stored_files(corpus_dir).items() if content
    }
    for _ in range(2):
        manifest = to_dicts(
            uploads.land_pending_uploads(spark, corpus_dir, str(landing_dir))
        )
        written = {path.name: path.read_bytes() for path in landing_dir.iterdir()}
        assert written == {
            f"schedule_{v}.csv": content for v, content in expected.items()
        }
        assert {
            r["file_name"]: r["sha256"] for r in manifest if r["state"] == "ready"
        } == {
            name: hashlib.sha256(content).hexdigest()
            for name, content in written.items()
        }
    assert to_multiset(landing.read_files(spark.read, str(landing_dir))) == to_multiset(
        expected.items()
    )


def test_export_writes_header_and_records_regardless_of_chunk_size(
    spark, odd_dir, out_dir, monkeypatch
):
    for chunk_bits in (14, 2):
        monkeypatch.setattr(uploads, "_CHUNK_BITS", chunk_bits)
        records_df = uploads.export_timetable_files(spark, odd_dir, out_dir)
        expected = defaultdict(lambda: f"{HEADER_LINE}\n")
        for row in records_df.sort("schedule_id").collect():
            expected[f"schedule_{row.version_id}.csv"] += f"{row.record}\n"
        assert {
            p.name: p.read_bytes().decode() for p in Path(out_dir).iterdir()
        } == expected


def test_export_round_trips_stored_classes(spark, medium_dir, out_dir):
    uploads.export_timetable_files(spark, medium_dir, out_dir)
    records_df = read_by_position(landing.read_files(spark.read, out_dir)).filter(
        "record_no > 0"
    )
    expected_sql = """
        SELECT version_id, program_name, subject_name, shift_name, class_group_name, enrollment,
            abbreviation, start_time, end_time, room_name, capacity, NULL
        FROM processed"""
    actual_df = records_df.select(
        "version_id", *FIELD_NAMES[:8], "sala_aula", "lotacao", "fault"
    )
    assert to_multiset(actual_df) == to_multiset(
        connect(medium_dir).sql(with_shared_views(expected_sql)).fetchall()
    )
