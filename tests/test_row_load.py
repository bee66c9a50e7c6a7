import pytest

from termgrid.operators.links import with_feature_names
from termgrid.plans import row_load, views
from termgrid.schema import NATURAL_KEYS
from termgrid.sources.warehouse import Warehouse
from tests import one_by_one
from tests.tables import (
    to_multiset,
    read_table,
    timetable_row,
    upload_file,
    write_tables,
)


def assert_matches_model(spark, out_dir, model):
    """Assert classes and dimension row counts match the reference model, with unique dimension IDs."""
    warehouse = Warehouse(spark, out_dir)
    classes_df = with_feature_names(
        views.with_names(warehouse, warehouse.read_written("schedules")),
        warehouse.read("schedule_features"),
        warehouse.read("room_features"),
    )
    assert to_multiset(classes_df.select(views.TIMETABLE_COLUMNS)) == to_multiset(
        model.timetable()
    )
    assert to_multiset(
        classes_df.select("room_name", "capacity", "weekday_abbreviation")
    ) == to_multiset(
        (c.room.get("name"), c.room.get("capacity"), c.weekday["abbreviation"])
        for c in model.classes
    )
    for table in NATURAL_KEYS:
        ids = [row[0] for row in warehouse.read(table).collect()]
        assert len(set(ids)) == len(ids) == len(model.tables[table]), table


def batch_rows_in_order(input_dir):
    rows_by_id = {row["row_id"]: row for row in read_table(input_dir, "batch_rows")}
    return [rows_by_id[row_id] for row_id in sorted(rows_by_id)]


def test_batch_load_matches_reference_model_and_is_idempotent(spark, odd_dir, out_dir):
    model = one_by_one.Model(odd_dir)
    failed_batches = set()
    for row in batch_rows_in_order(odd_dir):
        batch_key = row["version_id"], row["batch_no"]
        if not one_by_one.is_valid_batch_row(row):
            failed_batches.add(batch_key)
        if batch_key not in failed_batches:
            model.load_row(row["version_id"], row)

    outcomes = to_multiset(row_load.load_row_batches(spark, odd_dir, out_dir))
    assert to_multiset(row_load.load_row_batches(spark, odd_dir, out_dir)) == outcomes
    assert to_multiset(Warehouse(spark, out_dir).read("batch_outcomes")) == outcomes
    assert_matches_model(spark, out_dir, model)


def test_batch_outcome_includes_rows_from_all_loads(spark, tmp_path, out_dir):
    rows = [
        timetable_row(row_id=n, version_id=1, batch_no=1 + n // 4) for n in range(1, 7)
    ]
    rows[1]["fim"] = "10h"
    warehouse = Warehouse(spark, out_dir, write_tables(tmp_path, batch_rows=rows))
    row_load.load_batches(
        warehouse, warehouse.read("batch_rows").filter("row_id IN (1, 2, 4, 5)")
    )
    row_load.load_batches(
        warehouse, warehouse.read("batch_rows").filter("row_id IN (1, 3, 4, 6)")
    )
    assert to_multiset(warehouse.read("batch_outcomes")) == to_multiset(
        [
            (1, 1, 3, 1, 0, 2, "Erro no processamento do lote."),
            (1, 2, 3, 3, 0, None, "Batch de 3 linhas processado com sucesso."),
        ]
    )
    assert to_multiset(
        warehouse.read_written("schedules").select("row_id")
    ) == to_multiset(zip([1, 4, 5, 6]))


def test_import_parses_only_first_three_date_parts(spark, tmp_path):
    dates = ("1/2/2026/x", "1//2026", "1/2", "31/2/2026/x")
    content = upload_file([timetable_row(dia=date) for date in dates])
    input_dir = write_tables(
        tmp_path, schedule_versions=[(1, "pending", None, content)]
    )
    assert to_multiset(
        row_load.import_uploads_by_header(spark, input_dir)
    ) == to_multiset([(1, "failed", 4, 3, 2, 0)])


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_file_import_matches_reference_model(spark, request, tables, out_dir):
    def is_invalid(row):
        date_parts = row["dia"].split("/")
        invalid_date = (
            len(date_parts) == 3
            and all(date_parts)
            and not one_by_one.date_of(row["dia"])
        )
        return invalid_date or not all(
            one_by_one.time_of(row[column], True) for column in ("inicio", "fim")
        )

    input_dir = request.getfixturevalue(tables)
    model, expected = one_by_one.Model(input_dir), []
    for version_id, content in one_by_one.pending_files(input_dir):
        rows = one_by_one.parse_by_header(content)
        if rows is None:
            expected.append((version_id, "unreadable", 0, 0, 0, 0))
            continue
        rows = [row | {"dia": "/".join(row["dia"].split("/")[:3])} for row in rows]
        loaded_rows = rows[
            : next((n for n, row in enumerate(rows) if is_invalid(row)), len(rows))
        ]
        for row in loaded_rows:
            model.load_row(version_id, row)
        no_date_count = sum(not one_by_one.date_of(row["dia"]) for row in loaded_rows)
        no_room_count = sum(
            row["sala_aula"] in ("", "Não necessita de sala") for row in loaded_rows
        )
        outcome = "loaded" if loaded_rows == rows else "failed"
        expected.append(
            (
                version_id,
                outcome,
                len(rows),
                len(loaded_rows),
                no_date_count,
                no_room_count,
            )
        )

    assert to_multiset(
        row_load.import_uploads_by_header(spark, input_dir, out_dir)
    ) == to_multiset(expected)
    assert_matches_model(spark, out_dir, model)


def test_import_records_status_and_cause_and_dequeues_uploads(spark, tmp_path, out_dir):
    files = [
        upload_file([timetable_row()]),
        upload_file([timetable_row(fim="10h")]),
        b"x",
        None,
    ]
    queue = [(n, "pending", None, content) for n, content in enumerate(files, 1)]
    input_dir = write_tables(tmp_path, schedule_versions=queue)
    row_load.import_uploads_by_header(spark, input_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    outcomes_df = warehouse.read(views.VERSION_OUTCOMES)
    assert to_multiset(
        outcomes_df.select("version_id", "status", "cause")
    ) == to_multiset(
        [
            (1, "processed", None),
            (2, "error", "time in fim at record_no 1"),
            (3, "error", "header"),
            (4, "pending", "missing"),
        ]
    )
    assert to_multiset(views.pending_uploads(warehouse)) == to_multiset([(4, None)])
