"""Tests for reprocessing after an earlier load: landing files, corrections and quality rechecks."""

from termgrid.plans import bulk_load, corrections, quality, row_load, uploads, views
from termgrid.sources import landing
from termgrid.sources.warehouse import Warehouse
from tests.tables import to_multiset, timetable_row, upload_file, write_tables

VALID_FILE = upload_file([timetable_row()])

# Two synthetic malformed files that fail to load.
BAD_TIME_FILE = upload_file([timetable_row(), timetable_row(fim="10h")])
UNCLOSED_QUOTE_FILE = VALID_FILE + b'"'


def write_landing_files(landing_dir, files):
    landing_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (
            landing_dir / (name if isinstance(name, str) else f"schedule_{name}.csv")
        ).write_bytes(content)
    return str(landing_dir)


def test_landing_loads_each_version_once_and_retries_failures_on_file_change(
    spark, tmp_path, out_dir
):
    queue = [(1, "processed"), (2, "processing"), (3, "error")]
    input_dir = write_tables(tmp_path, schedule_versions=queue)
    invalid_names = (
        "schedule_07.csv",
        "schedule_7.csv.part",
        "Schedule_7.csv",
        "schedule_x_7.csv",
    )
    files = dict.fromkeys([1, 2, 3, 10, *invalid_names], VALID_FILE) | {
        4: b"",
        5: BAD_TIME_FILE,
        6: BAD_TIME_FILE,
    }

    def run_load(new_files):
        landing_dir = write_landing_files(tmp_path / "landing", new_files)
        result = bulk_load.process_landed_files(
            spark, input_dir, landing_dir, out_dir
        ).collect()
        return {row.version_id: row[1:4] for row in result}

    skipped = ("skipped", 0, 0)
    failed = ("error", 0, 0)
    pending = ("pending", 0, 0)
    unchanged = {1: skipped, 2: skipped, 4: pending, 5: failed}
    assert run_load(files) == unchanged | {
        3: ("processed", 1, 1),
        6: failed,
        10: ("processed", 0, 1),
    }
    assert run_load({6: VALID_FILE}) == unchanged | {
        3: skipped,
        6: ("processed", 0, 1),
        10: skipped,
    }
    assert Warehouse(spark, out_dir).read(views.REFUSED_FILES).count() == 2


def test_retry_applies_once_and_only_to_unloaded_versions_with_new_files(
    spark, tmp_path, out_dir
):
    queue = [
        (1, "pending", None, VALID_FILE),
        (2, "pending", None, BAD_TIME_FILE),
        (3, "error", None, BAD_TIME_FILE),
        (4, "error", None, BAD_TIME_FILE),
        (5, "pending", None, None),
        (6, "error", None, None),
        (7, None, None, None),
    ]
    input_dir = write_tables(tmp_path, schedule_versions=queue)
    files = dict.fromkeys([2, 5, 7, 8], VALID_FILE) | {
        1: BAD_TIME_FILE,
        3: BAD_TIME_FILE,
        4: UNCLOSED_QUOTE_FILE,
        6: b"",
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)

    first_run_df = corrections.retry_corrected_versions(
        spark, input_dir, landing_dir, out_dir
    )
    assert to_multiset(
        first_run_df.select(
            "version_id", "first_status", "retried", "status", "classes"
        )
    ) == to_multiset(
        [
            (1, "processed", False, "processed", 0),
            (2, "error", True, "processed", 1),
            (3, "error", False, "error", 0),
            (4, "error", True, "error", 0),
            (5, "pending", True, "processed", 1),
            (6, "error", False, "error", 0),
            (7, None, False, None, 0),
        ]
    )
    second_run_df = corrections.retry_corrected_versions(
        spark, input_dir, landing_dir, out_dir
    )
    assert second_run_df.filter("retried").isEmpty()
    warehouse = Warehouse(spark, out_dir)
    assert to_multiset(warehouse.read("schedules").select("version_id")) == to_multiset(
        [(1,), (2,), (5,)]
    )
    assert (
        warehouse.read(views.VERSION_OUTCOMES).filter("version_id = 4").first().cause
        == "open_quote"
    )
    duplicates_df = uploads.find_repeated_uploads(spark, out_dir).drop(
        "size_bytes", "copies"
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [(2, 1, "processed"), (5, 1, "processed")]
    )


def test_partially_imported_version_is_not_requeued(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path, schedule_versions=[(1, "pending", None, BAD_TIME_FILE)]
    )
    assert (
        row_load.import_uploads_by_header(spark, input_dir, out_dir).first().classes
        == 1
    )
    files_df = landing.read_folder(
        spark, write_landing_files(tmp_path / "landing", {1: VALID_FILE})
    )
    assert corrections.requeue(Warehouse(spark, out_dir), files_df).isEmpty()


def test_recheck_replaces_issues_only_for_current_versions(spark, tmp_path, out_dir):
    staged_shifts = enumerate([("Shrinks", 5), ("Grows", 50)])
    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(n, "processed") for n in (1, 2, 3, 4)],
        class_rooms=[(1, "A1", 20)],
        shifts=[
            (1, "Shrinks", 1, 1, 30),
            (2, "Grows", 1, 1, 10),
            (3, "Stays", 1, 1, 40),
        ],
        schedules=[(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 2, 1), (4, 4, 3, 1)],
        staging_rows=[
            timetable_row(
                row_id=n, version_id=9, turno=name, inscritos_no_turno=enrollment
            )
            for n, (name, enrollment) in staged_shifts
        ],
    )

    def format_issue(enrollment):
        return f"Turno com {enrollment} alunos excede a capacidade da sala (20)"

    def read_issues():
        return Warehouse(spark, out_dir).read("quality_issues")

    original_files = set(
        quality.refresh_quality_issues(spark, input_dir, out_dir).inputFiles()
    )
    result_df = quality.recheck_affected_versions(spark, input_dir, out_dir)
    assert to_multiset(result_df.drop("issue_type", "version_id")) == to_multiset(
        [
            (1, False, format_issue(30), format_issue(30)),
            (2, True, format_issue(30), None),
            (3, True, None, format_issue(50)),
            (4, False, format_issue(40), format_issue(40)),
        ]
    )
    assert original_files < set(read_issues().inputFiles())

    rechecked = to_multiset(read_issues())
    quality.refresh_quality_issues(spark, input_dir, out_dir, [2, 3])
    assert to_multiset(read_issues()) == rechecked
    quality.refresh_quality_issues(spark, input_dir, out_dir, [1])
    assert to_multiset(read_issues().select("schedule_id")) == to_multiset([(3,), (4,)])
    assert Warehouse(spark, out_dir).read_version("quality_issues", 1, 3).count() == 1
