"""Small hand-computed test cases that catch bugs shared by a job and its reference SQL."""

import datetime

import pytest

from termgrid.plans import (
    batch_steps,
    calendars,
    clashes,
    quality,
    rooms,
    staging_checks,
)
from tests.tables import to_multiset, timetable_row, write_tables

MONDAY = datetime.date(2025, 10, 6)


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    """Write a synthetic timetable for one Monday, plus a class from a failed version."""
    return write_tables(
        tmp_path_factory.mktemp("school"),
        schedule_versions=[(1, "processed"), (2, "error")],
        class_groups=[(1, "A"), (2, "A, B")],
        shifts=[(1, "Big", 1, 1, 30), (2, "Small", 1, 2, 10), (3, "Small", 1, 9, 10)],
        class_rooms=[
            (1, "Sala 1", 10),
            (2, "Sala 2", 30),
            (3, "Ótica", 40),
            (4, "Hall", None),
        ],
        schedules=[
            (1, 1, 1, 1, None, "09:00:00", "11:00:00", MONDAY),
            (2, 1, 2, 1, None, "10:30:00", "12:00:00", MONDAY),
            (3, 1, 1, 2, None, "11:00:00", "12:30:00", MONDAY),
            (4, 1, 2, 3, None, "14:00:00", "23:00:00", MONDAY),
            (5, 1, 1, 4, None, None, None, MONDAY),
            (6, 1, 1, None, None, None, None, None),
            (7, 2, 1, 1, None, "09:00:00", "11:00:00", MONDAY),
        ],
        schedule_features=[
            *((2, feature, "requested") for feature in (7, 71)),
            *((4, feature, "real") for feature in (7, 71)),
            (4, 7, "requested"),
            (6, 7, "requested"),
            (6, 71, "real"),
            (99, 7, "requested"),
        ],
    )


def make_staged_rows(*overrides):
    return [
        timetable_row(row_id=n, version_id=1, **fields)
        for n, fields in enumerate(overrides)
    ]


def test_overcrowding_requires_known_capacity_below_enrollment(spark, school):
    issue = "sobrelotação", "Turno com 30 alunos excede a capacidade da sala (10)"
    assert to_multiset(quality.issues_overcrowded(spark, school)) == to_multiset(
        [(1, 1, *issue), (7, 2, *issue)]
    )
    assert to_multiset(quality.issues_overcrowded(spark, school, [2])) == to_multiset(
        [(7, 2, *issue)]
    )


def test_class_with_missing_features_is_flagged_once_even_without_room(spark, school):
    expected = to_multiset(
        (n, 1, "desadequado", "Aula em sala desadequada") for n in (2, 6)
    )
    assert to_multiset(quality.issues_inadequate_room(spark, school)) == expected
    assert (
        to_multiset(quality.issues_inadequate_room(spark, school, [1, 3])) == expected
    )


def test_suggests_smallest_free_room_with_requested_features(spark, school):
    assert to_multiset(rooms.suggest_replacement_rooms(spark, school)) == to_multiset(
        [(1, 1, 2, 2, 30), (2, 1, 1, 3, 40)]
    )


def test_double_bookings_are_detected_per_version(spark, school):
    assert to_multiset(clashes.room_double_bookings(spark, school)) == to_multiset(
        [(1, 2, 1, 1, MONDAY, 1800)]
    )


def test_free_periods_are_gaps_between_classes_within_opening_hours(spark, school):
    assert to_multiset(
        rooms.free_room_periods(spark, school).drop("version_id", "class_date")
    ) == to_multiset(
        [
            (1, "08:00:00", "09:00:00", 3600),
            (1, "12:00:00", "22:00:00", 36_000),
            (2, "08:00:00", "11:00:00", 10_800),
            (2, "12:30:00", "22:00:00", 34_200),
            (3, "08:00:00", "14:00:00", 21_600),
        ]
    )


def test_daily_load_counts_joint_class_for_each_group(spark, school):
    assert to_multiset(calendars.class_group_daily_load(spark, school)) == to_multiset(
        [
            (1, "A", MONDAY, 4, "09:00:00", "23:00:00", 45_000, 32_400, 5400, 5400),
            (1, "B", MONDAY, 2, "10:30:00", "23:00:00", 37_800, 32_400, 7200, 7200),
        ]
    )


def test_fuzzy_room_match_tolerates_case_spaces_accents_and_one_typo(spark, tmp_path):
    names = [
        "Sala 1",
        "SALA1",
        "Sala 7",
        "O\N{COMBINING ACUTE ACCENT}tica",
        "Sala 77",
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        class_rooms=[(1, "Sala 1"), (2, "Sala 2"), (3, "Ótica"), (4, None)],
        staging_rows=make_staged_rows(
            *({"sala_aula": name} for name in [*names, "Não necessita de sala"])
        ),
    )
    assert to_multiset(
        staging_checks.match_unknown_rooms(spark, data_dir)
    ) == to_multiset(
        [
            ("SALA1", 1, "Sala 1", 0, 1),
            ("Sala 7", 1, "Sala 1", 1, 2),
            (names[3], 3, "Ótica", 0, 1),
            ("Sala 77", None, None, None, 0),
        ]
    )


def test_reconciliation_counts_dropped_retained_and_fanned_out_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shifts=[(1, "T1"), (2, "T2"), (3, "T2")],
        staging_rows=make_staged_rows(
            *({"turno": name} for name in (None, "T9", "T1", "T2"))
        ),
    )
    assert to_multiset(
        staging_checks.reconcile_staged_rows(spark, data_dir)
    ) == to_multiset([(1, 4, 1, 1, 1, 1, 3, 2, 1.5)])


def test_skipped_week_ends_series(spark, tmp_path):
    days = ("06/10/2025", "6/10/2025", "13/10/2025", "27/10/2025", "28/10/2025")
    data_dir = write_tables(
        tmp_path, staging_rows=make_staged_rows(*({"dia": day} for day in days))
    )
    series_df = calendars.weekly_class_series(spark, data_dir)
    assert to_multiset(
        series_df.selectExpr("day(first_date)", "day(last_date)", "sessions")
    ) == to_multiset([(6, 13, 2), (27, 27, 1), (28, 28, 1)])


def test_audit_reports_missing_batches_starting_from_batch_one(spark, tmp_path):
    batches_by_version = {1: [3, 4], 2: [1, 2, 2], 3: [1, 3, 7], 4: [0]}
    rows = [
        timetable_row(
            row_id=10 * version_id + batch_no, version_id=version_id, batch_no=batch_no
        )
        for version_id, batches in batches_by_version.items()
        for batch_no in batches
    ]
    audit_df = batch_steps.audit_batch_deliveries(
        spark, write_tables(tmp_path, batch_rows=rows)
    )
    actual_df = audit_df.select(
        "version_id", "missing_batches", "missing_ranges", "repeated_batches"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 2, [(1, 2)], 0), (2, 0, [], 1), (3, 4, [(2, 2), (4, 6)], 0), (4, 0, [], 0)]
    )
