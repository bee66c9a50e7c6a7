"""Hand-computed test cases for the reports built on the warehouse tables."""

import datetime

import pytest

from termgrid.plans import (
    calendars,
    changes,
    clashes,
    equipment,
    maintenance,
    quality,
    rooms,
)
from tests.tables import to_multiset, write_tables

MONDAY = datetime.date(2025, 10, 6)
SATURDAY = datetime.date(2025, 10, 11)


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    """Write a synthetic one-week timetable. Version 2 revises only shift 1; version 3 failed."""
    return write_tables(
        tmp_path_factory.mktemp("school"),
        schedule_versions=[(1, "processed"), (2, "processed"), (3, "error")],
        academic_programs=[(1, "Física"), (2, "Arte")],
        subjects=[(1, "Ótica", 1), (2, "Ondas", 1), (3, "Desenho", 2)],
        class_groups=[(1, "A"), (2, "A, B"), (3, "C")],
        shifts=[(1, "T1", 1, 1, 30), (2, "T2", 2, 2, 25), (3, "T3", 3, 3, 5)],
        class_rooms=[(1, "Small", 10), (2, "Medium", 20)],
        weekdays=[(1, "Segunda", "Seg"), (6, "Sábado", "Sáb")],
        room_features=[(1, "Lab")],
        schedules=[
            (1, 1, 1, 1, 1, "09:00:00", "11:00:00", MONDAY),
            (2, 1, 2, 2, 1, "10:00:00", "12:00:00", MONDAY),
            (3, 1, 3, 2, 1, "11:00:00", "13:00:00", MONDAY),
            (4, 1, 2, 1, 1, "12:00:00", "13:00:00", MONDAY),
            (5, 2, 1, 2, 6, "08:00:00", "09:00:00", SATURDAY),
            (6, 2, 1, None, 1, "11:30:00", "12:00:00", MONDAY),
            (7, 3, 1, 1, 1, "09:00:00", "13:00:00", MONDAY),
        ],
        schedule_features=[
            (1, 1, "requested"),
            (1, 2, "requested"),
            (4, 1, "requested"),
            (4, 2, "requested"),
            (4, 2, "real"),
            (2, 1, "real"),
            (5, 1, "real"),
            (5, 2, "real"),
            (7, 1, "real"),
        ],
    )


def test_issues_roll_up_from_subjects_to_programs_and_versions(spark, school):
    assert to_multiset(quality.issue_rollup_by_program(spark, school)) == to_multiset(
        [
            ("subject", 1, 1, 1, 1, 1, 1, 0),
            ("subject", 1, 1, 2, 2, 2, 1, 0),
            ("subject", 1, 2, 3, 1, 0, 0, 0),
            ("program", 1, 1, None, 3, 3, 2, 0),
            ("program", 1, 2, None, 1, 0, 0, 0),
            ("version", 1, None, None, 4, 3, 2, 0),
            ("subject", 2, 1, 1, 2, 1, 0, 1),
            ("program", 2, 1, None, 2, 1, 0, 1),
            ("version", 2, None, None, 2, 1, 0, 1),
        ]
    )


def test_rooms_are_ranked_by_excess_enrollment_in_current_classes(spark, school):
    assert to_multiset(quality.top_overcrowded_rooms(spark, school)) == to_multiset(
        [(1, 1, 1, 1, 15, 25), (1, 2, 2, 2, 15, 30)]
    )


def test_feature_resolves_only_classes_with_no_other_missing_features(spark, school):
    assert to_multiset(equipment.missing_feature_demand(spark, school)) == to_multiset(
        [(1, 1, 1, "Lab", 2, 2, 2, 1), (1, 1, 2, None, 2, 1, 1, 0)]
    )


def test_feature_is_confirmed_by_strict_majority_of_reports(spark, school):
    assert to_multiset(equipment.room_feature_catalog(spark, school)) == to_multiset(
        [
            (1, 2, None, 1, 1, 1, True),
            (2, 1, "Lab", 2, 2, 2, True),
            (2, 2, None, 2, 1, 2, False),
        ]
    )


def test_version_diff_reports_persisting_resolved_and_new_issues(spark, school):
    assert to_multiset(
        changes.issue_changes_between_versions(spark, school)
    ) == to_multiset(
        [
            (1, 2, "overcrowded", 1, 1, 1, "persisting"),
            (1, 2, "inadequate", 1, 1, 0, "resolved"),
            (1, 2, "unwanted", 1, 0, 1, "new"),
        ]
    )


def test_group_clashes_include_joint_classes(spark, school):
    assert to_multiset(clashes.class_group_clashes(spark, school)) == to_multiset(
        [(1, "A", 1, 2, 1, 1, MONDAY)]
    )


def test_connected_group_and_room_clashes_form_one_cluster(spark, school):
    assert to_multiset(clashes.clash_clusters(spark, school)) == to_multiset(
        [(1, 1, 1, 3, 1), (1, 2, 1, 3, 2), (1, 3, 1, 3, 1)]
    )


def test_current_double_bookings_are_detected_across_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed"), (2, "processed")],
        schedules=[
            (1, 1, 1, 1, None, "09:00:00", "10:00:00", MONDAY),
            (2, 1, 2, 1, None, "09:00:00", "10:00:00", MONDAY),
            (3, 2, 2, 1, None, "09:45:00", "11:00:00", MONDAY),
        ],
    )
    double_bookings_df = clashes.current_double_bookings(spark, data_dir)
    assert [(*pair[:2], pair[-1]) for pair in double_bookings_df.collect()] == [
        (1, 3, 900)
    ]


def test_dimensions_referenced_only_through_unused_shift_are_unused(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed"), (2, "error")],
        academic_programs=[(1, "Física"), (2, "Arte")],
        subjects=[(1, "Ótica", 1), (2, "Desenho", 2)],
        class_groups=[(1, "A")],
        shifts=[(1, "T1", 1, 1, 0), (2, "T2", 2, 1, 0)],
        schedules=[(1, 1, 1), (2, 2, 2)],
    )
    assert to_multiset(
        maintenance.find_unused_dimensions(spark, data_dir)
    ) == to_multiset(
        [
            ("shifts", 2, "T2"),
            ("subjects", 2, "Desenho"),
            ("academic_programs", 2, "Arte"),
        ]
    )


def test_overlaps_count_twice_in_booked_time_and_once_in_occupied_time(spark, school):
    assert to_multiset(rooms.room_weekly_usage(spark, school)) == to_multiset(
        [
            (1, 1, MONDAY, 2, 10_800, 10_800, (2 * 30 + 25) / (3 * 10)),
            (1, 2, MONDAY, 2, 14_400, 10_800, (2 * 25 + 2 * 5) / (4 * 20)),
            (2, 2, MONDAY, 1, 3600, 3600, 30 / 20),
        ]
    )


def test_peak_concurrency_spans_current_versions_and_ignores_back_to_back_classes(
    spark, school
):
    assert to_multiset(calendars.peak_concurrent_classes(spark, school)) == to_multiset(
        [
            (1, MONDAY, 3, 2, "11:30:00", 55),
            (1, SATURDAY, 1, 1, "08:00:00", 30),
            (2, MONDAY, 1, 1, "11:00:00", 5),
        ]
    )
