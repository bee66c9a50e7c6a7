"""Hand-computed test cases for the jobs that read staged rows and row batches."""

import datetime

from termgrid.plans import batch_steps, changes, staged_steps, staging_checks
from tests.tables import to_multiset, timetable_row, write_tables

NO_ROOM = "Não necessita de sala"


def make_incoming_rows(columns, *rows):
    """Build rows from valid version 1 defaults, with IDs from 1, overriding the given columns."""
    return [
        timetable_row(row_id=row_id, version_id=1, batch_no=1)
        | dict(zip(columns.split(), values))
        for row_id, values in enumerate(rows, 1)
    ]


def test_normalisation_casts_malformed_values_without_rejecting_rows(spark, tmp_path):
    rows = make_incoming_rows(
        "inscritos_no_turno sala_aula lotacao inicio fim dia",
        ("25 alunos", "A1", " 40.9", "8:00:00", "9:30", "1/2/2026"),
        ("n/d", NO_ROOM, "40", "24:00:00", "23:59:59", "31/02/2026"),
        ("-3", "A1", "0", None, "", "2026-02-01"),
    )
    data_dir = write_tables(tmp_path, batch_rows=[*rows, rows[0]])
    assert to_multiset(
        batch_steps.normalise_batch_rows(spark, data_dir)
    ) == to_multiset(
        [
            (1, 1, 25, "A1", 40, "08:00:00", None, datetime.date(2026, 2, 1)),
            (2, 1, 0, None, None, None, "23:59:59", None),
            (3, 1, -3, "A1", None, None, None, None),
        ]
    )


def test_shift_name_is_ambiguous_if_stored_twice_or_defined_twice_in_version(
    spark, tmp_path
):
    rows = make_incoming_rows(
        "version_id turno inscritos_no_turno caracteristicas_reais",
        (1, "Stored", 5, "Wi-Fi"),
        (1, "Twice", 5, ""),
        (1, "Twice", 6, None),
        (1, "Once", None, None),
        (1, "Once", 0, None),
        (2, "Once", 7, None),
    )
    data_dir = write_tables(
        tmp_path, staging_rows=rows, shifts=[(1, "Stored"), (2, "Stored")]
    )
    assert to_multiset(
        staging_checks.find_ambiguous_shifts(spark, data_dir)
    ) == to_multiset([(1, "Stored", 2, 1, 1, 1), (1, "Twice", 0, 2, 2, 0)])


def test_duplicates_are_detected_by_value_within_each_version(spark, tmp_path):
    rows = make_incoming_rows(
        "version_id inicio dia turma",
        (1, "8:00", "1/2/2026", None),
        (1, "8:00", "1/2/2026", ""),
        (1, "08:00:00", "01/02/2026", None),
        (2, "8:00", "1/2/2026", None),
        (1, "8:00", "soon", None),
        (1, "8:00", "later", None),
    )
    duplicates_df = staging_checks.find_repeated_rows(
        spark, write_tables(tmp_path, staging_rows=rows)
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, 3, 1, "T1", 2)])


def test_profile_distinguishes_null_from_empty_and_counts_code_points(spark, tmp_path):
    rows = make_incoming_rows(
        "curso lotacao", ("Ótica", -100), ("ótica", 5), ("", 5), (None, None)
    )
    data_dir = write_tables(tmp_path, staging_rows=rows)
    profile = to_multiset(staging_checks.profile_staged_columns(spark, data_dir))
    assert profile.total() == 13
    assert profile >= to_multiset(
        [
            (1, "curso", 4, 1, 1, 3, 5),
            (1, "lotacao", 4, 1, 0, 2, 4),
            (1, "caracteristicas_reais", 4, 4, 0, 0, None),
        ]
    )


def test_program_is_inserted_once_but_null_name_is_inserted_per_version(
    spark, tmp_path
):
    rows = make_incoming_rows(
        "version_id curso", (2, "Arte"), (1, "Arte"), (1, None), (2, None), (2, "Old")
    )
    data_dir = write_tables(
        tmp_path, staging_rows=rows, academic_programs=[(1, "Old"), (2, None)]
    )
    inserted_df = staged_steps.register_programs(spark, data_dir)
    assert to_multiset(inserted_df.drop("program_id")) == to_multiset(
        [(1, "Arte"), (1, None), (2, None)]
    )
    assert to_multiset(inserted_df.select("program_id")) == to_multiset(
        [(3,), (4,), (5,)]
    )


def test_subject_is_inserted_for_each_matching_program_missing_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staging_rows=make_incoming_rows(
            "version_id curso", (3, "Física"), (2, "Física"), (1, "Unknown")
        ),
        academic_programs=[(1, "Física"), (2, "Física"), (3, "Física")],
        subjects=[(1, "Ótica", 2)],
    )
    inserted_df = staged_steps.register_subjects(spark, data_dir).drop("subject_id")
    assert to_multiset(inserted_df) == to_multiset([(2, "Ótica", 1), (2, "Ótica", 3)])


def test_only_first_version_of_shift_sets_enrollments(spark, tmp_path):
    rows = make_incoming_rows(
        "version_id turno inscritos_no_turno",
        (1, "T1", None),
        (1, "T1", 20),
        (2, "T1", 30),
        (2, "Stored", 30),
    )
    data_dir = write_tables(
        tmp_path,
        staging_rows=rows,
        subjects=[(4, "Ótica", 1)],
        class_groups=[(7, "F1")],
        shifts=[(1, "Stored", 4, 7, 5)],
    )
    inserted_df = staged_steps.register_shifts(spark, data_dir).drop("shift_id")
    assert to_multiset(inserted_df) == to_multiset(
        [(1, "T1", 4, 7, 0), (1, "T1", 4, 7, 20)]
    )


def test_register_features_trims_spaces_but_preserves_tabs_and_case(spark, tmp_path):
    rows = make_incoming_rows(
        "version_id caracteristicas_pedidas caracteristicas_reais",
        (2, " Lab ,lab,", "\tLab"),
        (1, "", "lab"),
    )
    data_dir = write_tables(tmp_path, staging_rows=rows, room_features=[(1, "Lab")])
    inserted_df = staged_steps.register_features(spark, data_dir).drop("feature_id")
    assert to_multiset(inserted_df) == to_multiset([("lab", 1), ("", 2), ("\tLab", 2)])


def test_shift_resolves_to_lowest_id_or_is_created_from_first_complete_row(
    spark, tmp_path
):
    rows = make_incoming_rows(
        "turno turma inscritos_no_turno",
        ("New", None, "1"),
        ("New", "F2", "12 alunos"),
        ("New", "F3", "99"),
        ("Stored", "F1", "99"),
    )
    data_dir = write_tables(
        tmp_path,
        batch_rows=rows,
        shifts=[(8, "Stored", 1, 1, 80), (5, "Stored", 1, 9, 50)],
        subjects=[(1, "Álgebra", 1)],
        academic_programs=[(1, "Matemática")],
    )
    assert to_multiset(
        batch_steps.find_or_create_shifts(spark, data_dir)
    ) == to_multiset(
        [
            ("New", None, 2, "Física", "Ótica", "F2", 12),
            ("Stored", 5, 4, "Matemática", "Álgebra", None, 50),
        ]
    )


def test_weekday_lookup_matches_exactly_and_deduplicates_deliveries(spark, tmp_path):
    rows = make_incoming_rows(
        "dia_da_semana", ("Seg",), ("seg",), ("Seg",), ("",), (None,)
    )
    weekdays = [(4, "Again", "Seg"), (2, "Segunda", "Seg")]
    data_dir = write_tables(tmp_path, batch_rows=rows * 2, weekdays=weekdays)
    assert to_multiset(
        batch_steps.find_or_create_weekdays(spark, data_dir)
    ) == to_multiset(
        [("Seg", 2, "Segunda", 1, 2), ("seg", None, None, 2, 1), ("", None, None, 4, 1)]
    )


def test_unresolved_lookups_ignore_null_empty_and_sentinel_values(spark, tmp_path):
    rows = make_incoming_rows(
        "version_id sala_aula dia_da_semana",
        (3, "a1", "Seg"),
        (2, "a1", "Dom"),
        (2, "a1", ""),
        (1, NO_ROOM, None),
        (1, "A1", "Seg"),
    )
    lookup_tables = {
        "class_rooms": [(1, "A1"), (2, None)],
        "weekdays": [(1, "Segunda", "Seg")],
    }
    data_dir = write_tables(tmp_path, staging_rows=rows, **lookup_tables)
    assert to_multiset(
        staging_checks.unresolved_lookups(spark, data_dir)
    ) == to_multiset([("sala_aula", "a1", 3, 2, 2), ("dia_da_semana", "Dom", 1, 1, 2)])


def test_rooms_with_same_name_are_each_compared_to_all_staged_capacities(
    spark, tmp_path
):
    capacities = [("A1", capacity) for capacity in (30, 30, 20, 20, -1, None)]
    data_dir = write_tables(
        tmp_path,
        staging_rows=make_incoming_rows("sala_aula lotacao", *capacities, ("B", 9)),
        class_rooms=[(1, "A1", 30), (2, "A1", None), (3, "B", 9)],
    )
    assert to_multiset(
        staging_checks.room_capacity_conflicts(spark, data_dir)
    ) == to_multiset([(1, 30, 5, 3, -1, 30, 20), (2, None, 5, 5, -1, 30, 20)])


def test_row_is_reported_once_per_calendar_fault(spark, tmp_path):
    rows = make_incoming_rows(
        "dia dia_da_semana inicio fim",
        ("6/10/2025", "Seg", "9:00", "10:00"),
        ("11/10/2025", "Seg", "9:00", "09:00:00"),
        ("", "seg", "9:00", None),
        ("29/02/2026", "Dom", "9:00", "10:00"),
    )
    faults_df = staging_checks.calendar_faults(
        spark, write_tables(tmp_path, staging_rows=rows)
    )
    assert to_multiset(faults_df.drop("version_id")) == to_multiset(
        [
            (2, "wrong_weekday", "Sáb"),
            (2, "not_after_start", "Sáb"),
            *((3, fault, None) for fault in ("no_date", "unknown_weekday", "no_time")),
            (4, "bad_date", None),
        ]
    )


def test_row_and_slot_feature_linking_differ_on_shared_slots_and_tabs(spark, tmp_path):
    rows = make_incoming_rows(
        "turno inicio caracteristicas_pedidas caracteristicas_reais",
        ("Pooled", "9:00", "Lab", None),
        ("Pooled", "09:00:00", None, "Lab"),
        ("Tab", "9:00", "Lab", "\tLab"),
        ("Lacking", "9:00", "Lab", "Wi-Fi"),
        (None, "9:00", "Lab, Wi-Fi, Lab", ""),
    )
    data_dir = write_tables(tmp_path, staging_rows=rows)
    assert to_multiset(
        staging_checks.compare_feature_linking(spark, data_dir)
    ) == to_multiset([(1, 1, "Pooled", 1, 0), (3, 1, "Tab", 0, 1), (5, 1, None, 2, 0)])


def test_overcrowding_is_compared_between_upload_and_lowest_stored_ids(spark, tmp_path):
    capacities = [
        ("Tight", 19),
        *[("Wide", 19)] * 2,
        *[("Tight", 20)] * 3,
        *[("Wide", 20)] * 4,
        *[("Wide", None), ("Unknown", 5), ("Unmeasured", 5)] * 2,
    ]
    data_dir = write_tables(
        tmp_path,
        staging_rows=make_incoming_rows("sala_aula lotacao", *capacities),
        shifts=[(2, "T1", 1, 1, 999), (1, "T1", 1, 1, 25)],
        class_rooms=[
            (1, "Tight", 24),
            (2, "Wide", 25),
            (3, "Unmeasured"),
            (4, "Unmeasured", 1),
        ],
    )
    comparison_df = staging_checks.stale_overcrowding_verdicts(spark, data_dir)
    assert to_multiset(comparison_df) == to_multiset([(1, 6, 1, 2, 3, 4)])


def test_reverted_enrollment_starts_new_history_interval(spark, tmp_path):
    enrollments = (1, 20), (1, 99), (2, None), (3, 20), (4, 0), (5, 20)
    data_dir = write_tables(
        tmp_path,
        staging_rows=make_incoming_rows("version_id inscritos_no_turno", *enrollments),
    )
    assert to_multiset(
        changes.shift_enrollment_history(spark, data_dir)
    ) == to_multiset(
        [("T1", 1, 4, 20, None, 2), ("T1", 4, 5, 0, 20, 1), ("T1", 5, None, 20, 0, 1)]
    )


def test_version_diff_matches_classes_one_to_one(spark, tmp_path):
    before = [*[(1, "9:00", "A1")] * 3, (1, "never", None)]
    after = [
        (4, "09:00:00", "A1"),
        (4, "9:00", "B2"),
        (4, None, None),
        *[(4, "8:00", "A1")] * 3,
    ]
    rows = make_incoming_rows("version_id inicio sala_aula", *before, *after)
    data_dir = write_tables(tmp_path, staging_rows=rows)
    diff_df = changes.class_changes_between_versions(spark, data_dir)
    assert to_multiset(diff_df) == to_multiset([("T1", 4, 1, 2, 1, 3, 1)])
