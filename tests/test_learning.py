"""Tests for the ML jobs. Predictive models are evaluated on held-out shifts."""

import datetime
import math

import numpy as np
import pytest

from termgrid.operators.clustering import fit_centres
from termgrid.plans import learning
from termgrid.plans.anomalies import flag_anomalous_versions
from termgrid.statements import with_shared_views
from tests.odd_tables import make_edge_case_tables
from tests.tables import to_multiset, connect, to_dicts, read_table, write_tables

SHARES = ["morning_share", "afternoon_share", "evening_share", "weekend_share"]


def test_enrollment_estimates_outperform_mean_baseline(spark, medium_dir):
    shifts = learning.estimate_missing_enrollments(spark, medium_dir).toPandas()
    test, train = (shifts[shifts.subset == name] for name in ("test", "train"))
    assert len(shifts) == len(read_table(medium_dir, "shifts")) and len(test) >= 50
    mae = (test.estimated_enrollment - test.enrollment).abs().mean()
    assert mae <= 0.4 * (train.enrollment.mean() - test.enrollment).abs().mean()


def test_enrollment_estimates_are_finite_with_no_test_set_leakage(
    spark, odd_dir, tmp_path
):
    def get_estimates(input_dir):
        rows = learning.estimate_missing_enrollments(spark, input_dir).collect()
        return {row.shift_id: row.estimated_enrollment for row in rows}

    tables = make_edge_case_tables(seed=1)
    tables["shifts"] = [(*s[:4], 999) if s[0] % 5 == 0 else s for s in tables["shifts"]]
    original = get_estimates(odd_dir)
    assert all(0 <= value < math.inf for value in original.values())
    assert get_estimates(write_tables(tmp_path, **tables)) == pytest.approx(original)


def test_overcrowding_risk_meets_auc_threshold_on_test_set(spark, large_dir):
    shifts = learning.predict_overcrowding_risk(spark, large_dir).toPandas()
    test = shifts[shifts.subset == "test"]
    positive_scores = test.risk[test.overcrowded].values
    negative_scores = test.risk[~test.overcrowded].values
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.68


def test_overcrowding_labels_and_risks_on_edge_cases(spark, odd_dir):
    shifts = to_dicts(learning.predict_overcrowding_risk(spark, odd_dir))
    labels_sql = """SELECT shift_id, bool_or(overcrowded) FROM processed
        WHERE enrollment IS NOT NULL AND capacity IS NOT NULL GROUP BY shift_id"""
    expected = connect(odd_dir).sql(with_shared_views(labels_sql)).fetchall()
    assert to_multiset(
        (row["shift_id"], row["overcrowded"]) for row in shifts
    ) == to_multiset(expected)
    assert all(0 <= row["risk"] <= 1 for row in shifts)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_room_clusters_explain_most_of_the_variance(spark, request, tables):
    rooms = learning.cluster_room_usage(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    profiles = rooms[SHARES]
    squared_residuals = (
        profiles - profiles.groupby(rooms.cluster_no).transform("mean")
    ) ** 2
    assert (
        squared_residuals.values.sum()
        <= ((profiles - profiles.mean()) ** 2).values.sum() / 2
    )
    assert set(rooms.cluster_no) <= {0, 1, 2, 3}
    assert rooms.groupby(SHARES).cluster_no.nunique().max() == 1


def test_room_profiles_match_sql_and_clusters_are_deterministic(spark, odd_dir):
    profiles_sql = """SELECT room_id, count(*),
            avg((isodow(class_date) < 6 AND starts < 12 * 3600)::INTEGER),
            avg((isodow(class_date) < 6 AND starts >= 12 * 3600 AND starts < 18 * 3600)::INTEGER),
            avg((isodow(class_date) < 6 AND starts >= 18 * 3600)::INTEGER),
            avg((isodow(class_date) >= 6)::INTEGER)
        FROM timed WHERE room_id IS NOT NULL GROUP BY room_id"""
    rooms_df = learning.cluster_room_usage(spark, odd_dir)
    expected = connect(odd_dir).sql(with_shared_views(profiles_sql)).fetchall()
    assert to_multiset(rooms_df.drop("cluster_no")) == to_multiset(expected)
    assert to_multiset(learning.cluster_room_usage(spark, odd_dir)) == to_multiset(
        rooms_df
    )


def test_clustering_separates_close_points_regardless_of_partitioning(spark):
    points_df = spark.range(3).selectExpr(
        "0.5D + id / 1000 AS x", "1 - x AS y", "id + 1 AS weight"
    )
    centres = fit_centres(points_df.coalesce(1), ["x", "y"], "weight", clusters=4)
    assert sorted(centres[:, 0]) == pytest.approx([0.5, 0.501, 0.502])
    assert (
        fit_centres(points_df.repartition(3), ["x", "y"], "weight", clusters=4)
        == centres
    ).all()
    assert len(fit_centres(points_df.limit(0), ["x", "y"], "weight", clusters=4)) == 0


@pytest.mark.parametrize(("shift_id", "estimate"), [(1, 30), (5, None)])
def test_models_handle_single_shift(spark, tmp_path, shift_id, estimate):
    input_dir = write_tables(
        tmp_path,
        schedule_versions=[(1, "processed")],
        shifts=[(shift_id, None, 1, 1, 30)],
        class_rooms=[(1, "A1", 20)],
        schedules=[
            (1, 1, shift_id, 1, None, "9:00", "10:00", datetime.date(2025, 10, 6))
        ],
    )
    shift = learning.estimate_missing_enrollments(spark, input_dir).first()
    assert shift.estimated_enrollment == pytest.approx(estimate)
    assert 0 < learning.predict_overcrowding_risk(spark, input_dir).first().risk < 1
    assert learning.cluster_room_usage(spark, input_dir).first().cluster_no == 0


def test_corrupted_versions_are_flagged_with_expected_reason(
    spark, medium_dir, tmp_path
):
    def make_column_swap(a, b):
        return lambda row: row | {a: row[b], b: row[a]}

    def swap_day_and_month(row):
        day, _, rest = (row["dia"] or "").partition("/")
        return row | {"dia": rest.replace("/", f"/{day}/")}

    # Synthetic corruptions, keyed by the anomaly signal each should trigger.
    corruptions = {
        "misplaced_curso": make_column_swap("curso", "unidade_execucao"),
        "misplaced_turma": make_column_swap("turno", "turma"),
        "backwards": make_column_swap("inicio", "fim"),
        "misplaced_lotacao": make_column_swap("inscritos_no_turno", "lotacao"),
        "blank_sala_aula": lambda row: row | {"sala_aula": None},
        "undated": swap_day_and_month,
        "lost_programs": lambda row: row if "Tronco" in (row["curso"] or "") else None,
        "overfull": lambda row: row
        | {"inscritos_no_turno": 10 * (row["inscritos_no_turno"] or 0)},
    }
    baseline = to_dicts(
        flag_anomalous_versions(spark, medium_dir).orderBy("version_id")
    )
    assert sum(row["anomalous"] for row in baseline) <= len(baseline) / 10

    revisions = [
        r["version_id"]
        for r in baseline
        if r["previous_version_id"] and not r["anomalous"]
    ]
    signal_by_version = dict(zip(revisions[::5], corruptions))
    rows = (
        (
            corruptions[signal_by_version[row["version_id"]]](row)
            if row["version_id"] in signal_by_version
            else row
        )
        for row in read_table(medium_dir, "staging_rows")
    )
    input_dir = write_tables(tmp_path, staging_rows=filter(None, rows))
    reasons = {
        r["version_id"]: r["reasons"]
        for r in to_dicts(flag_anomalous_versions(spark, input_dir))
    }
    detected = [
        signal
        for version, signal in signal_by_version.items()
        if signal in reasons[version]
    ]
    assert detected == list(corruptions)


def test_every_edge_case_version_has_finite_anomaly_score(spark, odd_dir):
    scores = to_dicts(flag_anomalous_versions(spark, odd_dir))
    staged_version_ids = {
        row["version_id"] for row in read_table(odd_dir, "staging_rows")
    }
    assert sorted(row["version_id"] for row in scores) == sorted(staged_version_ids)
    assert all(math.isfinite(row["anomaly_score"]) for row in scores)
