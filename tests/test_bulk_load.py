import itertools
import random
from pathlib import Path

import pytest

from termgrid.operators import admission, history
from termgrid.plans import bulk_load, quality, views
from termgrid.plans.maintenance import audit_model_integrity
from termgrid.schema import NATURAL_KEYS, id_of
from termgrid.sources.warehouse import Warehouse
from tests import one_by_one
from tests.tables import (
    to_multiset,
    to_dicts,
    read_table,
    timetable_row,
    upload_file,
    write_tables,
)

MODEL_TABLES = [*NATURAL_KEYS, "schedules", "schedule_features"]


def pending(*versions):
    """Build a pending queue entry for each list of rows, with version IDs starting at 1."""
    return [
        (n, "pending", None, upload_file(rows)) for n, rows in enumerate(versions, 1)
    ]


def listing(**fields):
    return timetable_row(caracteristicas_pedidas="Projetor", **fields)


def snapshot_tables(spark, data_dir, tables=MODEL_TABLES):
    warehouse = Warehouse(spark, data_dir)
    return {table: to_multiset(warehouse.read(table)) for table in tables}


def make_conflicting_tables(seed, num_schools=40):
    """Generate small schools whose versions repeatedly redefine the same subjects and shifts."""
    rng, ids = random.Random(seed), itertools.count(1)
    tables = {table: [] for table in ("schedule_versions", *NATURAL_KEYS)}
    version_ids = iter(rng.sample(range(-200, 200), num_schools * 8))
    for school in range(num_schools):

        def make_name(prefix, cardinality):
            return (
                None
                if rng.random() < 0.1
                else f"{prefix}{school}.{rng.randrange(cardinality)}"
            )

        def insert_rows(table, rows):
            rows_with_ids = [(next(ids), *row) for row in rows]
            tables[table] += rows_with_ids
            return [row[0] for row in rows_with_ids] + [10**6]

        def random_range():
            return range(rng.randrange(3))

        program_ids = insert_rows(
            "academic_programs", [(make_name("P", 2),) for _ in random_range()]
        )
        group_ids = insert_rows(
            "class_groups", [(make_name("G", 2) or "",) for _ in random_range()]
        )
        subject_ids = insert_rows(
            "subjects",
            [(make_name("S", 3), rng.choice(program_ids)) for _ in random_range()],
        )
        shifts = [
            (make_name("T", 4), rng.choice(subject_ids), rng.choice(group_ids), 5)
            for _ in random_range()
        ]
        insert_rows("shifts", shifts)
        for _ in range(8):
            rows = [
                timetable_row(
                    curso=make_name("P", rng.choice([1, 2])),
                    unidade_execucao=make_name("S", rng.choice([1, 3])),
                    turno=make_name("T", 4),
                    turma=make_name("G", rng.choice([1, 2])),
                    inscritos_no_turno=rng.choice([None, 0, 7]),
                    caracteristicas_reais=rng.choice(
                        ["Quadro", " ", "Quadro", "", None]
                    ),
                )
                for _ in range(rng.randint(1, 3))
            ]
            version = next(version_ids), "pending", None, upload_file(rows)
            tables["schedule_versions"].append(version)
    return tables


@pytest.fixture(scope="module")
def loaded(spark, medium_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    return warehouse_dir, to_dicts(
        bulk_load.process_pending_versions(spark, medium_dir, warehouse_dir)
    )


def test_bulk_load_matches_sequential_load(loaded, medium_dir):
    assert to_multiset(loaded[1]) == to_multiset(one_by_one.load_queue(medium_dir)[1])


def test_preserves_existing_rows_and_assigns_unique_ids(spark, loaded, medium_dir):
    before = snapshot_tables(spark, medium_dir)
    after = snapshot_tables(spark, loaded[0])
    for table in MODEL_TABLES:
        assert before[table] <= after[table]
    for table in [*NATURAL_KEYS, "schedules"]:
        ids = [row[0] for row in after[table].elements()]
        assert None not in ids and len(set(ids)) == len(ids), id_of(table)


def test_new_rows_have_no_dangling_foreign_keys(spark, loaded, medium_dir):
    def find_dangling_keys(data_dir):
        return to_multiset(
            audit_model_integrity(spark, data_dir).filter("problem LIKE 'dangling%'")
        )

    assert find_dangling_keys(loaded[0]) == find_dangling_keys(medium_dir)


def test_every_failure_has_a_cause(spark, loaded):
    outcomes = to_dicts(Warehouse(spark, loaded[0]).read(views.VERSION_OUTCOMES))
    assert {row["status"] for row in outcomes} == {"processed", "error", "pending"}
    assert all(
        (row["cause"] is None) == (row["status"] == "processed") for row in outcomes
    )


def test_scorecard_matches_load_outcomes(spark, loaded):
    scorecard_df = quality.version_quality_scorecard(spark, loaded[0])
    scores = {row["version_id"]: row for row in to_dicts(scorecard_df)}
    for outcome in loaded[1]:
        if outcome["status"] != "processed":
            assert outcome["version_id"] not in scores
            continue
        score = scores[outcome["version_id"]]
        assert score["classes"] == outcome["classes"]
        assert (
            score["overcrowded"] + score["inadequate"] + score["unwanted"]
            == outcome["issues"]
        )


def test_bulk_load_is_idempotent(spark, loaded, medium_dir):
    tables = [*MODEL_TABLES, "quality_issues", views.VERSION_OUTCOMES]
    before = snapshot_tables(spark, loaded[0], tables)
    rerun_df = bulk_load.process_pending_versions(spark, medium_dir, loaded[0])
    assert to_multiset(rerun_df) == to_multiset(
        row for row in loaded[1] if row["status"] == "pending"
    )
    assert snapshot_tables(spark, loaded[0], tables) == before


@pytest.mark.parametrize(("files", "instalments"), [(1000, 1), (200, 2)])
def test_conflicting_version_outcomes_match_sequential_load(
    spark, tmp_path, out_dir, files, instalments
):
    data_dir = write_tables(tmp_path, **make_conflicting_tables(seed=1))
    expected = one_by_one.load_queue(data_dir)[1]
    assert 0.2 < sum(row[1] == "error" for row in expected) / len(expected) < 0.8
    assert to_multiset(
        bulk_load.process_pending_versions(spark, data_dir, out_dir, files)
    ) == to_multiset(expected)
    assert len(list(Path(out_dir, "_published").glob("*.json"))) == instalments


def test_preview_predicts_statuses_across_multiple_blocks(spark, tmp_path, monkeypatch):
    for module in (admission, history):
        monkeypatch.setattr(module, "VERSIONS_PER_BLOCK", 100)
    data_dir = write_tables(tmp_path, **make_conflicting_tables(seed=2))
    preview_df = bulk_load.preview_pending_versions(spark, data_dir)
    record_counts = {
        v: content.count(b"\n") - 1 for v, content in one_by_one.pending_files(data_dir)
    }
    expected = [
        (v, status, record_counts[v])
        for v, status, *_ in one_by_one.load_queue(data_dir)[1]
    ]
    assert to_multiset(preview_df.drop("cause")) == to_multiset(expected)


def test_failed_version_does_not_affect_next_version(spark, tmp_path):
    versions = [
        [listing(turno=f"T{n}"), listing(turno=f"T{n + 1}", turma="F2")]
        for n in range(6)
    ]
    data_dir = write_tables(tmp_path, schedule_versions=pending(*versions))
    outcomes = (
        bulk_load.preview_pending_versions(spark, data_dir)
        .orderBy("version_id")
        .collect()
    )
    assert [row.status for row in outcomes] == ["processed", "error"] * 3
    assert outcomes[-1].cause == "several shifts are named T5"


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, out_dir):
    expected = to_multiset(one_by_one.load_queue(odd_dir)[0].timetable())
    assert (
        expected
        and to_multiset(bulk_load.resume_pending_versions(spark, odd_dir, out_dir))
        == expected
    )
    files = Warehouse(spark, out_dir).read_written("schedules").inputFiles()
    published_dirs = sorted({Path(file).parents[1].name for file in files})
    written_dirs = sorted(path.name for path in Path(out_dir, "schedules").iterdir())
    assert (len(written_dirs), len(published_dirs)) == (3, 2) and published_dirs[
        0
    ] == written_dirs[0]


def test_uncommitted_writes_are_invisible_and_committed_versions_are_preserved(
    spark, tmp_path, out_dir
):
    v2_row = listing(curso="Química", unidade_execucao="Sais", turno="T2", turma="Q1")
    data_dir = write_tables(
        tmp_path, schedule_versions=pending([listing()], [v2_row, v2_row])
    )
    warehouse = Warehouse.for_output(spark, data_dir, out_dir)
    bulk_load.load_uploads(
        warehouse, views.pending_uploads(warehouse).filter("version_id = 1")
    )
    committed = snapshot_tables(spark, out_dir)

    bulk_load.write_uploads(warehouse.begin(), views.pending_uploads(warehouse))
    assert len(list(Path(out_dir, "schedules").iterdir())) == 2
    assert snapshot_tables(spark, out_dir) == committed

    outcomes_df = bulk_load.process_pending_versions(spark, data_dir, out_dir)
    assert to_multiset(outcomes_df) == to_multiset([(2, "processed", 1, 2, 2, 2)])
    resumed = snapshot_tables(spark, out_dir)
    assert all(committed[table] <= resumed[table] for table in MODEL_TABLES)
    assert [resumed[table].total() for table in ("academic_programs", "schedules")] == [
        2,
        3,
    ]


def test_backfill_matches_sequential_load(spark, medium_dir, out_dir):
    model = one_by_one.Model(medium_dir, ["class_rooms", "weekdays"])
    expected = []
    rows = sorted(
        read_table(medium_dir, "staging_rows"), key=lambda row: row["version_id"]
    )
    for version_id, version_rows in itertools.groupby(
        rows, lambda row: row["version_id"]
    ):
        if not (outcome := model.load_version(version_id, list(version_rows))):
            expected.append((version_id, "error", *[0] * 10))
            continue
        insert_counts, classes = outcome
        issues = [issue for c in classes for issue in c.issues()]
        expected.append(
            (
                version_id,
                "processed",
                *(insert_counts[table] for table in list(bulk_load.ROW_COUNTS)[:5]),
                len(classes),
                one_by_one.count_links(classes),
                *map(
                    issues.count, ("sobrelotação", "desadequado", "horário indesejado")
                ),
            )
        )
    backfill_df = bulk_load.backfill_staged_versions(
        spark, medium_dir, out_dir, len(rows) // 2 + 1
    )
    assert to_multiset(backfill_df) == to_multiset(expected)

    version_id = model.classes[0].version_id
    classes = Warehouse(spark, out_dir).read_version("schedules", version_id)
    assert classes.count() == sum(c.version_id == version_id for c in model.classes)
