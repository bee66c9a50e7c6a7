import pytest

from termgrid.plans import batch_steps, calendars, maintenance, quality, staged_steps
from termgrid.sources import warehouse as storage
from termgrid.sources.warehouse import Warehouse
from tests.tables import to_multiset, to_dicts, timetable_row, write_tables


def make_names_df(spark, *names):
    return spark.sql("SELECT explode(:names) AS name", {"names": list(names)})


def read_names(spark, warehouse_dir, table="academic_programs"):
    return sorted(
        row.name for row in Warehouse(spark, warehouse_dir).read(table).collect()
    )


@pytest.fixture
def warehouse(spark, tmp_path, out_dir):
    base_dir = write_tables(
        tmp_path, academic_programs=[(7, "stored")], subjects=[(1, "orphan", 90)]
    )
    return Warehouse(spark, out_dir, base_dir)


def test_failed_transaction_is_not_committed(spark, warehouse):
    with warehouse.begin() as txn:
        txn.create("academic_programs", make_names_df(spark, "kept"))
    with pytest.raises(ZeroDivisionError), warehouse.begin() as txn:
        txn.create("academic_programs", make_names_df(spark, "lost"))
        raise ZeroDivisionError
    assert read_names(spark, warehouse.folder) == ["kept", "stored"]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    slow_txn = Warehouse(spark, warehouse.folder).begin()
    slow_txn.create("academic_programs", make_names_df(spark, "slow"))
    with warehouse.begin() as fast_txn:
        fast_txn.create("academic_programs", make_names_df(spark, "quick"))
    with pytest.raises(FileExistsError):
        slow_txn.publish()
    assert read_names(spark, warehouse.folder) == ["quick", "stored"]


def test_missing_table_or_base_dir_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="misspelt"):
        Warehouse(spark, warehouse.folder, tmp_path / "misspelt")
    with pytest.raises(FileNotFoundError, match="quality_issues"):
        warehouse.read("quality_issues")


def test_reads_partitioned_parquet_table(spark, tmp_path):
    subjects_df = spark.sql(
        "SELECT 1L AS subject_id, 'Ótica' AS name, 2L AS program_id"
    )
    subjects_df.write.partitionBy("subject_id").parquet(
        str(tmp_path / "subjects.parquet")
    )
    assert to_multiset(Warehouse(spark, tmp_path).read("subjects")) == to_multiset(
        [(1, "Ótica", 2)]
    )


def test_repeated_loads_assign_unique_ids_apply_upserts_and_compact_parts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "PARTS_PER_MERGE", 3)
    for i in range(10):
        with warehouse.begin() as txn:
            txn.create("academic_programs", make_names_df(spark, f"a{i}", f"b{i}"))
            totals_df = make_names_df(spark, "always", f"every third {i % 3}")
            txn.upsert(
                "totals", totals_df.selectExpr("name", f"{i} AS latest"), ["name"]
            )
        warehouse = Warehouse(spark, warehouse.folder)

    inserted_df = warehouse.read_written("academic_programs")
    ids = [row.program_id for row in inserted_df.collect()]
    assert sorted(ids) == list(range(91, 111))
    assert len({file.rpartition("/")[0] for file in inserted_df.inputFiles()}) == 2
    assert sorted(row.latest for row in warehouse.read("totals").collect()) == [
        7,
        8,
        9,
        9,
    ]


def test_ids_are_contiguous_across_partitions(spark, warehouse):
    names_df = (
        spark.range(0, 100, 1, 10)
        .filter("id < 20 OR id >= 50")
        .selectExpr("string(id) name")
    )
    with warehouse.begin() as txn:
        inserted_df = txn.create("academic_programs", names_df)
    assert sorted(row.program_id for row in inserted_df.collect()) == list(
        range(91, 161)
    )


def test_read_version_prunes_other_buckets(spark, warehouse):
    with warehouse.begin() as txn:
        written_df = txn.append(
            "facts", spark.range(-20, 20, 1, 1).toDF("version_id"), True
        )
    for version_id in (-3, 5):
        version_df = warehouse.read_version("facts", version_id)
        assert to_multiset(version_df) == to_multiset([(version_id,)])
        assert len(version_df.inputFiles()) * storage.VERSION_BUCKETS == len(
            written_df.inputFiles()
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (calendars.current_timetable, "current_timetable"),
        (quality.refresh_quality_issues, "quality_issues"),
        (batch_steps.find_or_create_rooms, "class_rooms"),
        (batch_steps.link_features_by_row, "batch_row_features"),
        (staged_steps.build_schedule, "schedules"),
        (staged_steps.link_features_by_slot, "staged_row_features"),
        (staged_steps.register_class_groups, "class_groups"),
    ],
)
def test_job_is_idempotent(spark, odd_dir, out_dir, job, table):
    job(spark, odd_dir, out_dir)
    first_run = to_multiset(Warehouse(spark, out_dir).read(table))
    job(spark, odd_dir, out_dir)
    assert first_run and to_multiset(Warehouse(spark, out_dir).read(table)) == first_run


def test_steps_sharing_a_directory_read_upstream_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, staging_rows=[timetable_row(row_id=1, version_id=1)]
    )
    for step in ("programs", "subjects", "class_groups", "shifts"):
        assert (
            getattr(staged_steps, f"register_{step}")(spark, data_dir, data_dir).count()
            == 1
        )
    assert staged_steps.build_schedule(spark, data_dir, data_dir).count() == 1


def test_stepwise_load_links_features_idempotently_for_quality_checks(
    spark, tmp_path, out_dir
):
    unmet_request = {
        "caracteristicas_pedidas": "Projetor, Quadro",
        "caracteristicas_reais": "Quadro",
    }
    overrides_by_version = {
        1: [
            unmet_request,
            {},
            {"dia_da_semana": "Sáb", "inicio": "8:00", "sala_aula": None},
        ],
        2: [unmet_request | {"turno": "T2"}, {"turno": "T2", "turma": "F2"}],
        3: [{"dia": "31/02/2026"}],
    }
    rows = [
        timetable_row(row_id=10 * version_id + i, version_id=version_id, **fields)
        for version_id, overrides in overrides_by_version.items()
        for i, fields in enumerate(overrides)
    ]
    data_dir = write_tables(
        tmp_path,
        staging_rows=rows,
        class_rooms=[(1, "A1", 15)],
        weekdays=[(1, "Sábado", "Sáb")],
    )
    for _ in range(2):
        assert to_multiset(
            staged_steps.load_staged_in_steps(spark, data_dir, out_dir)
        ) == to_multiset(
            [(1, 3, 4, 2, 2, 2, 1), (2, 4, 0, 0, 4, 0, 0), (3, 0, 0, 0, 0, 0, 0)]
        )
    assert quality.issues_inadequate_room(spark, out_dir, [1]).count() == 2


def test_maintenance_jobs_are_idempotent(spark, odd_dir, out_dir):
    def run_maintenance():
        rooms = to_dicts(maintenance.merge_duplicate_rooms(spark, odd_dir, out_dir))
        shifts = to_dicts(maintenance.merge_latest_enrollments(spark, odd_dir, out_dir))
        versions = to_dicts(
            maintenance.purge_unpublished_classes(spark, odd_dir, out_dir)
        )
        duplicate_room_ids = {
            row["room_id"] for row in rooms if row["room_id"] != row["survivor_id"]
        }
        return duplicate_room_ids, [row for row in shifts if row["changed"]], versions

    duplicate_room_ids, updated_shifts, versions = run_maintenance()
    model = Warehouse(spark, out_dir)
    classes = to_dicts(model.read("schedules"))
    links = to_dicts(model.read("schedule_features"))
    assert (
        duplicate_room_ids
        and updated_shifts
        and not duplicate_room_ids & {row["room_id"] for row in classes}
    )
    assert len(classes) == sum(row["classes_kept"] for row in versions)
    assert len(links) == sum(row["links_kept"] for row in versions)

    duplicate_room_ids, updated_shifts, versions = run_maintenance()
    assert not duplicate_room_ids and not updated_shifts
    assert not any(row["classes_deleted"] or row["links_deleted"] for row in versions)
