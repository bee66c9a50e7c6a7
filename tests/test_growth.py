"""Scalability tests: shuffle volume stays low and task size stays bounded as input grows."""

import random

import pytest
from pyspark.sql import functions as F

from termgrid import runtime
from termgrid.operators import partitioning
from termgrid.operators.links import SlotFeaturePools
from termgrid.plans import changes, corrections, staged_steps, staging_checks
from termgrid.sources.landing import read_folder
from termgrid.sources import uploads
from termgrid.sources.warehouse import Warehouse
from tests.tables import (
    to_multiset,
    timetable_row,
    upload_file,
    write_table,
    write_tables,
)
from tests.work import measured, settings

SLOT_ROWS = (
    "row_id long, version_id long, turno string, start_time string, end_time string, "
    "class_date string, caracteristicas_pedidas string, caracteristicas_reais string"
)


def incompressible_text(seed):
    """Return a seeded random 1,000-character string that resists shuffle compression."""
    return random.Random(seed).randbytes(500).hex()


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Configure the session with one shuffle partition and a target of 500 rows per task."""
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 500)
    overrides = {
        "shuffle.partitions": "1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def test_rows_matching_slot_features_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_MOST_KEYS_TO_BROADCAST", 10)
    rows = [
        (n, 1, f"T{n // 2}", "9", "10", "day", incompressible_text(n // 2), None)
        for n in range(1000)
    ]
    with settings(spark, {"autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        actual = to_multiset(
            SlotFeaturePools(spark.createDataFrame(rows, SLOT_ROWS)).features("row_id")
        )
    assert actual == to_multiset(
        (n, 1, "requested", incompressible_text(n // 2)) for n in range(1000)
    )
    assert 0 < metrics.shuffled_bytes < 100 * len(rows)


@pytest.mark.parametrize("words", [1, 1000])
def test_slot_pooling_is_independent_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(partitioning, "_MOST_KEYS_TO_BROADCAST", words)
    feature_lists = [("a", None), (None, "a")]
    rows = [
        (n, 1, f"T{n // 2}", "9", "10", "day", *feature_lists[n % 2])
        for n in range(401)
    ]
    rows.append((401, 1, "T0", "9", "10", None, "b", None))
    pools = SlotFeaturePools(spark.createDataFrame(rows, SLOT_ROWS))
    pooled = [
        (n, 1, feature_type, "a")
        for n in range(400)
        for feature_type in ("requested", "real")
    ]
    assert to_multiset(pools.features("row_id")) == to_multiset(
        [*pooled, (400, 1, "requested", "a")]
    )
    missing_df = pools.with_missing().select("row_id", "missing_by_slot")
    assert to_multiset(missing_df) == to_multiset(
        (n, int(n == 400)) for n in range(402)
    )


def test_limit_task_size_only_shrinks_tasks_and_restores_config_on_error(spark):
    with settings(spark, {"files.maxPartitionBytes": "1m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), runtime.limit_task_size(spark, 10**9):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
            raise OSError("made-up failure")
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("count", [1000, 8000])
def test_column_profiling_task_size_is_bounded(spark, tmp_path, small_tasks, count):
    rows = [
        timetable_row(row_id=n, version_id=1, turno=f"T{n:04}") for n in range(count)
    ]
    input_dir = write_tables(tmp_path, staging_rows=rows)
    with measured(spark) as metrics:
        profile = to_multiset(staging_checks.profile_staged_columns(spark, input_dir))
    assert profile.total() == 13 and (1, "turno", count, 0, 0, count, 5) in profile
    assert 0 < metrics.most_rows < 750


@pytest.mark.parametrize("words", [1, 1000])
def test_shuffles_full_rows_only_for_duplicate_candidates(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(partitioning, "_MOST_KEYS_TO_BROADCAST", words)
    rows = [
        timetable_row(row_id=n, version_id=1, curso=incompressible_text(n))
        for n in range(1000)
    ]
    rows.append(rows[7] | {"row_id": 1000, "inicio": "9:00", "dia": "6/10/2025"})
    # These two distinct rows have a hash collision because hashing skips nulls.
    rows.append(timetable_row(row_id=1001, version_id=1, turno="X", turma=None))
    rows.append(timetable_row(row_id=1002, version_id=1, turno=None, turma="X"))
    input_dir = write_tables(tmp_path, staging_rows=rows)
    with measured(spark) as metrics:
        assert to_multiset(
            staging_checks.find_repeated_rows(spark, input_dir)
        ) == to_multiset([(7, 1000, 1, "T1", 2)])
    assert 0 < metrics.shuffled_bytes < 100 * len(rows)


@pytest.mark.parametrize("count", [1000, 4000])
def test_version_comparison_task_size_is_bounded(spark, tmp_path, small_tasks, count):
    rows = [
        timetable_row(
            row_id=2 * n + version, version_id=version, sala_aula=f"A{n + version}"
        )
        for n in range(count)
        for version in (1, 2)
    ]
    input_dir = write_tables(tmp_path)
    num_files = spark.sparkContext.defaultParallelism
    for n in range(num_files):
        write_table(
            f"{input_dir}/staging_rows.parquet/{n}.parquet",
            "staging_rows",
            rows[n::num_files],
        )
    with measured(spark) as metrics:
        actual = to_multiset(changes.class_changes_between_versions(spark, input_dir))
    assert actual == to_multiset([("T1", 2, 1, count - 1, 1, 0, 0)])
    assert 0 < metrics.most_rows < 750


def test_requeue_uses_few_tasks_for_many_small_files(spark, tmp_path, out_dir):
    versions = range(1, 1001)
    input_dir = write_tables(
        tmp_path, schedule_versions=[(n, "error", None, b"x") for n in versions]
    )
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    for n in versions:
        (landing_dir / f"schedule_{n}.csv").write_bytes(b"x" * (n % 3))
    with settings(spark, {"files.maxPartitionBytes": "16m"}), measured(
        spark
    ) as metrics:
        files_df = read_folder(spark, str(landing_dir))
        queued = to_multiset(
            corrections.requeue(Warehouse(spark, out_dir, input_dir), files_df)
        )
    assert queued == to_multiset((n, b"xx") for n in versions if n % 3 == 2)
    assert files_df.count() == len(versions)
    assert 0 < metrics.tasks < len(versions) / 4


def test_linking_new_classes_does_not_shuffle_existing_links(spark, tmp_path, out_dir):
    existing_links = [(n, 1, "real") for n in range(50_000)]
    input_dir = write_tables(
        tmp_path,
        staging_rows=[
            timetable_row(row_id=1, version_id=1, caracteristicas_pedidas="Quadro")
        ],
        shifts=[(1, "T1", 1, 1, 20)],
        room_features=[(1, "Quadro")],
        schedule_features=existing_links,
    )
    staged_steps.build_schedule(spark, input_dir, out_dir)
    for _ in range(2):
        with settings(spark, {"autoBroadcastJoinThreshold": "-1"}), measured(
            spark
        ) as metrics:
            staged_steps.link_features_by_slot(spark, input_dir, out_dir)
        links_df = Warehouse(spark, out_dir).read("schedule_features")
        assert to_multiset(links_df) == to_multiset(
            [*existing_links, (50_000, 1, "requested")]
        )
        assert 0 < metrics.shuffled_bytes < len(existing_links)


def test_files_in_one_queue_partition_are_parsed_in_parallel(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    queue_df = spark.range(0, 200 * num_partitions, 1, num_partitions).toDF(
        "version_id"
    )
    queue_df = queue_df.withColumn(
        "binary_file", F.lit(upload_file([timetable_row()] * 2))
    )
    records_df = uploads.read_by_position(queue_df.filter("version_id < 200"))
    assert to_multiset(
        records_df.select("version_id", "record_no", "fault")
    ) == to_multiset(
        (version_id, record_no, None)
        for version_id in range(200)
        for record_no in range(3)
    )
    assert max(to_multiset(records_df.select(F.spark_partition_id())).values()) < 200
