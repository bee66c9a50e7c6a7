"""Check that streaming matches batch results regardless of arrival order, restarts or crashes."""

import datetime
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from termgrid.catalog import JOBS
from termgrid.plans import views
from termgrid.sources.warehouse import Load, Warehouse
from termgrid.statements import sql_statements
from termgrid.streaming import feed, watcher
from tests import one_by_one
from tests.odd_tables import make_edge_case_tables
from tests.tables import (
    to_multiset,
    connect,
    timetable_row,
    upload_file,
    write_table,
    write_tables,
)

STATEMENTS = sql_statements()


def add_input_file(input_dir, table, file_number, rows):
    """Atomically add a Parquet file to a source table."""
    temp_path = Path(input_dir, f"{table}.parquet", f".{file_number}")
    write_table(temp_path, table, rows)
    temp_path.rename(temp_path.with_name(f"{file_number}.parquet"))


def crash_while_publishing(monkeypatch, run_job, afterwards):
    original_publish = Load.publish

    def publish_with_failure(load):
        if afterwards:
            original_publish(load)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Load, "publish", publish_with_failure)
        run_job()


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_late_and_duplicate_rows_are_counted_exactly_once_across_crashes(
    spark, name, tmp_path, out_dir, monkeypatch
):
    tables = make_edge_case_tables(seed=2)
    rows = tables.pop("batch_rows")
    input_dir = write_tables(tmp_path, **tables, batch_rows=rows[0::3])

    def run_job():
        return JOBS[name](spark, input_dir, out_dir)

    crash_while_publishing(monkeypatch, run_job, afterwards=True)
    add_input_file(input_dir, "batch_rows", 1, rows[1::3])
    crash_while_publishing(monkeypatch, run_job, afterwards=False)
    add_input_file(input_dir, "batch_rows", 2, rows[2::3] + rows[:50])

    connection = connect(input_dir)
    assert to_multiset(run_job()) == to_multiset(
        connection.sql(STATEMENTS[name]).fetchall()
    )
    if name == "stream_row_batches":
        expected_rejects = connection.sql(STATEMENTS["validate_batch_rows"])
        warehouse = Warehouse(spark, out_dir)
        quarantined_df = warehouse.read("quarantined_rows")
        assert to_multiset(
            quarantined_df.select(expected_rejects.columns)
        ) == to_multiset(expected_rejects.fetchall())
        expected_links = connection.sql(STATEMENTS["link_features_by_row"]).fetchall()
        assert warehouse.read_written("schedule_features").distinct().count() == len(
            expected_links
        )


def test_hourly_windows_stay_distinct_when_dst_ends(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_row(row_id, hour):
        sent_at = datetime.datetime(
            2025, 10, 26, hour, 30, tzinfo=datetime.timezone.utc
        )
        return timetable_row(row_id=row_id, version_id=1, batch_no=1, sent_at=sent_at)

    input_dir = write_tables(tmp_path, batch_rows=[make_row(1, 0), make_row(2, 1)])
    try:
        with monkeypatch.context() as patch:
            patch.setenv("TZ", "WET0WEST,M3.5.0/1,M10.5.0")
            time.tzset()
            JOBS["stream_hourly_intake"](spark, input_dir, out_dir)
            add_input_file(input_dir, "batch_rows", 1, [make_row(3, 0), make_row(4, 1)])
            hourly_df = JOBS["stream_hourly_intake"](spark, input_dir, out_dir)
    finally:
        time.tzset()
    assert [row.distinct_rows for row in hourly_df.collect()] == [2, 2]


def test_watcher_publishes_same_issues_regardless_of_batch_boundaries(
    spark, tmp_path, out_dir, monkeypatch
):
    tables = make_edge_case_tables(seed=3)
    queue = sorted(tables.pop("schedule_versions"))
    input_dir = write_tables(tmp_path, **tables, schedule_versions=queue[:40])

    def run_watcher():
        return watcher.watch_pending_versions(spark, input_dir, out_dir)

    crash_while_publishing(monkeypatch, run_watcher, afterwards=True)
    add_input_file(input_dir, "schedule_versions", 1, queue[40:])

    expected = [
        (
            c.version_id,
            c.shift["name"],
            c.room.get("name"),
            c.times[2],
            c.times[0],
            *issue,
        )
        for c in one_by_one.load_queue(input_dir)[0].classes
        for issue in c.issues().items()
    ]
    assert expected and to_multiset(run_watcher()) == to_multiset(expected)


def test_running_watcher_loads_late_and_corrected_files_once(spark, tmp_path, out_dir):
    valid_file = upload_file([timetable_row()])
    initial_versions = [
        (1, "pending", None, None),
        (2, "pending", None, b'"'),
        (3, "pending", None, valid_file),
    ]
    unchanged = (4, "pending", None, b'"')
    input_dir = write_tables(tmp_path, schedule_versions=[*initial_versions, unchanged])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while Warehouse(spark, out_dir).last_stream_batch("watcher") < batch_id:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = watcher.start_watcher(
        Warehouse.for_output(spark, input_dir, out_dir), "1 second"
    )
    try:
        wait_for_batch(0)
        resubmitted = [
            (1, "pending", None, b""),
            *((n, "pending", None, valid_file) for n in (1, 2, 2, 3)),
        ]
        add_input_file(input_dir, "schedule_versions", 1, [*resubmitted, unchanged])
        wait_for_batch(1)
    finally:
        query.stop()

    warehouse = Warehouse(spark, out_dir)
    assert to_multiset(
        warehouse.read(views.VERSION_OUTCOMES).select("version_id", "status")
    ) == to_multiset(
        [(1, "processed"), (2, "processed"), (3, "processed"), (4, "error")]
    )
    assert to_multiset(warehouse.read("schedules").select("version_id")) == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert to_multiset(
        warehouse.read(views.REFUSED_FILES).select("version_id")
    ) == to_multiset([(2,), (4,)])


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_empty_source_returns_empty_result(spark, name, odd_dir, tmp_path):
    (tmp_path / "batch_rows.parquet").mkdir()
    result_df = JOBS[name](spark, str(tmp_path))
    assert (
        result_df.isEmpty()
        and result_df.columns == connect(odd_dir).sql(STATEMENTS[name]).columns
    )


def test_late_rows_scan_only_matching_history_partitions(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_row(week, offset):
        sent_at = datetime.datetime(2025, 1, 6, 9) + datetime.timedelta(weeks=week)
        return timetable_row(
            row_id=(week << 20) + offset, version_id=1, batch_no=1, sent_at=sent_at
        )

    def spy_read_near(warehouse, table, df):
        pruned_df = original_read_near(warehouse, table, df)
        partitions_read[table] = len(
            {Path(file).parent for file in pruned_df.inputFiles()}
        )
        return pruned_df

    input_dir = write_tables(
        tmp_path, batch_rows=[make_row(week, 0) for week in range(40)]
    )
    JOBS["stream_hourly_intake"](spark, input_dir, out_dir)
    partitions_read = {}
    original_read_near = Warehouse.read_near
    monkeypatch.setattr(Warehouse, "read_near", spy_read_near)
    add_input_file(
        input_dir, "batch_rows", 1, [make_row(0, 0), make_row(0, 1), make_row(39, 1)]
    )
    hourly_rows = (
        JOBS["stream_hourly_intake"](spark, input_dir, out_dir)
        .sort("hour_start")
        .collect()
    )
    assert partitions_read == {"intake_rows": 2, "batch_intake": 2}
    assert [row.distinct_rows for row in hourly_rows] == [2, *[1] * 38, 2]


def test_backlog_is_drained_in_bounded_micro_batches(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path, batch_rows=[timetable_row(row_id=0)])
    for n in (1, 2):
        add_input_file(input_dir, "batch_rows", n, [timetable_row(row_id=n)])
    warehouse = Warehouse(spark, out_dir, input_dir)
    batch_sizes = []
    spark.conf.set(feed.BATCH_SIZE_SETTING, "1")
    try:
        stream_df = feed.read_feed(warehouse, "batch_rows")
    finally:
        spark.conf.unset(feed.BATCH_SIZE_SETTING)
    query = feed.start(
        warehouse,
        "test",
        stream_df,
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
        None,
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1, 1]
