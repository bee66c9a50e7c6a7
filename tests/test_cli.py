import pytest

from termgrid import cli
from termgrid.catalog import JOBS
from termgrid.sources.warehouse import Warehouse
from tests.tables import (
    to_multiset,
    timetable_row,
    upload_file,
    write_table,
    write_tables,
)


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_watcher_poll_interval_defaults_to_five_seconds():
    command = ["watch_pending_versions", "tables", "--out-dir", "model"]
    assert cli.build_parser().parse_args(command).interval == "5 seconds"
    assert cli.build_parser().parse_args([*command, "--once"]).interval is None


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        weekdays=[(1, "Sábado"), (2, "Sexta-feira")],
        schedules=[(1, 1, 1, None, 1, "08:00:00"), (2, 1, 1, None, 2, "09:30:00")],
    )
    slot_args = ["--weekday-name", "Sexta-feira", "--start", "9:30"]
    report_dir = str(tmp_path / "report")
    cli.main(["issues_unwanted_slot", data_dir, *slot_args, "--save", report_dir])
    assert [row.schedule_id for row in spark.read.parquet(report_dir).collect()] == [2]


def test_ingested_landing_files_appear_in_reports(spark, tmp_path, out_dir):
    seed_dir, landing_dir, report_dir = (
        tmp_path / name for name in ("seed", "landing", "report")
    )
    write_table(seed_dir / "class_rooms.parquet", "class_rooms", [(1, "A1", 10)])
    landing_dir.mkdir()
    commands = [
        "process_landed_files",
        "watch_landing_folder --once",
        "import_landed_files",
    ]
    for version_id, command in enumerate(commands, 1):
        (landing_dir / f"schedule_{version_id}.csv").write_bytes(
            upload_file([timetable_row()] * 2)
        )
        cli.main(
            [*command.split(), str(seed_dir), str(landing_dir), "--out-dir", out_dir]
        )

    cli.main(["version_quality_scorecard", out_dir, "--save", str(report_dir)])
    scores_df = spark.read.parquet(str(report_dir)).select(
        "version_id", "classes", "overcrowded"
    )
    assert to_multiset(scores_df) == to_multiset([(1, 2, 2), (2, 2, 2), (3, 2, 2)])
    assert Warehouse(spark, out_dir).read("shifts").count() == 1
