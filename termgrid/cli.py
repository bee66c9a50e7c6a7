"""Run any job from the command line: ``python -m termgrid JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from termgrid.catalog import JOBS, Job
from termgrid.session import build_session
from termgrid.streaming.feed import POLL_INTERVAL

_HELP = {
    "data_dir": "folder of Parquet tables, or the output folder of an earlier job",
    "landing_dir": "folder of schedule_<version>.csv files",
    "out_dir": "folder to write to; use the same one again to carry on",
    "version_ids": "work on these versions only",
    "interval": "how often to look for new arrivals (default: %(default)s)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termgrid").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the signature."""
    parser = argparse.ArgumentParser(
        prog="termgrid", description="Timetable jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(command, job)
        command.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        flag = f"--{name.replace('_', '-')}"
        help_text = _HELP.get(name, "default: %(default)s")
        if default is parameter.empty:
            command.add_argument(name, help=help_text)
        elif name == "out_dir":
            command.add_argument(flag, required=True, help=help_text)
        elif name == "version_ids":
            command.add_argument(
                flag, type=int, nargs="+", metavar="ID", help=help_text
            )
        elif name == "interval":
            command.add_argument(flag, default=POLL_INTERVAL, help=help_text)
            command.add_argument(
                "--once",
                dest=name,
                action="store_const",
                const=None,
                help="stop when caught up",
            )
        else:
            command.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
