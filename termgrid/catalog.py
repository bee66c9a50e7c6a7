"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from termgrid import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    """Yield the job packages' public functions whose first parameters are ``(spark, data_dir)``."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    yield name, function


JOBS: dict[str, Job] = dict(_discover_jobs())
