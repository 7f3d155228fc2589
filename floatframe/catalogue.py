"""Discovery of runnable jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from floatframe import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``floatframe.plans`` that require exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
