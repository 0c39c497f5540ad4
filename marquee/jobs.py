"""Job discovery. Jobs are public functions that take `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from marquee import analytics, models, plans, quality, steps, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    return find_jobs_in_modules(
        importlib.import_module(module_info.name)
        for package in (plans, quality, analytics, models, streaming, steps)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(name, function) and function.__module__ == module.__name__
    }


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
