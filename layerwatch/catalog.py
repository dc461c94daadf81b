"""Catalog of the jobs whose only input is a directory of tables, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layerwatch import models, plans, streaming


def discover_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find every public function that returns a DataFrame and requires exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_table_job)
            )
    return dict(sorted(jobs.items()))


def _is_table_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
