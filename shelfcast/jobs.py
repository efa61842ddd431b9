"""Discovery of the jobs that run on a landing area."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def discover_jobs() -> dict[str, Job]:
    """Return the public batch and streaming functions that require only ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return dict(
        sorted(job for module in modules for job in inspect.getmembers(module, _is_job))
    )
