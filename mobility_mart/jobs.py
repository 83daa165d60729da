"""Job registry. A job takes a SparkSession and a raw table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "reports",
    "quality",
    "fleet",
    "ridership",
    "revenue",
    "riders",
    "network",
    "estimates",
    "learning",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions keyed by name, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_area_jobs(area: str) -> dict[str, Callable]:
    """Return the public functions in an area's ``jobs`` module, keyed by name."""
    return get_public_functions(import_module(f"mobility_mart.{area}.jobs"))


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
