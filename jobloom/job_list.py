"""Job discovery from the ``jobs`` module of each subpackage."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "quality",
    "dashboard",
    "market",
    "networks",
    "learning",
    "streaming",
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all raw-table jobs by name. Each takes a session, a data folder and job-specific options."""
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.jobs")
        for subpackage in JOB_PACKAGES
    ]
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }
