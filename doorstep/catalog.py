"""Job registry: discovers job functions and indexes them by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "refresh",
    "maintenance",
    "crawling",
    "extraction",
    "loading",
    "liveness",
    "locating",
    "metro",
    "pricing",
    "exchange",
    "monitoring",
    "reports",
    "modelling",
    "streams",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `doorstep.plans` modules, keyed by name."""
    return discover_jobs(
        *(
            importlib.import_module(f"doorstep.plans.{module_name}")
            for module_name in JOB_MODULES
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
