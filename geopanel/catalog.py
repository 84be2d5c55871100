"""All queries and jobs by name."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "jobs",
    "plans.panel",
    "plans.deliveries",
    "plans.cases",
    "plans.mobility",
    "plans.proximity",
    "plans.places",
    "plans.links",
    "plans.statistics",
    "plans.models",
    "streaming",
)


def discover_queries(
    packages: Iterable[str] = _QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the packages' ``queries``. Each takes a session and the inputs."""
    modules = [import_module(f"geopanel.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
