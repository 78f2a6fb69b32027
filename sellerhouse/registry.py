"""Query registry, built from the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "model",
    "reports",
    "quality",
    "warehouse",
    "incremental",
    "analytics",
    "streaming",
    "ml",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a session and a directory of input tables."""
    modules = [
        import_module(f"sellerhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
