"""Catalog of reports that can be run by name on an input folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "jobs", "shop", "insights", "quality", "models", "streaming")


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``(spark, source)``. New reports need no registration."""
    reports = {}
    for package in (import_module(f"rollcall.{name}") for name in _PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                takes_source = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    takes_source
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    reports[name] = function
    return reports
