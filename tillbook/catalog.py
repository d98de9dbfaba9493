"""Registry of built-in queries: every public job function that takes ``(spark, data_dir)``, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import plans, streaming


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries.update(
                {
                    name: query
                    for name, query in members
                    if query.__module__ == module.name
                }
            )
    return dict(sorted(queries.items()))
