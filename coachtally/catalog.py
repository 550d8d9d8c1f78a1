"""Discovery of the reports, jobs and analyses that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "plans",
    "audits",
    "analytics",
    "identity",
    "models",
    "maintenance",
    "streaming",
    "steps",
)

Query = Callable[..., DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    """Find a package's public DataFrame-returning functions requiring only `spark` and `source`."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        import_module(f"coachtally.{package}").__path__
    ):
        module = import_module(f"coachtally.{package}.{module_info.name}")
        for name, member in vars(module).items():
            if _is_query(member) and member.__module__ == module.__name__:
                queries[name] = member
    return queries


def all_queries() -> dict[str, Query]:
    """Return all runnable queries, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
