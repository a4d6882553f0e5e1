"""Discovery of built-in analyses so the CLI can list and run them by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "cards.queries",
    "churn.queries",
    "churn.survival_queries",
    "courses.queries",
    "flights.queries",
    "genes.queries",
    "health.queries",
    "inventory.queries",
    "retail.queries",
)


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by `<domain>.<function>`."""
    analyses = {}
    for module_name in _QUERY_MODULES:
        module = importlib.import_module(f"cohortlens.{module_name}")
        domain = module_name.split(".")[0]
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                analyses[f"{domain}.{name}"] = function
    return dict(sorted(analyses.items()))
