"""Query discovery: find the public functions that read a data directory and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "maintenance", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the job packages' functions that take exactly ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"adtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for _, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters == [
                    "spark",
                    "data_dir",
                ]:
                    queries[function.__name__] = function
    return queries
