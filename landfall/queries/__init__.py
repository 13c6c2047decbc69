"""Predefined queries and jobs over an exported landing zone, each a function of ``(spark, data_dir)``.

Jobs that write output use scratch storage and return the stored result; to persist it, call the underlying
plan with your own lake or folder. Each query is accompanied by equivalent DuckDB SQL over the same tables,
which the tests use as its reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions in this package's modules that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
