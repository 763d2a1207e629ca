"""Job entry points. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Input tables are read-only. Jobs that write data use a new lake in the shared workspace.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("context", "sql")


def find_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _SUPPORT_MODULES
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
