"""Named queries over a data folder. Each is a function ``(spark, data_dir) -> DataFrame``.

A query that writes files takes an optional ``output_dir``; without one it uses a scratch folder
that lasts until the Spark application ends. Where a query can be expressed in plain SQL, a
``*_SQL`` constant in the same module holds the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def discover_queries() -> dict[str, Callable]:
    """Return this package's public functions whose first parameters are ``spark, data_dir``."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
