"""Ready-made jobs and reports, each a function of a session and a folder of input tables.

They wire the operators and plans to the tables with default dates, and never change the input folder: what
a job writes goes to a new place in the shared checkpoint folder. Beside each module, ``<module>_sql`` states
the same results in plain DuckDB SQL, which the tests compare against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Every query of this package by its name, ``<module>.<function>``."""
    found = {}
    for listed in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{listed.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_own = function.__module__ == module.__name__ and not name.startswith("_")
            if is_own and "data_dir" in inspect.signature(function).parameters:
                found[f"{listed.name}.{name}"] = function
    return found
