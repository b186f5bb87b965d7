"""Plan discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickspark import plans


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_plan = (
                list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            )
            if (
                is_plan
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))
