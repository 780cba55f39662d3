"""Discovery of the library's query functions."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "marts", "quality", "reports", "linking", "models", "extracts")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose parameters start with ``spark, data_dir``, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"funnelmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = func
    return queries
