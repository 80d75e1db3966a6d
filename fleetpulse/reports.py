"""Report discovery: a report is a public function in ``plans`` or ``streaming`` that takes ``(spark, source)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetpulse import plans, streaming


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions keyed by name, ordered by module and then by definition order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
