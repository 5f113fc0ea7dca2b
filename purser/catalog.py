"""Job discovery and lookup by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from purser import plans, streaming

_PACKAGES = (plans, streaming)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in each batch or streaming module's ``JOBS``, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB query over the input tables for each job with an exact SQL equivalent."""
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for sql_file in sorted((files(package) / "sql").iterdir(), key=str)
    }
