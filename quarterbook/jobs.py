"""Job registry for the CLI and for callers that look up jobs by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quarterbook.plans import (
    accounts,
    analyses,
    crawl,
    dashboard,
    files,
    ledger,
    models,
    registry,
    reloads,
    reports,
    serving,
    streams,
    warehouse,
)

_JOB_MODULES = (
    reports,
    reloads,
    dashboard,
    crawl,
    files,
    ledger,
    accounts,
    registry,
    warehouse,
    analyses,
    serving,
    models,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Check whether the job writes its own tables or reports, indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
