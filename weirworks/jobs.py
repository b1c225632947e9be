"""Job discovery and catalogue rendering."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from weirworks import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in `plans` and `streaming` whose first parameters are `spark` and `data_dir`."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def render_catalogue() -> str:
    """Render the jobs as Markdown, grouped by package, using the first line of each job and package docstring."""
    lines = ["# Jobs"]
    for package, jobs in groupby(
        discover_jobs().values(), lambda job: job.__module__.rpartition(".")[0]
    ):
        lines += [
            "",
            f"## {package}",
            "",
            _docstring_summary(importlib.import_module(package)),
            "",
        ]
        lines += [f"- `{job.__name__}`: {_docstring_summary(job)}" for job in jobs]
    return "\n".join(lines)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
