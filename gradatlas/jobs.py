"""The jobs by name: every ``run_<name>`` function of the job packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from gradatlas import models, plans, streaming

_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs, each of which takes a session and the folder of the input tables."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    jobs = {
        name.removeprefix(_JOB_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX) and function.__module__ == module.__name__
    }
    return dict(sorted(jobs.items()))
