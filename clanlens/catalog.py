"""Job registry, keyed by job name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from clanlens.plans import (
    audits,
    cleaning,
    evaluation,
    features,
    ingest,
    insights,
    profiling,
    reports,
    serving,
    training,
    tuning,
    upsert,
)
from clanlens.streaming import loading, monitors, refit

Job = Callable[..., DataFrame]

_MODULES = (
    reports,
    ingest,
    upsert,
    cleaning,
    profiling,
    audits,
    features,
    training,
    tuning,
    serving,
    insights,
    evaluation,
    loading,
    monitors,
    refit,
)


def _is_job(func: Callable) -> bool:
    """Check that a function is public, needs only a session and a path, and returns a DataFrame."""
    signature = inspect.signature(func)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not func.__name__.startswith("_")
        and required in (["spark", "data_dir"], ["spark", "source"])
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = discover_jobs(*_MODULES)
