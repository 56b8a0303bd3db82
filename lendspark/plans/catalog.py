"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from types import ModuleType

from pyspark.sql import DataFrame

from lendspark.plans import (
    evaluation,
    features,
    governance,
    ingestion,
    monitoring,
    portfolio,
    streams,
    training,
    underwriting,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

MODULES = (
    ingestion,
    features,
    training,
    underwriting,
    portfolio,
    evaluation,
    governance,
    monitoring,
    streams,
)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*MODULES)
