"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortline.plans import (
    comparisons,
    equations,
    features,
    ingest,
    models,
    monitoring,
    reports,
    scorers,
    screenings,
    studies,
)
from cohortline.streaming import scores, updates

_MODULES = (
    studies,
    ingest,
    screenings,
    features,
    equations,
    reports,
    comparisons,
    models,
    monitoring,
    scorers,
    updates,
    scores,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
"""Public functions defined in the job modules that take a ``data_dir`` parameter."""
