"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylake.plans import (
    detection,
    drills,
    ingestion,
    live,
    modelling,
    monitoring,
    operations,
    privacy,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            operations,
            ingestion,
            drills,
            modelling,
            monitoring,
            privacy,
            detection,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
