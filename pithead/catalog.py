"""Registry of named queries that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pithead.models import queries as models
from pithead.plans import queries as plans
from pithead.plans import steps
from pithead.quality import queries as quality
from pithead.reports import queries as reports
from pithead.sinks import queries as sinks
from pithead.sources import queries as sources


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (plans, sources, sinks, quality, reports, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
