"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.queries import deliveries, infants, inputs, person_years, study


def all_queries(
    config: StudyConfig = DEFAULT_CONFIG,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions by name, with ``config`` bound for those that accept it."""
    return {
        name: (
            partial(function, config=config)
            if "config" in inspect.signature(function).parameters
            else function
        )
        for module in (inputs, deliveries, infants, person_years, study)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
