"""Registry of all queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowsieve.queries import (
    alerting,
    detection,
    evaluation,
    maintenance,
    publishing,
    quality,
    stages,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    quality,
    traffic,
    detection,
    alerting,
    evaluation,
    maintenance,
    publishing,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
