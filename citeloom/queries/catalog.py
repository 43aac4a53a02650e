"""Registry of named queries, used by the CLI and the tests."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citeloom.queries import (
    clusters,
    graph,
    impact,
    models,
    network,
    outputs,
    sources,
    titles,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sources, network, graph, clusters, impact, titles, models, outputs)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
