"""Registry of predefined queries and their reference SQL, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlework.queries import (
    cleaning,
    explore,
    features,
    files,
    ingest,
    market,
    models,
    store,
    streams,
    study,
    universe,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        universe,
        ingest,
        files,
        explore,
        cleaning,
        features,
        study,
        store,
        market,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}

SQL_DEFINITIONS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
