"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upledger.plans import (
    audits,
    fleet,
    loads,
    log_jobs,
    log_steps,
    predictions,
    relations,
    sketches,
    streams,
    time_use,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    log_jobs,
    log_steps,
    audits,
    loads,
    fleet,
    time_use,
    relations,
    sketches,
    predictions,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and tuple(inspect.signature(function).parameters)[:2] == ("spark", "data_dir")
}


def takes_work_dir(query: Query) -> bool:
    """Return whether the query accepts a ``work_dir`` for persisting its tables or model."""
    return "work_dir" in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that produces the query's exact result, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
